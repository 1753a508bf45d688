"""A Patricia trie that tracks the minimum owner id and the occurrence count of each byte string."""

from collections import Counter
from collections.abc import Iterator

_NODE_OVERHEAD_BYTES = 400
_END_OF_KEY = -1

Entry = tuple[bytes, float, int]


class _Node:
    """A subtree whose keys share their first ``depth`` bytes with ``key``. A node without children is a leaf."""

    def __init__(
        self,
        key: bytes,
        depth: int,
        children: dict | None,
        owner: float = 0,
        count: int = 0,
    ) -> None:
        self.key = key
        self.depth = depth
        self.children = children
        self.owner = owner
        self.count = count


def _symbol_at(key: bytes, depth: int) -> int:
    return key[depth] if depth < len(key) else _END_OF_KEY


def _common_prefix_length(a: bytes, b: bytes) -> int:
    limit, start, step = min(len(a), len(b)), 0, 32
    while start < limit:
        end = min(start + step, limit)
        if a[start:end] != b[start:end]:
            diff_bits = int.from_bytes(a[start:end], "big") ^ int.from_bytes(
                b[start:end], "big"
            )
            return end - (diff_bits.bit_length() + 7) // 8
        start, step = end, 2 * step
    return limit


class RadixTrie:
    """Maps each full byte string to the minimum owner and the total count across its insertions.

    Non-branching paths are compressed, so an insertion reads one byte per branch and then compares the full key with
    a single stored key. ``n_bytes`` is the estimated memory usage.
    """

    def __init__(self) -> None:
        self._root = _Node(b"", 0, {})
        self._subtree_bytes: Counter[int] = Counter()
        self.n_bytes = 0

    def insert(self, key: bytes, owner: float, count: int = 1) -> None:
        """Record ``count`` occurrences of ``key``."""
        path = [self._root]
        while path[-1].children and (
            child := path[-1].children.get(_symbol_at(key, path[-1].depth))
        ):
            path.append(child)
        nearest = path[-1]
        if nearest.children is None and nearest.key == key:
            nearest.owner, nearest.count = (
                min(nearest.owner, owner),
                nearest.count + count,
            )
            return
        depth = _common_prefix_length(key, nearest.key)
        while path[-1].depth > depth:
            nearest = path.pop()
        parent = path[-1]
        if parent.depth < depth:
            branch = _Node(key, depth, {_symbol_at(nearest.key, depth): nearest})
            parent.children[_symbol_at(key, parent.depth)] = branch
            parent = branch
        parent.children[_symbol_at(key, depth)] = _Node(
            key, len(key) + 1, None, owner, count
        )
        self._subtree_bytes[_symbol_at(key, 0)] += len(key) + _NODE_OVERHEAD_BYTES
        self.n_bytes += len(key) + _NODE_OVERHEAD_BYTES

    def spill(self, down_to: int = 0) -> Iterator[list[Entry]]:
        """Evict top-level subtrees, largest first, and yield their entries until at most ``down_to`` bytes remain."""
        while self.n_bytes > down_to:
            [(symbol, _)] = self._subtree_bytes.most_common(1)
            self.n_bytes -= self._subtree_bytes.pop(symbol)
            entries = []
            stack = [self._root.children.pop(symbol)]
            while stack:
                node = stack.pop()
                if node.children is None:
                    entries.append((node.key, node.owner, node.count))
                else:
                    stack.extend(node.children.values())
            yield entries
