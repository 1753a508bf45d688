"""Seeded random values that are deterministic across task retries.

Each value is a hash of the seed, a salt naming its purpose and the row's *key*: the columns that uniquely identify
the row. Different salts give independent values, so a row's block assignment is uncorrelated with its split.
"""

import hashlib
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sampleblocks.bounds import require_positive
from sampleblocks.sources import filesystem

Key = Sequence[str | Column]

DEFAULT_SEED = 42

# Fallback key for rows without a natural key: the source Parquet file path and row index. Jobs know
# their input path, so they use relative_file_position instead.
FILE_POSITION: Key = ("_metadata.file_path", "_metadata.row_index")

_MANTISSA_BITS = 53


def relative_file_position(spark: SparkSession, source: str) -> Key:
    """Return a ``FILE_POSITION`` key relative to ``source``, so it is stable when the data is moved or copied."""
    root = re.split(r"/[^/]*[*?\[{]", filesystem.qualify_path(spark, source))[0]
    prefix_expr = f"substring_index(_metadata.file_path, '/', {root.count('/') + 1})"
    return (
        F.expr(f"substring(_metadata.file_path, length({prefix_expr}) + 1)"),
        "_metadata.row_index",
    )


def _random_bits(key: Key, seed: int, salt: str) -> Column:
    if isinstance(key, str) or len(key) == 0:
        raise ValueError("key must be a list of one or more columns")
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key)


def uniform_int(n: int, key: Key, seed: int, salt: str) -> Column:
    """Return a uniform random integer in ``[0, n)``, sampled independently for each key."""
    return F.pmod(_random_bits(key, seed, salt), F.lit(n)).cast("int")


def uniform_fraction(key: Key, seed: int, salt: str) -> Column:
    """Return a uniform random double in ``[0, 1)``, sampled independently for each key."""
    return (
        F.shiftrightunsigned(_random_bits(key, seed, salt), 64 - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )


def shuffle_blocks(blocks: Iterable[int], seed: int = DEFAULT_SEED) -> list[int]:
    """Return the distinct block numbers in a random order determined only by the seed."""
    return sorted(
        set(blocks),
        key=lambda block: hashlib.sha256(f"{seed}:{block}".encode()).digest(),
    )


def sample_blocks(
    blocks: Iterable[int], n_drawn: int, seed: int = DEFAULT_SEED
) -> list[int]:
    """Sample ``n_drawn`` block numbers uniformly without replacement, or return all if there are fewer."""
    require_positive(n_drawn=n_drawn)
    return shuffle_blocks(blocks, seed)[:n_drawn]
