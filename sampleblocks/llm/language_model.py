"""An n-gram language model trained on a whole corpus and stored as sharded Elias-Fano tries.

The model uses interpolated absolute discounting. With ``c`` a count in the training tokens and ``h`` a context:

    P(w | h) = max(c(hw) - discount, 0) / c(h) + backoff(h) * P(w | h without its first word)
    P(w)     = (c(w) + 0.5) / (tokens + 0.5 * (distinct words + 1))

``backoff(h)`` is the probability mass freed by discounting, or 1 for an unseen context. The tries store the first term
and the back-off weight, both quantised. The model grows with the corpus, so it is never broadcast: n-grams are shuffled
to its shards instead.

N-grams are sharded by context. A *hot* context, made up only of frequent words, could fill a shard, so it is salted by
the next word across several. Its totals are summed over those shards, and its back-off weight is stored in a sentinel
n-gram: the context followed by the unknown word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.cluster import scratch_path
from sampleblocks.llm.arrays import (
    GOLDEN_GAMMA,
    list_column,
    lengths_to_offsets,
    run_start_mask,
)
from sampleblocks.llm.bundles import (
    Exchange,
    TaskSizing,
    Inbox,
    bundle_documents,
    apply_replies,
    pack,
)
from sampleblocks.llm.columns import text_as_bytes
from sampleblocks.llm.ngram_trie import (
    PROBABILITIES,
    NgramTrie,
    extend_prefixes,
    quantise,
)
from sampleblocks.llm.scratch import ScratchDir, keep, temporary_tables
from sampleblocks.llm.vocabulary import UNKNOWN_ID, EncodedBundle, Vocabulary
from sampleblocks.llm.words import BYTES_PER_WORD
from sampleblocks.sources import filesystem

_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class _ShardLayout:
    """The sharding scheme for n-grams. No context takes up much more than a quarter of a shard."""

    n_shards: int
    grain: TaskSizing

    def exchange(
        self,
        encoded: DataFrame,
        length: int,
        with_counts: bool = False,
        n_replicas: int = 1,
    ) -> Exchange:
        """Shuffle the bundles' n-grams to their shards, optionally with counts and hot-context flags."""

        def build_requests(payload: bytes) -> list[np.ndarray]:
            bundle = EncodedBundle.of(payload)
            *_, ngrams = _distinct_ngrams(bundle, length)
            return _ShardAssignment(bundle, ngrams, self).questions(with_counts)

        return Exchange(
            encoded, build_requests, self.n_shards, self.grain, length, n_replicas
        )


class _Ngrams(NamedTuple):
    """A bundle's distinct n-grams of one length as (context, last word), and the index of each token's n-gram."""

    contexts: list[np.ndarray]
    context_of: np.ndarray
    last: np.ndarray
    of_token: np.ndarray


def _distinct_ngrams(bundle: EncodedBundle, order: int) -> Iterator[_Ngrams]:
    """Yield the distinct n-grams of each length from 2 to ``order``. Texts are left-padded with end-of-text tokens."""
    starts = lengths_to_offsets(bundle.n_tokens)[:-1]
    contexts, token_ngram_ids = [np.arange(len(bundle.word_ids))], bundle.tokens
    for length in range(2, order + 1):
        # A token's context is the (n-1)-gram ending at the previous token. Context 0 consists only of padding.
        context_ids = np.roll(token_ngram_ids, 1)
        context_ids[starts] = 0
        ngrams = _Ngrams(contexts, *extend_prefixes(context_ids, bundle.tokens))
        yield ngrams
        if length < order:
            ngram_columns = (
                *(context[ngrams.context_of] for context in contexts),
                ngrams.last,
            )
            contexts, token_ngram_ids = [
                np.append(0, words) for words in ngram_columns
            ], ngrams.of_token + 1


class _ShardAssignment:
    """A bundle's request rows, sorted by shard: its n-grams, plus one sentinel n-gram per hot context."""

    def __init__(
        self, bundle: EncodedBundle, ngrams: _Ngrams, layout: _ShardLayout
    ) -> None:
        self._ngrams = ngrams
        n_shards = np.uint64(layout.n_shards)
        self._contexts = [bundle.word_ids[words] for words in ngrams.contexts]
        self._last = bundle.word_ids[ngrams.last]
        # A context with an unknown word misses on every shard, so hash such words by local index to avoid skew.
        hash_keys = np.where(
            bundle.word_ids == UNKNOWN_ID,
            np.arange(len(bundle.word_ids)),
            bundle.word_ids,
        ).view(np.uint64)
        hashes = reduce(
            lambda acc, words: (acc + hash_keys[words]) * GOLDEN_GAMMA,
            ngrams.contexts,
            np.uint64(0),
        )
        base_shards = ((hashes >> 32) * n_shards >> 32).astype(
            np.min_scalar_type(n_shards)
        )

        # The count of a context's rarest word is an upper bound on the count of the context.
        salts_per_word = np.minimum(
            4 * bundle.word_counts // layout.grain.shard_keys + 1, layout.n_shards
        ).astype(base_shards.dtype)
        n_salts = reduce(
            np.minimum, (salts_per_word[words] for words in ngrams.contexts)
        )
        self._spread_contexts = np.flatnonzero(n_salts > 1)
        n_salts = n_salts[ngrams.context_of]
        shards = base_shards[ngrams.context_of]
        self._spread_ngrams = salted_rows = np.flatnonzero(n_salts > 1)
        salts = (
            self._last[salted_rows].view(np.uint64) * GOLDEN_GAMMA >> 32
        ) * n_salts[salted_rows] >> 32
        shards[salted_rows] = (shards[salted_rows] + salts) % n_shards
        self._shards = np.append(shards, base_shards[self._spread_contexts])
        self._order = np.argsort(self._shards, kind="stable")

    def questions(self, with_counts: bool) -> list[np.ndarray]:
        """Return each request row's shard and word ids, optionally with its count and hot-context flag."""
        sort_order = self._order
        n_ngrams = len(self._last)
        context_ids = np.append(self._ngrams.context_of, self._spread_contexts)[
            sort_order
        ]
        last_words = np.append(
            self._last, np.full(len(self._spread_contexts), UNKNOWN_ID)
        )
        columns = [
            self._shards[sort_order],
            *(words[context_ids] for words in self._contexts),
            last_words[sort_order],
        ]
        if with_counts:
            is_hot = np.zeros(len(sort_order), bool)
            is_hot[self._spread_ngrams] = is_hot[n_ngrams:] = True
            columns += [
                np.bincount(self._ngrams.of_token, minlength=len(sort_order))[
                    sort_order
                ],
                is_hot[sort_order],
            ]
        return columns

    def interpolate(
        self, lower_order_probs: np.ndarray, reply_codes: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute each token's probability from its lower-order probability and the codes returned by the shards."""
        prob_codes, backoff_codes = np.empty((2, len(self._order)), np.uint16)
        prob_codes[self._order], backoff_codes[self._order] = reply_codes
        sentinel_rows = np.searchsorted(
            self._spread_contexts, self._ngrams.context_of[self._spread_ngrams]
        )
        backoff_codes[self._spread_ngrams] = backoff_codes[
            len(self._last) + sentinel_rows
        ]
        token_ngram_ids = self._ngrams.of_token
        return (
            PROBABILITIES[prob_codes[token_ngram_ids]]
            + PROBABILITIES[backoff_codes[token_ngram_ids]] * lower_order_probs
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model. ``tries`` maps each n-gram ``length`` and ``shard`` to a file in ``folder``."""

    order: int
    vocabulary: Vocabulary
    layout: _ShardLayout
    folder: str
    tries: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        discount: float = 1.0,
        target: str | None = None,
        text_col: str = "text",
        grain: TaskSizing = TaskSizing(),
    ) -> "NgramModel":
        """Count all n-grams of up to ``order`` tokens in all texts, and write the model to ``target``.

        ``target`` defaults to a new path in the shared scratch directory. Each text is tokenised into words, with A-Z
        lowercased, followed by an end-of-text token. A null or empty text has only that token, and duplicate rows are
        counted each time. With the default ``discount`` of 1, a singleton n-gram contributes only back-off mass: it
        is not stored, so a training text's score is not inflated by its own singletons.
        """
        if order < 2 or not 0 < discount <= 1:
            raise ValueError(
                "the order must be at least 2, and the discount above 0 and at most 1"
            )
        spark = docs.sparkSession
        target = target or scratch_path(docs.sparkSession, "language-model")
        texts = docs.select(
            F.lit(0).cast("long").alias("doc_id"), text_as_bytes(text_col).alias("text")
        )
        with filesystem.publishing(
            spark, filesystem.qualify_path(spark, target)
        ) as staging_dir, temporary_tables(spark) as scratch:
            with temporary_tables(spark) as text_scratch:
                bundles, n_bytes = bundle_documents(texts, text_scratch, grain)
                vocabulary = Vocabulary.count(
                    bundles, n_bytes, grain, ScratchDir(staging_dir)
                )
                encoded = scratch.keep(vocabulary.encode(bundles, n_bytes, grain))
            layout = _ShardLayout(grain.n_shards(vocabulary.n_tokens), grain)
            trie_dir = f"{staging_dir}/tries"
            filesystem.make_folder(spark, trie_dir)
            tries = [
                _build_tries(encoded, layout, length, discount, trie_dir, scratch)
                for length in range(2, order + 1)
            ]
            ScratchDir(staging_dir).keep(reduce(DataFrame.union, tries), "index")
            metadata = {
                "order": order,
                "discount": discount,
                "n_word_shards": vocabulary.n_shards,
                **asdict(layout),
            }
            filesystem.write_json(spark, f"{staging_dir}/model.json", metadata)
        return cls.load(spark, target)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load a model saved by :meth:`fit`."""
        path, metadata = filesystem.qualify_path(spark, path), filesystem.read_json(
            spark, f"{path}/model.json"
        )
        vocabulary = Vocabulary.load(spark, path, metadata["n_word_shards"])
        layout = _ShardLayout(metadata["n_shards"], TaskSizing(**metadata["grain"]))
        index = spark.read.schema("shard long, file string, length int").parquet(
            filesystem.escape(f"{path}/index")
        )
        return cls(metadata["order"], vocabulary, layout, f"{path}/tries", index)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each input row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the text including its end-of-text token, ``base_score`` is the unigram
        equivalent, and ``n_known`` counts in-vocabulary tokens. A model trained on no data scores every text 0.
        """
        spark = docs.sparkSession
        layout = self.layout
        lengths = range(2, self.order + 1)
        smoothed_total = self.vocabulary.n_tokens + _PSEUDO_COUNT * (
            self.vocabulary.n_words + 1
        )

        def score_bundle(payload: bytes, replies: pa.Table) -> pa.Table:
            bundle = EncodedBundle.of(payload)
            counts = bundle.word_counts[bundle.tokens]
            probs = unigram_probs = (counts + _PSEUDO_COUNT) / smoothed_total
            for length, ngrams in zip(lengths, _distinct_ngrams(bundle, lengths[-1])):
                reply_codes = Inbox(
                    replies.filter(pc.equal(replies["length"], length))
                ).columns
                probs = _ShardAssignment(bundle, ngrams, layout).interpolate(
                    probs, reply_codes
                )
            starts = lengths_to_offsets(bundle.n_tokens)[:-1]
            return pa.table(
                {
                    "doc_id": pa.array(bundle.doc_ids, mask=bundle.lacks_id > 0),
                    "n_tokens": bundle.n_tokens,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
                    "score": np.add.reduceat(np.log10(probs), starts),
                }
            )

        texts = docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            text_as_bytes(text_col).alias("text"),
        )
        with temporary_tables(spark) as scratch:
            with temporary_tables(spark) as text_scratch:
                bundles, n_bytes = bundle_documents(texts, text_scratch, layout.grain)
                encoded = scratch.keep(
                    self.vocabulary.encode(bundles, n_bytes, layout.grain)
                )
            n_replicas = layout.grain.n_replicas(
                layout.n_shards, n_bytes / BYTES_PER_WORD
            )
            replies_by_length = [
                scratch.keep(self._look_up(encoded, length, n_replicas))
                for length in lengths
            ]
            replies = reduce(DataFrame.union, replies_by_length)
            schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
            return keep(
                apply_replies(encoded, replies, score_bundle, schema)
            ).withColumnRenamed("doc_id", id_col)

    def _look_up(self, encoded: DataFrame, length: int, n_replicas: int) -> DataFrame:
        exchange = self.layout.exchange(encoded, length, n_replicas=n_replicas)
        trie_dir = self.folder

        def query_shard(requests: pa.Table, files: pa.Table) -> pa.Table:
            inbox = Inbox(requests, length)
            trie = (
                NgramTrie.open(f"{trie_dir}/{files['file'][0]}", length)
                if len(files)
                else NgramTrie.empty(length)
            )
            return inbox.reply(*trie.lookup(inbox.columns))

        return exchange.look_up(
            self.tries.filter(F.col("length") == length), query_shard
        ).withColumn("length", F.lit(length))


def _factorize_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows of the word id columns, and each input row's index into them."""
    # Duplicate rows are mostly consecutive, so only the first row of each run needs sorting.
    run_starts = np.flatnonzero(
        np.logical_or.reduce([run_start_mask(column) for column in columns])
    )
    distinct, inverse = [], 0
    for column in columns:
        parents, last_words, inverse = extend_prefixes(inverse, column[run_starts])
        distinct = [*(prefix_column[parents] for prefix_column in distinct), last_words]
    return distinct, np.repeat(inverse, np.diff(run_starts, append=len(columns[0])))


def _build_tries(
    encoded: DataFrame,
    layout: _ShardLayout,
    length: int,
    discount: float,
    trie_dir: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Count the n-grams of one length and return an index of trie files. Evaluating the result writes the files."""

    def count_ngrams(key: tuple, messages: pa.Table) -> pa.Table:
        return _count_shard(key[0].as_py(), Inbox(messages).columns, discount)

    def write_trie(shard_counts: pa.Table, global_sums: pa.Table) -> pa.Table:
        content = _encode_shard(Inbox(shard_counts).columns, global_sums, discount)
        return pa.table(
            {
                "shard": shard_counts["shard"],
                "file": [NgramTrie.save(content, trie_dir)],
            }
        )

    schema = "shard long, body binary, parts array<struct<context: array<long>, total: long, n_kinds: long>>"
    shard_counts = scratch.keep(
        layout.exchange(encoded, length, with_counts=True).at_shards.applyInArrow(
            count_ngrams, schema
        )
    )
    partial_sums = shard_counts.select(F.col("shard").alias("owner"), F.inline("parts"))
    global_sums = partial_sums.groupBy("context").agg(
        F.sum("total").alias("total"), F.sum("n_kinds").alias("n_kinds")
    )
    global_sums = partial_sums.select("owner", "context").join(global_sums, "context")
    shards = (
        shard_counts.select("shard", "body")
        .groupBy("shard")
        .cogroup(global_sums.groupBy("owner"))
    )
    return shards.applyInArrow(write_trie, "shard long, file string").withColumn(
        "length", F.lit(length)
    )


def _count_shard(
    shard: int, columns: Sequence[np.ndarray], discount: float
) -> pa.Table:
    """Count, prune and serialise a shard's n-grams with their context totals; emit partial sums for hot contexts."""
    *contexts, last_words, counts, hot_flags = columns
    contexts, inverse = _factorize_rows(contexts)
    is_hot = np.bincount(inverse, hot_flags) > 0
    context_ids, last_words, inverse = extend_prefixes(inverse, last_words)
    counts = np.bincount(inverse, counts).astype(np.int64)
    totals, n_distinct = (
        np.bincount(context_ids, weights).astype(np.int64)
        for weights in (counts, counts > 0)
    )

    keep_mask = (counts > discount) | (last_words == UNKNOWN_ID)
    context_ids = context_ids[keep_mask]
    body = pack(
        *(column[context_ids] for column in (totals, n_distinct, *contexts)),
        last_words[keep_mask],
        counts[keep_mask],
    )
    hot_contexts = np.column_stack([context[is_hot] for context in contexts])
    hot_contexts = list_column(
        hot_contexts.ravel(), np.arange(len(hot_contexts) + 1) * len(contexts)
    )
    fields = {
        "context": hot_contexts,
        "total": totals[is_hot],
        "n_kinds": n_distinct[is_hot],
    }
    partial_sums = pa.record_batch(fields).to_struct_array()
    return pa.table(
        {
            "shard": [shard],
            "body": [body],
            "parts": list_column(partial_sums, np.array([0, len(partial_sums)])),
        }
    )


def _encode_shard(
    columns: Sequence[np.ndarray], global_sums: pa.Table, discount: float
) -> bytes:
    """Smooth a shard's counts, using ``global_sums`` for hot contexts, and encode them as a trie."""
    totals, n_distinct, *contexts, last_words, counts = columns
    hot_contexts = (
        pc.list_flatten(global_sums["context"]).to_numpy().reshape(-1, len(contexts))
    )
    _, context_ids = _factorize_rows(
        [np.append(*pair) for pair in zip(contexts, hot_contexts.T)]
    )

    def apply_global_sums(local_sums: np.ndarray, col_name: str) -> np.ndarray:
        by_context = np.zeros(len(context_ids), np.int64)
        by_context[context_ids[: len(local_sums)]] = local_sums
        by_context[context_ids[len(local_sums) :]] = global_sums[col_name].to_numpy()
        return by_context[context_ids[: len(local_sums)]]

    totals = apply_global_sums(totals, "total")
    n_distinct = apply_global_sums(n_distinct, "n_kinds")
    probabilities = np.maximum(counts - discount, 0) / totals
    backoffs = discount * n_distinct / totals
    return NgramTrie.encode(
        [*contexts, last_words], quantise(probabilities), quantise(backoffs)
    )
