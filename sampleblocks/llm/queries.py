"""Predefined reports on the standard corpus tables, each a function of ``(spark, data_dir)``.

``documents`` has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id`` and
``quality``. Reports replace long outputs with hash digests, so that two runs are cheap to compare.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sampleblocks.llm.bpe import BytePairCodec, round_trip
from sampleblocks.llm.chat import format_conversations, parse_turns, unescape
from sampleblocks.llm.exact_dedup import mark_exact_duplicates
from sampleblocks.llm.jaccard import near_duplicate_classes
from sampleblocks.llm.language_model import NgramModel
from sampleblocks.llm.mixing import mix_sources, compute_sampling_rates
from sampleblocks.llm.pii import RECOGNISERS, find_personal_data
from sampleblocks.llm.quality_classifier import QualityClassifier
from sampleblocks.llm.quality_rules import evaluate_quality_rules
from sampleblocks.llm.shingles import Similarity
from sampleblocks.llm.suffix_dedup import remove_repeated_passages

MIN_QUALITY = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_N_FOLDS = 5
_CLASSIFIER_TEST_FOLD = 0
_LANGUAGE_MODEL_TEST_FOLD = 1
_DIGESTS_PER_BATCH = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS).eqNullSafe(fold)


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents in ``data_dir``, excluding the test fold."""
    labels = read_table(spark, data_dir, "labels").where(
        ~_in_fold(_CLASSIFIER_TEST_FOLD)
    )
    return QualityClassifier.fit(read_table(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    scored_df = fit_quality_classifier(spark, data_dir).score(
        read_table(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _in_fold(_CLASSIFIER_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        F.size("attention").alias("n_passages"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every document which copy of its text stays: the one with the largest id."""
    marked_df = mark_exact_duplicates(read_table(spark, data_dir), keep="largest")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document's text statistics are outliers for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality_rules(read_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again."""
    return round_trip(
        read_table(spark, data_dir), BytePairCodec.load(VOCABULARY_FILE)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document. Base kinds are those reported regardless of context."""
    base_kinds = [recogniser.kind for recogniser in RECOGNISERS if recogniser.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", entries)

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, sampling each source in proportion to the square root of its size."""
    docs = read_table(spark, data_dir)
    return mix_sources(docs, compute_sampling_rates(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_classes(
        read_table(spark, data_dir), Similarity(width=4, threshold=0.85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence, and report removals per document."""
    return remove_repeated_passages(read_table(spark, data_dir), min_length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the documents outside the test fold."""
    docs = read_table(spark, data_dir)
    is_held_out = _in_fold(_LANGUAGE_MODEL_TEST_FOLD)
    model = NgramModel.fit(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash the recovered turns and loss span text."""
    schema = StructType.fromDDL(
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, lambda part: part["conv_id"])
        )
        while batch_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    # Hashing is order-sensitive, so all parts of a conversation must stream through one task in order.
    sorted_df = (
        format_conversations(turns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return sorted_df.mapInArrow(digest_partition, schema)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        turns = [f"{role}\n{text}\n" for role, text in parse_turns(formatted)]
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
