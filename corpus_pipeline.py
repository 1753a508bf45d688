"""Pipeline that turns a table of raw documents into shuffled, tokenised training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard corpus tables, and
processes the full output of the previous stage. All stages but the last preserve the schema of ``docs``, including
extra columns. Null text is treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.llm.bpe import BytePairCodec, round_trip
from sampleblocks.llm.columns import text_as_bytes
from sampleblocks.llm.exact_dedup import drop_exact_duplicates
from sampleblocks.llm.jaccard import drop_near_duplicates
from sampleblocks.llm.mixing import mix_sources, compute_sampling_rates
from sampleblocks.llm.queries import (
    MIN_QUALITY,
    VOCABULARY_FILE,
    fit_quality_classifier,
    read_table,
)
from sampleblocks.llm.scratch import keep, temporary_tables
from sampleblocks.llm.shingles import Similarity


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return fit_quality_classifier(spark, sf_dir).filter(docs, MIN_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text: the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents that are linked by sharing 80% of their five-word shingles."""
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source's share is proportional to the square root of its size."""
    nested_df = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    return mix_sources(nested_df, compute_sampling_rates(docs)).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and a ``decodes_exactly`` check, preserving row order."""
    encoded_df = round_trip(docs, BytePairCodec.load(VOCABULARY_FILE))
    checks = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decodes_exactly": F.col("decoded") == text_as_bytes("text"),
    }
    return encoded_df.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_tables(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
