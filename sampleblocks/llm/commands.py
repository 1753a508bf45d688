"""Subcommands that run the corpus operators on Parquet tables with ``doc_id`` and ``text``."""

import json

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cli.options import OUTPUT, SEED, SOURCE, Args, command, option
from sampleblocks.llm import (
    bpe,
    chat,
    exact_dedup,
    jaccard,
    mixing,
    pii,
    quality_rules,
    suffix_dedup,
)
from sampleblocks.llm.language_model import NgramModel
from sampleblocks.llm.quality_classifier import QualityClassifier
from sampleblocks.llm.queries import MIN_QUALITY
from sampleblocks.llm.shingles import Similarity

_MODEL = option("model", "the path of the model")
_MARK = option(
    "--mark", "give a verdict on every row, instead of only the rows that stay", False
)
_RANKS = option("ranks", "a local tiktoken file of byte-level ranks")


@command(
    SOURCE,
    option("labels", "a Parquet table of doc_id and quality, 0 or 1"),
    _MODEL,
    SEED,
)
def train_classifier(spark: SparkSession, args: Args) -> None:
    """Train a quality classifier on labelled documents."""
    docs = spark.read.parquet(args.source)
    labels = spark.read.parquet(args.labels)
    QualityClassifier.fit(docs, labels, seed=args.seed).save(spark, args.model)


@command(
    SOURCE,
    _MODEL,
    option("--min-score", "the lowest score that stays", MIN_QUALITY),
    _MARK,
    OUTPUT,
)
def classify(spark: SparkSession, args: Args) -> DataFrame:
    """Filter documents by quality classifier score."""
    classifier = QualityClassifier.load(spark, args.model)
    docs = spark.read.parquet(args.source)
    return (
        classifier.score(docs) if args.mark else classifier.filter(docs, args.min_score)
    )


@command(
    SOURCE,
    option("--by", "the columns that make a group", ["lang", "source"], nargs="*"),
    OUTPUT,
)
def outliers(spark: SparkSession, args: Args) -> DataFrame:
    """Flag documents whose statistics are outliers within their group."""
    return quality_rules.evaluate_quality_rules(
        spark.read.parquet(args.source), args.by
    )


@command(
    SOURCE,
    option("--keep", "the id that stays", "smallest", choices=["smallest", "largest"]),
    _MARK,
    OUTPUT,
)
def dedup(spark: SparkSession, args: Args) -> DataFrame:
    """Deduplicate documents by exact text match."""
    deduplicate = (
        exact_dedup.mark_exact_duplicates
        if args.mark
        else exact_dedup.drop_exact_duplicates
    )
    return deduplicate(spark.read.parquet(args.source), args.keep)


@command(
    SOURCE,
    option("--width", "the words in a shingle", Similarity.width),
    option(
        "--threshold",
        "the least Jaccard similarity of near copies",
        Similarity.threshold,
    ),
    _MARK,
    OUTPUT,
)
def dedup_near(spark: SparkSession, args: Args) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    deduplicate = (
        jaccard.near_duplicate_classes if args.mark else jaccard.drop_near_duplicates
    )
    return deduplicate(
        spark.read.parquet(args.source), Similarity(args.width, args.threshold)
    )


@command(
    SOURCE,
    option("--min-length", "the fewest bytes of a repeated passage", 100),
    OUTPUT,
)
def dedup_passages(spark: SparkSession, args: Args) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence."""
    return suffix_dedup.remove_repeated_passages(
        spark.read.parquet(args.source), args.min_length
    ).drop("text")


@command(
    SOURCE,
    option("--min-score", "the lowest score of an uncertain find", pii.MIN_SCORE),
    option("--credentials", "mask access keys and passwords too", False),
    OUTPUT,
)
def mask(spark: SparkSession, args: Args) -> DataFrame:
    """Mask personal data (PII) with placeholder tags."""
    recognisers = (
        pii.RECOGNISERS + pii.CREDENTIALS if args.credentials else pii.RECOGNISERS
    )
    masked = pii.mask_personal_data(
        spark.read.parquet(args.source), recognisers, args.min_score
    )
    return masked.withColumn("text", masked["masked_text"]).drop("masked_text")


@command(
    SOURCE,
    option(
        "--weights", "a JSON object with the weight of each source", type=json.loads
    ),
    option(
        "--temperature", "without weights, how far to even out the sources' sizes", 2.0
    ),
    option("--epochs", "the size of the mix relative to the input", 1.0),
    SEED,
    OUTPUT,
)
def mix(spark: SparkSession, args: Args) -> DataFrame:
    """Upsample, downsample and shuffle documents to match the target source weights."""
    docs = spark.read.parquet(args.source)
    return mixing.mix_sources(
        docs,
        mixing.compute_sampling_rates(
            docs, args.weights, args.temperature, args.epochs
        ),
        args.seed,
    )


@command(SOURCE, _MODEL, option("--order", "the tokens in the longest n-grams", 3))
def train_lm(spark: SparkSession, args: Args) -> None:
    """Train an n-gram language model on all documents."""
    NgramModel.fit(spark.read.parquet(args.source), args.order, target=args.model)


@command(SOURCE, _MODEL, OUTPUT)
def score_lm(spark: SparkSession, args: Args) -> DataFrame:
    """Compute each document's log10 probability under an n-gram language model."""
    return NgramModel.load(spark, args.model).score(spark.read.parquet(args.source))


@command(SOURCE, _RANKS, OUTPUT)
def encode(spark: SparkSession, args: Args) -> DataFrame:
    """Encode texts as token ids."""
    return bpe.encode_texts(
        spark.read.parquet(args.source), bpe.BytePairCodec.load(args.ranks, ".")
    ).drop("text")


@command(SOURCE, _RANKS, OUTPUT)
def decode(spark: SparkSession, args: Args) -> DataFrame:
    """Decode token ids into bytes."""
    return bpe.decode_tokens(
        spark.read.parquet(args.source), bpe.BytePairCodec.load(args.ranks, ".")
    ).drop("token_ids")


@command(
    SOURCE,
    option("--template", "the source of a chat template, if not the default one"),
    OUTPUT,
)
def format_chats(spark: SparkSession, args: Args) -> DataFrame:
    """Render rows of conv_id, turn, role and text as training text with a loss mask."""
    template = chat.compile_chat_template(args.template or chat.TURN_TEMPLATE)
    return chat.format_conversations(spark.read.parquet(args.source), template)
