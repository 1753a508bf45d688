"""Quality filtering that rejects documents whose text statistics are outliers for their language and source.

Fixed thresholds only suit one kind of text, so each language and source gets its own robust estimate, which resists
distortion by low-quality documents. Everything runs as Spark SQL, without Python on the executors.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import broadcast_if_small
from sampleblocks.llm.columns import text_or_empty
from sampleblocks.llm.robust_covariance import MinimumCovariance, chi_square_quantile
from sampleblocks.llm.scratch import keep
from sampleblocks.llm.words import WORD_PATTERN

# Maps each feature expression, transformed to be closer to normally distributed, to its standard deviation floor.
COORDINATES = {
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

_WINDOW_WORDS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so Catalyst does not re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        ngram_words = (words[start + i] for i in range(_WINDOW_WORDS))
        return F.struct(
            F.concat_ws(" ", *ngram_words).alias("words"), start.alias("start")
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram["words"] == F.get(sorted_ngrams, index - 1)["words"]) | (
                ngram["words"] == F.get(sorted_ngrams, index + 1)["words"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        covered_positions = F.transform(
            starts, lambda start: F.array(*(start + i for i in range(_WINDOW_WORDS)))
        )
        return F.size(F.array_distinct(F.flatten(covered_positions)))

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), build_ngram
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, _let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text column.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_lines``
    (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a trigram that occurs more than once in the text).
    """

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_stats(words, lines)),
    )


def evaluate_quality_rules(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    significance: float = 1e-4,
    min_group_size: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept`` for each input row.

    A text fails the base rules if it has too few words (including null and empty texts) or too many repeated words.
    Such texts are excluded from estimation and have a null distance. For the rest, ``distance`` is the squared
    Mahalanobis distance of ``COORDINATES`` from their group's minimum covariance determinant estimate. They are kept
    unless the p-value of that distance, assuming normality, is below ``significance``.

    Null is a valid group value, and rows are not deduplicated. Groups with fewer than ``min_group_size`` texts fall
    back to the corpus-wide estimate.
    """
    estimator = MinimumCovariance(list(COORDINATES.values()))
    group_key = F.to_json(
        F.array(F.lit("by"), *(F.col(name).cast("string") for name in group_cols))
    )
    global_key = F.lit("all")
    failure_expr = f"n_words < {max(1, min_words):d} OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words"
    statistics = text_statistics(text_or_empty(text_col))
    stats_df = docs.select(
        F.col(id_col).alias("id"), group_key.alias("group"), statistics.alias("n")
    )
    count_cols = stats_df.schema["n"].dataType.names
    df = (
        keep(stats_df)
        .selectExpr("id", "group", "n.*")
        .selectExpr("*", f"{failure_expr} AS base_failed")
    )
    df = df.selectExpr(
        "*",
        *(
            f"if(base_failed, NULL, {expr}) AS x{i}"
            for i, expr in enumerate(COORDINATES)
        ),
    )

    points = df.filter("NOT base_failed").withColumn(
        "group", F.explode(F.array("group", global_key))
    )
    estimates = estimator.fit(points).filter(
        (F.col("n_points") >= min_group_size) | (F.col("group") == global_key)
    )
    estimates = broadcast_if_small(
        estimates, estimates.count() * len(estimates.columns)
    )
    scored_df = estimator.with_distances(
        df.join(
            estimates.select(F.col("group").alias("large")),
            F.col("group") == F.col("large"),
            "left",
        )
        .withColumn("group", F.coalesce("large", global_key))
        .join(estimates, "group", "left")
    )
    is_kept = ~F.col("base_failed") & (
        F.col("distance") <= chi_square_quantile(1 - significance, len(COORDINATES))
    )
    return scored_df.select(
        F.col("id").alias(id_col),
        *count_cols,
        "base_failed",
        "distance",
        is_kept.alias("kept"),
    )
