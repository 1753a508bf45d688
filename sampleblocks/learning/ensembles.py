"""Ensembles of per-block logistic regressions: pooled weights and accuracy comparisons."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import collect_bounded_summary, create_local_dataframe
from sampleblocks.cluster import run_concurrently
from sampleblocks.functions.records import RecordShape
from sampleblocks.kernels import logistic
from sampleblocks.kernels.models import count_correct
from sampleblocks.learning.classifiers import Score
from sampleblocks.learning.per_group import fit_per_group, iter_model_batches


def score_models(
    test_df: DataFrame, shape: RecordShape, models: Sequence[dict]
) -> list[Score]:
    """Evaluate a batch of models on the valid records in one pass, shuffling only counts per model and task."""
    models_bc = test_df.sparkSession.sparkContext.broadcast(models)
    examples = test_df.filter(shape.is_usable()).select(
        shape.class_no().alias("class_no"), "features"
    )
    counts = examples.mapInArrow(
        partial(count_correct, logistic.predict, models_bc, shape.width),
        "model_no int, n_test bigint, n_correct bigint",
    )
    try:
        totals = collect_bounded_summary(
            counts.groupBy("model_no").sum("n_test", "n_correct"), len(models)
        )
    finally:
        models_bc.destroy()
    return [Score(n_test, n_correct) for _, n_test, n_correct in totals] or [
        Score(0, 0)
    ] * len(models)


def block_odds_ratios(
    records: DataFrame, shape: RecordShape, reg_param: float = 0.1
) -> DataFrame:
    """Return each feature's odds ratio in every block that has both classes, and its geometric mean across them."""
    return (
        fit_per_group(records, shape, reg_param=reg_param)
        .filter("abs(intercept) < double('inf')")
        .selectExpr(
            "block_no", "n_train", "posexplode(weights) AS (feature_no, weight)"
        )
        .selectExpr(
            "block_no",
            "feature_no",
            "n_train",
            "exp(weight) AS odds_ratio",
            "exp(avg(weight) OVER (PARTITION BY feature_no)) AS pooled_odds_ratio",
        )
    )


def accuracy_per_unit(
    train_df: DataFrame,
    test_df: DataFrame,
    shape: RecordShape,
    unit_cols: Mapping[str, str],
    reg_param: float = 0.1,
) -> DataFrame:
    """Fit a model on every unit of ``train_df``, and evaluate each on the valid rows of ``test_df``.

    ``unit_cols`` maps each unit kind to its grouping column in ``train_df``, such as ``{"block": "block_no"}``.
    """
    spark = train_df.sparkSession

    def fit_units(kind: str) -> DataFrame:
        models = fit_per_group(train_df, shape, unit_cols[kind], reg_param)
        return models.withColumnRenamed(unit_cols[kind], "unit_no").withColumn(
            "kind", F.lit(kind)
        )

    results = [
        (
            model["kind"],
            model["unit_no"],
            model["n_train"],
            result.n_test,
            result.accuracy,
        )
        for models in iter_model_batches(
            reduce(DataFrame.union, run_concurrently(spark, fit_units, unit_cols))
        )
        for model, result in zip(models, score_models(test_df, shape, models))
    ]
    return create_local_dataframe(
        spark,
        results,
        "kind string, unit_no int, n_train bigint, n_test bigint, accuracy double",
    )
