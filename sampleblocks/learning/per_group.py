"""Fit one binary logistic regression per block or batch, each converged to its unique optimum.

Groups are counted first. Those guaranteed to fit in a single task are fitted in memory, all in one Spark job. Larger
groups are fitted together across the cluster, in about six scans that shuffle only partial sums. Both paths use the
same Newton solver, so a group's size affects the execution plan but not the resulting model.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sampleblocks.bounds import collect_bounded_summary, create_local_dataframe
from sampleblocks.cluster import checkpoint_summary
from sampleblocks.functions.records import RecordShape
from sampleblocks.kernels import logistic
from sampleblocks.kernels.models import fit_group
from sampleblocks.operators.moments import compute_feature_moments

# Maximum number of feature values for a single-task fit (80 MB of doubles).
MAX_TASK_VALUES = 10_000_000

# Maximum number of models held in one process or sent to executors at a time.
MODELS_PER_BATCH = 1_000

_MODEL_SCHEMA = "group_no int, n_train bigint, weights array<double>, coefficients array<double>, intercept double"


def fit_per_group(
    records: DataFrame,
    shape: RecordShape,
    group_col: str = "block_no",
    reg_param: float = 0.1,
    max_task_values: int = MAX_TASK_VALUES,
) -> DataFrame:
    """Fit a model for each value of the integer column ``group_col`` that has usable rows.

    The result has one row per group, with ``group_col``, ``n_train`` and the model parameters. ``reg_param`` is the
    strength of an L2 penalty on standardised features.
    """
    if len(shape.classes) != 2 or not reg_param > 0:
        raise ValueError(
            "logistic regressions per group need two classes and a positive reg_param"
        )
    schema = StructType.fromDDL(_MODEL_SCHEMA)
    fit_matrix = partial(logistic.fit_logistic, reg_param=reg_param)
    fit_in_task = partial(fit_group, fit_matrix, shape.width, to_arrow_schema(schema))
    records = records.selectExpr(f"{group_col} AS group_no", "label", "features").where(
        "group_no IS NOT NULL"
    )
    usable_df = records.where(shape.is_usable())
    # Include unusable rows in the count so that only the group column has to be read.
    large_groups = collect_bounded_summary(
        records.groupBy("group_no")
        .count()
        .where(f"count > {max_task_values // shape.width}")
    )
    models = (
        usable_df.where(
            ~F.col("group_no").isin([group_no for group_no, _ in large_groups])
        )
        .select("group_no", shape.class_no().alias("class_no"), "features")
        .groupBy("group_no")
        .applyInArrow(lambda table: fit_in_task(table), schema)
    )
    for start in range(0, len(large_groups), MODELS_PER_BATCH):
        batch_groups = [
            group_no for group_no, _ in large_groups[start : start + MODELS_PER_BATCH]
        ]
        batch_models = _fit_distributed(
            usable_df.where(F.col("group_no").isin(batch_groups)), shape, reg_param
        )
        rows = [
            [group_no, *(model[name] for name in schema.names[1:])]
            for group_no, model in batch_models.items()
        ]
        models = models.union(
            checkpoint_summary(
                create_local_dataframe(records.sparkSession, rows, schema)
            )
        )
    return models.withColumnRenamed("group_no", group_col)


def _fit_distributed(
    usable_df: DataFrame, shape: RecordShape, reg_param: float
) -> dict[int, dict]:
    examples = usable_df.select(
        "group_no", shape.class_no().alias("class_no"), "features"
    )
    # Append the class as an extra feature to compute the positive class rate in the same pass.
    with_class_df = examples.withColumn(
        "features", F.expr("array_append(features, double(class_no))")
    )
    moments = collect_bounded_summary(
        compute_feature_moments(with_class_df, shape.width + 1, ["group_no"])
    )
    solvers, train_sizes = {}, {}
    for group_no, group_moments in groupby(moments, lambda row: row.group_no):
        counts, means, stddevs = np.transpose(
            [(row.n_rows, row.mean, row.stddev or 0.0) for row in group_moments]
        )
        solvers[group_no] = logistic.NewtonSolver(
            means[:-1], stddevs[:-1], means[-1], reg_param
        )
        train_sizes[group_no] = int(counts[0])
    while active_solvers := {
        group_no: solver for group_no, solver in solvers.items() if not solver.is_done
    }:
        partial_sums = examples.where(
            F.col("group_no").isin(list(active_solvers))
        ).mapInArrow(
            partial(logistic.sum_by_group, active_solvers, shape.width),
            "group_no int, sums array<double>",
        )
        totals = partial_sums.groupBy("group_no").agg(
            Summarizer.sum(array_to_vector(F.col("sums")))
        )
        for group_no, total in collect_bounded_summary(totals, len(active_solvers)):
            active_solvers[group_no].advance(total.toArray())
    return {
        group_no: {"n_train": train_sizes[group_no]} | solver.model()
        for group_no, solver in solvers.items()
    }


def collect_models(models: DataFrame, max_models: int = MODELS_PER_BATCH) -> list[dict]:
    """Collect a small model table to the driver as dicts, converting lists to the NumPy arrays that kernels expect."""
    return [
        {
            name: np.array(value) if isinstance(value, list) else value
            for name, value in row.asDict().items()
        }
        for row in collect_bounded_summary(
            models.orderBy(models.columns[0]), max_models
        )
    ]


def iter_model_batches(
    models: DataFrame, batch_size: int = MODELS_PER_BATCH
) -> Iterator[list[dict]]:
    """Yield the models of a table of any size in batches of at most ``batch_size``, small enough to broadcast."""
    indexed_df = checkpoint_summary(models).selectExpr(
        "monotonically_increasing_id() AS position", "*"
    )
    cursor = -1
    while batch := collect_models(
        indexed_df.where(f"position > {cursor}").orderBy("position").limit(batch_size),
        batch_size,
    ):
        yield batch
        if len(batch) < batch_size:
            return
        cursor = batch[-1]["position"]
