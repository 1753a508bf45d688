"""Random assignment of rows to blocks and to splits. None of these operators triggers a shuffle."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import require_positive
from sampleblocks.functions.draws import (
    DEFAULT_SEED,
    FILE_POSITION,
    Key,
    sample_blocks,
    uniform_fraction,
    uniform_int,
)

TRAIN_TEST_WEIGHTS = {"train": 0.9, "test": 0.1}


def rename_conflicting_columns(df: DataFrame, *reserved_names: str) -> DataFrame:
    """Prefix each column that conflicts with ``reserved_names`` with ``source_`` until its name is unique."""
    for name in df.columns:
        if name.lower() in reserved_names:
            existing_names = {column.lower() for column in df.columns}
            new_name = name
            while new_name.lower() in existing_names:
                new_name = f"source_{new_name}"
            df = df.withColumnRenamed(name, new_name)
    return df


def assign_blocks(
    df: DataFrame, n_blocks: int, key: Key = FILE_POSITION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a ``block_no``, drawn independently and uniformly from 0 to ``n_blocks - 1``.

    ``key`` must be unique per row, because rows with equal keys share a block. The default works for rows read
    from Parquet, including duplicates; pass other inputs through :func:`sampleblocks.cluster.materialise` first.
    Supports streaming DataFrames. An existing ``block_no`` is overwritten; use
    :func:`rename_conflicting_columns` to preserve it.
    """
    require_positive(n_blocks=n_blocks)
    return df.withColumn("block_no", uniform_int(n_blocks, key, seed, "block"))


def mark_sampled_blocks(
    df: DataFrame,
    n_blocks: int,
    n_drawn: int,
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign blocks, sample ``n_drawn`` of them and flag their rows with ``is_drawn``."""
    if n_drawn > n_blocks:
        raise ValueError(f"cannot draw {n_drawn} of {n_blocks} blocks")
    is_drawn = F.col("block_no").isin(sample_blocks(range(n_blocks), n_drawn, seed))
    return assign_blocks(df, n_blocks, key, seed).withColumn("is_drawn", is_drawn)


def merge_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
    """Merge whole blocks into ``n_blocks`` larger ones. A union of random samples is still a random sample."""
    require_positive(n_blocks=n_blocks)
    return df.withColumn("block_no", F.pmod("block_no", F.lit(n_blocks)))


def split_blocks(
    df: DataFrame,
    n_blocks: int,
    factor: int,
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split each of ``n_blocks`` blocks; block b becomes ``factor`` blocks numbered from ``factor * b``."""
    require_positive(factor=factor)
    # Salt with the block count so that successive splits with the same seed are independent.
    sub_block_no = uniform_int(factor, key, seed, f"part of {n_blocks}")
    return df.withColumn("block_no", F.expr(f"block_no * {factor:d}") + sub_block_no)


def assign_splits(
    df: DataFrame,
    weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a ``split`` from the names in ``weights``, with probability proportional to its weight.

    Assignment is deterministic per key, so the splits stay disjoint and exhaustive when read separately.
    """
    total_weight = sum(weights.values())
    if not 0 < total_weight < math.inf or min(weights.values()) < 0:
        raise ValueError(
            f"weights must be finite, not negative and not all 0, got {dict(weights)}"
        )
    random_fraction = uniform_fraction(key, seed, "split")
    *names, last_split = weights
    split = F.lit(last_split)
    for name, cumulative_weight in reversed(
        list(zip(names, accumulate(weights.values())))
    ):
        split = F.when(
            random_fraction < cumulative_weight / total_weight, name
        ).otherwise(split)
    return df.withColumn("split", split)
