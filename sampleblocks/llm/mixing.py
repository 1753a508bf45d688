"""Mix sources to target weights using Poisson resampling.

A source is upsampled if its target share exceeds the data it has, and downsampled if it has more than it needs. One
rule covers both: each document's copy count is Poisson distributed, with its source's sampling rate as the mean. The
count is the inverse CDF evaluated at a hash of the document, so sampling is deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import broadcast_if_small
from sampleblocks.llm.columns import unique_column_name, text_or_empty
from sampleblocks.llm.scratch import keep

# Beyond this many standard deviations from the mean, the tail probability is below the resolution of a uniform draw.
_TAIL_DEVIATIONS = 9
_TAIL_MARGIN = 12
_DRAW_BITS = 53
_COPIES_PER_RUN = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source_col: str = "source",
) -> DataFrame:
    """Return one row per source, with ``source``, ``size``, ``target_share`` and ``rate`` (mean copies per document).

    Shares are proportional to ``weights``; unlisted sources get 0, and sources with no documents are ignored. Without
    weights, shares are proportional to ``size ** (1 / temperature)``. Each document has size 1 unless ``size`` gives
    an expression such as its token count, where null counts as 0. The expected output size is ``epochs`` times the
    input size. Null is treated as a separate source.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
    ):
        raise ValueError(
            "the temperature must be positive, and weights and epochs finite and not negative"
        )
    doc_size = (
        F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    )
    sizes = docs.select(
        F.col(source_col).cast("string").alias("source"), doc_size.alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _source_weight(F.col("source"), weights)
    )
    sources = keep(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (total_size or 0.0), F.col("size")), F.lit(0.0)
    )
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample each row at its source's rate in ``rates``, and return all copies in a global random order.

    Adds a zero-based ``copy_no`` and the sort key ``shuffle_key``. Sampling depends only on the seed and on a row's
    id, source and text, any of which may be null, so duplicate rows each get the same number of copies. Rows whose
    source has no rate are dropped. The texts are scanned once, and the result has ``spark.sql.shuffle.partitions``
    partitions of roughly equal size.
    """
    cdf_col, hash_col, n_copies_col, chunk_start_col = (
        unique_column_name(docs, name) for name in ("law", "draw", "n_copies", "run")
    )
    cdfs = _poisson_cdfs(rates.filter(F.col("rate") > 0))
    n_entries, max_rate = cdfs.agg(F.sum(F.size("cumulative")), F.max("rate")).first()
    cdfs = broadcast_if_small(cdfs.select(F.struct("*").alias(cdf_col)), n_entries or 0)
    source = F.col(source_col).cast("string")
    chunks = (
        docs.join(cdfs, source.eqNullSafe(F.col(cdf_col)["source"]))
        .withColumn(
            hash_col,
            F.xxhash64(
                F.lit(f"mix-{seed}"),
                F.col(id_col).cast("long"),
                source,
                text_or_empty(text_col),
            ),
        )
        .withColumn(n_copies_col, _inverse_cdf(F.col(cdf_col), F.col(hash_col)))
        .withColumn(
            chunk_start_col,
            F.explode(_range_array(F.lit(0), F.col(n_copies_col), _COPIES_PER_RUN)),
        )
        .drop(cdf_col)
    )
    if (max_rate or 0) > _COPIES_PER_RUN:
        # Avoid skew: a small, heavily weighted source spans few partitions, which would generate all of its copies.
        chunks = chunks.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, hash_col, chunk_start_col
        )
    copy_numbers = _range_array(
        F.col(chunk_start_col),
        F.least(F.col(n_copies_col), F.col(chunk_start_col) + _COPIES_PER_RUN),
        1,
    )
    replicated = chunks.withColumn("copy_no", F.explode(copy_numbers)).withColumn(
        "shuffle_key", F.xxhash64(hash_col, "copy_no")
    )
    return _sort_by_hash(
        replicated.drop(hash_col, n_copies_col, chunk_start_col), "shuffle_key"
    )


def _sort_by_hash(df: DataFrame, hash_col: str) -> DataFrame:
    """Sort by a 64-bit hash. Equal-width hash ranges give balanced partitions without ``orderBy``'s sampling pass."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    high_bits = F.shiftright(hash_col, 32) + (1 << 31)
    return df.repartitionById(
        n_partitions, F.shiftright(high_bits * n_partitions, 32).cast("int")
    ).sortWithinPartitions(hash_col)


def _source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    lookup = F.map_from_arrays(
        F.lit(list(named_weights)), F.lit(list(named_weights.values()))
    ).cast("map<string, double>")
    weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
        F.try_element_at(lookup, source)
    )
    return F.coalesce(weight, F.lit(0.0))


def _range_array(start: Column, end: Column, step: int) -> Column:
    return F.when(
        start < end, F.sequence(start.cast("long"), end - 1, F.lit(step).cast("long"))
    )


def _prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, with a leading zero."""
    return F.aggregate(
        values,
        F.array(F.lit(0.0)),
        lambda acc, value: F.array_append(acc, F.element_at(acc, -1) + value),
    )


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's truncated Poisson CDF, where ``cumulative[i]`` is the unnormalised ``P(X < lowest + i)``.

    Probabilities are computed relative to that of ``lowest`` from successive ratios, to avoid underflow at large rates.
    """
    rate = F.col("rate")
    half_width = _TAIL_DEVIATIONS * F.sqrt(rate) + _TAIL_MARGIN
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    log_ratios = F.transform(
        F.sequence(min_count + 1, F.ceil(rate + half_width)),
        lambda count: F.log(rate / count),
    )
    relative_probs = F.transform(
        _prefix_sums(log_ratios), lambda log_prob: F.exp(log_prob)
    )
    return rates.select(
        "source",
        "rate",
        min_count.alias("lowest"),
        _prefix_sums(relative_probs).alias("cumulative"),
    )


def _inverse_cdf(cdf: Column, row_hash: Column) -> Column:
    uniform = F.shiftrightunsigned(row_hash, 64 - _DRAW_BITS) / float(1 << _DRAW_BITS)
    threshold = uniform * F.element_at(cdf["cumulative"], -1)
    return (
        cdf["lowest"]
        + F.size(F.filter(cdf["cumulative"], lambda cum_prob: cum_prob <= threshold))
        - 1
    )
