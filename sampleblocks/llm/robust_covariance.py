"""Minimum covariance determinant (MCD) estimation for many groups at once, in pure Spark SQL.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest covariance
determinant (Rousseeuw and Van Driessen, 1999). It is approximated by concentration steps (C-steps): select the points
nearest to the current estimate, then refit. Each step aggregates moments by group and distance bucket, so points are
never sorted or collected per group, and groups can be of any size.

A *point* has a ``group`` and coordinates ``x0``, ``x1`` and so on. An *estimate* has a ``group``, the means ``m0``,
``m1``, ... and the lower Cholesky factor ``l0_0``, ``l1_0``, ... of the covariance.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import broadcast_if_small
from sampleblocks.llm.scratch import keep, temporary_tables

_BANDS_PER_OCTAVE = 32
_NORMAL_INTERQUARTILE_RANGE = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom, using its power series."""
    shape, half = dof / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class MinimumCovariance:
    """MCD estimator that uses the fraction ``support`` of each group's points.

    ``floors`` holds one standard deviation per coordinate, whose square is added to the covariance diagonal. This
    keeps the covariance invertible when most points have the same value, as with counts that are usually zero.
    Iteration stops when no log determinant decreases by more than ``tolerance``, or after ``max_steps``.
    """

    floors: Sequence[float]
    support: float = 0.75
    tolerance: float = 0.02
    max_steps: int = 12

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or min(self.floors) <= 0 or self.max_steps < 1:
            raise ValueError(
                "support must be from 0.5 to below 1, and floors and max_steps positive"
            )

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit one estimate per group, with ``n_points``, keeping the better of the median and mean initialisations."""
        with temporary_tables(points.sparkSession) as scratch:
            estimates = scratch.keep(self._starts(points))
            n_values = estimates.count() * len(estimates.columns)
            for _ in range(self.max_steps):
                estimates = scratch.keep(
                    self._step(
                        points.join(broadcast_if_small(estimates, n_values), "group")
                    )
                )
                if (
                    estimates.filter(
                        f"previous - log_determinant > {self.tolerance}"
                    ).count()
                    == 0
                ):
                    break
            best = F.min(
                F.struct("log_determinant", "start", "n_points", *self._parameters)
            )
            return keep(
                estimates.groupBy("group")
                .agg(best.alias("best"))
                .select("group", "best.*")
            )

    def with_distances(self, df: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis ``distance`` to a DataFrame of points joined with their estimates."""
        for i in self._axes:
            cross_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
            df = df.selectExpr("*", f"(x{i} - m{i}{cross_terms}) / l{i}_{i} AS z{i}")
        sum_of_squares = " + ".join(f"z{i} * z{i}" for i in self._axes)
        return df.selectExpr("*", f"{sum_of_squares} AS distance")

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    @property
    def _parameters(self) -> list[str]:
        return [*(f"m{i}" for i in self._axes), *(f"l{i}_{j}" for i, j in self._pairs)]

    def _starts(self, points: DataFrame) -> DataFrame:
        def build_initial_estimate(name: str, location: str, scale: str) -> str:
            fields = [f"'{name}' AS start", "double('inf') AS log_determinant"]
            fields += [f"{location.format(i=i)} AS m{i}" for i in self._axes]
            fields += [
                f"hypot({scale.format(i=i)}, {self.floors[i]}) AS l{i}_{i}"
                for i in self._axes
            ]
            fields += [f"0D AS l{i}_{j}" for i, j in self._pairs if i != j]
            return f"struct({', '.join(fields)})"

        # Exact percentiles store a count per distinct value, so round to keep the cardinality low.
        quartiles = "percentile(round(x{i}, 2), array(0.25, 0.5, 0.75))"
        iqr_scale = f"({quartiles}[2] - {quartiles}[0]) / {_NORMAL_INTERQUARTILE_RANGE}"
        robust = build_initial_estimate("median", f"{quartiles}[1]", iqr_scale)
        classical = build_initial_estimate("mean", "avg(x{i})", "stddev_pop(x{i})")
        initial_estimates = points.groupBy("group").agg(
            F.expr(f"array({robust}, {classical}) AS starts")
        )
        return initial_estimates.select("group", F.inline("starts"))

    def _step(self, joined_df: DataFrame) -> DataFrame:
        terms = {f"m{i}": f"x{i}" for i in self._axes} | {
            f"p{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs
        }
        window = "PARTITION BY group, start"
        buckets_df = (
            self.with_distances(joined_df.drop("previous"))
            .selectExpr(
                "*",
                "log_determinant AS previous",
                f"floor({_BANDS_PER_OCTAVE} * log2(1 + distance)) AS band",
            )
            .groupBy("group", "start", "previous", "band")
            .agg(
                F.expr("count(*) AS n"),
                *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
            )
            .selectExpr(
                "*",
                f"sum(n) OVER ({window}) AS n_points",
                f"sum(n) OVER ({window} ORDER BY band) - n AS n_nearer",
            )
            # The bucket containing the support cutoff gets a fractional weight.
            .selectExpr(
                "*",
                f"least(1, greatest(0, (ceil({self.support} * n_points) - n_nearer) / n)) AS share",
            )
        )
        means = (
            F.expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in terms
        )
        return self._factorise(
            buckets_df.groupBy("group", "start", "previous", "n_points").agg(*means)
        )

    def _factorise(self, moments: DataFrame) -> DataFrame:
        """Compute the Cholesky factors from the first and second moments, one column at a time."""
        # Consistency correction: truncating a normal distribution to its nearest points shrinks the covariance by
        # this factor.
        cutoff = chi_square_quantile(self.support, len(self.floors))
        consistency_factor = chi_square_cdf(cutoff, len(self.floors) + 2) / self.support

        def build_residual(i: int, j: int) -> str:
            cross_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            return f"((p{i}_{j} - m{i} * m{j}) / {consistency_factor}D{cross_terms})"

        for j in self._axes:
            pivot = f"sqrt({build_residual(j, j)} + pow({self.floors[j]}, 2))"
            below_diagonal = (
                f"{build_residual(i, j)} / {pivot} AS l{i}_{j}"
                for i in self._axes[j + 1 :]
            )
            moments = moments.selectExpr("*", f"{pivot} AS l{j}_{j}", *below_diagonal)
        log_determinant = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        output_cols = "group", "start", "previous", "n_points", *self._parameters
        return moments.selectExpr(*output_cols, f"{log_determinant} AS log_determinant")
