"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in pure Spark SQL.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest covariance
determinant. It is found by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): compute each point's
distance under the current estimate, then refit on the closest points. C-steps converge to a local minimum, so the
better of two initialisations is kept: the classical estimate and the median ball (Olive, 2004). Every covariance is
regularised by adding the identity matrix (Boudt et al., 2020), so it stays invertible when a feature is nearly
constant. Features must therefore be scaled so that a standard deviation below 1 is negligible.

A step never sorts the points. It sums their moments per narrow distance bin (``shell``) with map-side partial
aggregation, then selects bins by increasing distance, giving the last a fractional weight. Every point is therefore
used, and no group becomes a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chalkreel.llm.rows import stored
from chalkreel.operators.ranking import first_per_key

# Features are quantised to this many steps per unit. This makes their sums exact in any order and limits the number
# of distinct values the median aggregate must buffer.
GRID = 64
# Distance bins per unit of ``ln(1 + squared distance)``.
SHELLS = 64
# An estimate has converged once a C-step lowers its log-determinant by less than this.
TOLERANCE = 0.01
# The final, reweighted estimate uses all points within this quantile of the raw MCD estimate.
REWEIGHTED_SHARE = 0.975

# The join between points and estimates is salted into slices of roughly this many points or more, so a large group
# is spread over many tasks even when there are too many estimates to broadcast.
_MIN_SLICE_SIZE = 256
# In-place Gauss-Jordan elimination. The pivots of a positive definite matrix are positive, and their product is its
# determinant.
_INVERT_COVARIANCE_SQL = """
    aggregate(
        sequence(0, size(covariance) - 1),
        struct(covariance AS precision, 0D AS log_det),
        (so_far, p) -> struct(
            transform(so_far.precision, (cells, i) -> transform(cells, (cell, j) ->
                CASE WHEN i = p AND j = p THEN 1 WHEN i = p THEN cell WHEN j = p THEN -cell
                     ELSE cell * so_far.precision[p][p] - cells[p] * so_far.precision[p][j]
                END / so_far.precision[p][p])) AS precision,
            so_far.log_det + ln(so_far.precision[p][p]) AS log_det))
"""


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF at a positive ``value`` using the incomplete gamma series."""
    shape, x = dof / 2, value / 2
    terms = range(int(4 * x) + 50)
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class RobustCovariance:
    """MCD estimator over feature ``columns``. At least a ``support`` fraction of each group must be inliers."""

    def __init__(self, columns: Sequence[str], support: float = 0.5):
        if not 0.5 <= support <= 1:
            raise ValueError("The support lies between one half and 1.")
        self.columns = list(columns)
        self.support = support
        self._pairs = list(combinations_with_replacement(range(len(columns)), 2))
        self._moments = {
            "n": "1D",
            **{f"sum_{i}": column for i, column in enumerate(columns)},
            **{f"sum_{i}_{j}": f"{columns[i]} * {columns[j]}" for i, j in self._pairs},
        }

    def fit(self, points: DataFrame) -> DataFrame:
        """Estimate ``centre`` and ``precision`` (inverse covariance) per ``pool``. All ``points`` must be finite."""
        slice_counts = stored(
            points.groupBy("pool").agg(_slices(points).alias("slices"))
        )
        quantised_exprs = (
            f"rint({column} * {GRID}) / {GRID} AS {column}" for column in self.columns
        )
        salted_keys = (
            "struct(pool AS name, slices) AS pool",
            "pmod(xxhash64(monotonically_increasing_id()), slices) AS slice",
        )
        points = stored(
            points.join(slice_counts, "pool").selectExpr(*salted_keys, *quantised_exprs)
        )

        unconverged = stored(_replicate_per_slice(self._starts(points)))
        steps = []
        # The determinant is bounded below by 1, so the loop always terminates.
        while True:
            observation = Observation()
            improved = F.expr(f"log_det < before - {TOLERANCE}")
            step = _replicate_per_slice(self._concentrate(points, unconverged))
            steps.append(
                stored(step.observe(observation, F.count_if(improved).alias("n")))
            )
            if not observation.get["n"]:
                break
            unconverged = steps[-1].filter(improved)

        candidates = reduce(DataFrame.union, steps).filter("slice = 0").drop("slice")
        best = stored(
            _replicate_per_slice(
                first_per_key(candidates, ["pool"], ["log_det", "start", "before"])
            )
        )
        threshold = chi_squared_quantile(REWEIGHTED_SHARE, len(self.columns))
        inliers = self.with_distances(points, best).filter(
            F.col("squared_distance") <= threshold
        )
        reweighted = self._estimates(
            inliers.groupBy("pool").agg(*self._sums()), REWEIGHTED_SHARE
        )
        return stored(reweighted.selectExpr("pool.name AS pool", "centre", "precision"))

    def with_distances(
        self, points: DataFrame, estimates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``points`` with the ``estimates`` of their ``pool``, and add the Mahalanobis ``squared_distance``."""
        flattened = estimates.selectExpr(
            "* EXCEPT (centre, precision)",
            *(f"centre[{i}] AS _centre_{i}" for i in range(len(self.columns))),
            *(
                f"precision[{i}][{j}] * {1 + (i != j)} AS _weight_{i}_{j}"
                for i, j in self._pairs
            ),
        )
        deltas = [f"({column} - _centre_{i})" for i, column in enumerate(self.columns)]
        terms = (
            f"{delta} * ({' + '.join(f'_weight_{i}_{j} * {deltas[j]}' for j in range(i, len(deltas)))})"
            for i, delta in enumerate(deltas)
        )
        join_keys = [
            column for column in ("pool", "slice") if column in estimates.columns
        ]
        output_cols = [
            *points.columns,
            *estimates.drop(*join_keys, "centre", "precision").columns,
        ]
        return points.join(flattened, join_keys, how).selectExpr(
            *output_cols, f"abs({' + '.join(terms)}) AS squared_distance"
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        median = F.array(*map(F.median, self.columns)).alias("median")
        classical = self._estimates(
            points.groupBy("pool").agg(median, *self._sums()), 1
        )
        identity = "transform(precision, (cells, i) -> transform(cells, (cell, j) -> if(i = j, 1D, 0D)))"
        median_ball = (
            f"struct('ball' AS start, median AS centre, {identity} AS precision)"
        )
        initial_estimates = f"inline(array(struct('classical' AS start, centre, precision), {median_ball}))"
        return classical.selectExpr(
            "pool", initial_estimates, "double('inf') AS log_det"
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step for each ``pool`` and ``start``, keeping the previous ``log_det`` as ``before``."""
        current = estimates.selectExpr(
            "pool", "slice", "start", "centre", "precision", "log_det AS before"
        )
        bin_id = F.expr(f"int({SHELLS} * log1p(squared_distance)) AS shell")
        bins = (
            self.with_distances(points, current)
            .groupBy("pool", "start", "before", bin_id)
            .agg(*self._sums())
        )
        support_size = f"{self.support}D * sum(n) OVER (PARTITION BY pool, start)"
        n_preceding = "(sum(n) OVER (PARTITION BY pool, start ORDER BY shell) - n)"
        selected_bins = bins.selectExpr(
            "*", f"least(1D, ({support_size} - {n_preceding}) / n) AS taken"
        ).filter("taken > 0")
        weighted_sums = (
            F.expr(f"sum(taken * {name}) AS {name}") for name in self._moments
        )
        return self._estimates(
            selected_bins.groupBy("pool", "start", "before").agg(*weighted_sums),
            self.support,
        )

    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()
        ]

    def _estimates(self, sums: DataFrame, fraction: float) -> DataFrame:
        """Convert the moments of each group's closest ``fraction`` to ``centre``, ``precision`` and ``log_det``."""
        dims = range(len(self.columns))
        # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
        correction = fraction / chi_squared_cdf(
            chi_squared_quantile(fraction, len(dims)), len(dims) + 2
        )

        def covariance_expr(i: int, j: int) -> str:
            return f"{correction}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {int(i == j)}"

        other_cols = [column for column in sums.columns if column not in self._moments]
        centre = ", ".join(f"sum_{i} / n" for i in dims)
        covariance = ", ".join(
            f"array({', '.join(covariance_expr(i, j) for j in dims)})" for i in dims
        )
        estimates = sums.selectExpr(
            *other_cols,
            f"array({centre}) AS centre",
            f"array({covariance}) AS covariance",
        )
        return estimates.selectExpr(
            *other_cols, "centre", f"inline(array({_INVERT_COVARIANCE_SQL}))"
        )


def _slices(points: DataFrame) -> Column:
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.least(F.ceil(F.count("*") / _MIN_SLICE_SIZE), F.lit(n_partitions))


def _replicate_per_slice(estimates: DataFrame) -> DataFrame:
    return estimates.selectExpr("*", "explode(sequence(0, pool.slices - 1)) AS slice")
