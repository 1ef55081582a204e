"""Gaussian kernel density estimation (KDE) with Scott's bandwidth: sample standard deviation times ``n ** -0.2``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.operators.keyed import null_safe_join, with_group_aggregates
from auscult.operators.moments import (
    compute_column_moments,
    summarise_moments,
    compute_moments_from_counts,
)
from auscult.operators.reshape import to_long
from auscult.runtime import broadcast_if_small

DEFAULT_GRID_POINTS = 200

# Beyond this many bandwidths, the kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39

# At this resolution, replacing values with their bin mean changes a kernel by less than 0.3%, even at the cutoff.
_BINS_PER_BANDWIDTH = 256


def compute_kde(counts: DataFrame, n_points: int = DEFAULT_GRID_POINTS) -> DataFrame:
    """Compute each column's exact KDE at ``n_points`` evenly spaced points from its min ``lo`` to its max ``hi``.

    Cost scales with the number of distinct values, not rows. ``counts`` is read twice, so checkpoint it first.
    """
    moments = compute_moments_from_counts(counts).withColumnsRenamed(
        {"min_value": "lo", "max_value": "hi"}
    )
    kde_params = _compute_kde_params(moments, ["column_name"])
    return _sum_kernels(
        counts.selectExpr("column_name", "value", "n AS weight"),
        kde_params,
        ["column_name"],
        n_points,
    )


def compute_binned_kde(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    n_points: int = DEFAULT_GRID_POINTS,
) -> DataFrame:
    """Approximate the KDE per column and group to within 0.3%, over the column's range across all groups.

    Intended for high-cardinality columns: values are aggregated into narrow bins before the shuffle, so shuffle size
    depends on the bandwidth rather than the number of distinct values. ``df`` must have no missing values.
    """
    key = ["column_name", *by]
    moments = compute_column_moments(df, columns, by)
    kde_params = _compute_kde_params(
        with_group_aggregates(
            moments, ["column_name"], lo=F.min("min_value"), hi=F.max("max_value")
        ),
        key,
    )
    bin_index = F.expr(f"rint((value - lo) / bandwidth * {_BINS_PER_BANDWIDTH})").alias(
        "cell"
    )
    binned = null_safe_join(to_long(df, columns, by), kde_params, key).groupBy(
        *key, bin_index
    )
    return _sum_kernels(
        binned.agg(F.avg("value").alias("value"), F.count("*").alias("weight")),
        kde_params,
        key,
        n_points,
    )


def _compute_kde_params(moments: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the count, range and bandwidth of each density curve, excluding constant groups."""
    non_constant = summarise_moments(moments).filter("stddev > 0")
    return broadcast_if_small(
        non_constant.select(
            *key, "n", "lo", "hi", F.expr("stddev * pow(n, -0.2D) AS bandwidth")
        )
    )


def _sum_kernels(
    weighted_values: DataFrame, kde_params: DataFrame, key: Sequence[str], n_points: int
) -> DataFrame:
    """Evaluate the weighted kernel of each ``value`` at the grid points within the cutoff, then sum per grid point."""
    last_index = n_points - 1
    grid_value = f"lo + point * (hi - lo) / {last_index}"

    def grid_index_expr(n_bandwidths: int) -> str:
        return f"greatest(0, least({last_index}, (value + {n_bandwidths} * bandwidth - lo) / (hi - lo) * {last_index}))"

    points_in_range = f"sequence(int(floor({grid_index_expr(-_KERNEL_CUTOFF)})), int(ceil({grid_index_expr(_KERNEL_CUTOFF)})))"
    contributions = (
        null_safe_join(weighted_values, kde_params, key)
        .withColumn("point", F.explode(F.expr(points_in_range)))
        .withColumn("z", F.expr(f"({grid_value} - value) / bandwidth"))
        .select(*key, "point", F.expr("weight * exp(-z * z / 2) AS height"))
    )
    zero_grid = kde_params.select(
        *key,
        F.expr(f"explode(sequence(0, {last_index})) AS point"),
        F.lit(0.0).alias("height"),
    )
    kernel_sums = (
        contributions.unionByName(zero_grid)
        .groupBy(*key, "point")
        .agg(F.sum("height").alias("height"))
    )
    return null_safe_join(kernel_sums, kde_params, key).select(
        *key,
        "point",
        F.expr(f"{grid_value} AS value"),
        F.expr("height / (n * bandwidth * sqrt(2 * pi())) AS density"),
        "n",
        "lo",
        "hi",
    )
