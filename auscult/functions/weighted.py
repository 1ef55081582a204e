"""Weighted aggregates over pre-aggregated rows, such as value counts or partial means."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.functions.names import quoted


def _weighted_mean_sql(value: str, weight: str) -> str:
    return f"try_divide(sum({weight} * {value}), sum({weight}))"


def weighted_mean(value: str, weight: str) -> Column:
    """Return the mean of ``value`` weighted by ``weight``, or null if the total weight is zero or null."""
    return F.expr(_weighted_mean_sql(quoted(value), quoted(weight)))


def weighted_comoment(x: str, y: str, weight: str) -> Column:
    """Compute ``sum(weight * (x - mean_x) * (y - mean_y))`` around the weighted means in one pass.

    Summing raw products causes catastrophic cancellation when values are large relative to their spread. This uses an
    equivalent form with two unweighted covariances, which Spark accumulates around running means.
    """
    x = quoted(x)
    y = quoted(y)
    weight = quoted(weight)
    return F.expr(
        f"count({x}) * (covar_pop({weight} * {x}, {y}) - {_weighted_mean_sql(x, weight)} * covar_pop({weight}, {y}))"
    )
