"""Box plot statistics: quartiles, whiskers and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.operators.frequencies import value_counts
from auscult.operators.keyed import null_safe_join
from auscult.operators.reshape import aggregate_columns, to_long
from auscult.operators.running import with_running_totals
from auscult.runtime import broadcast_if_small

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The outlier fences are this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def _quantile(probability: float) -> Column:
    """Build an aggregate expression for a linearly interpolated quantile over value counts with running totals."""
    position = f"{probability}D * (n_total - 1)"
    lower = f"min(IF(n_so_far > floor({position}), value, NULL))"
    upper = f"min(IF(n_so_far > ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
    )


def _quartiles_and_fences(
    cumulative_counts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles and outlier fences per group.

    Avoids Spark's ``percentile``, which would hold all of a group's distinct values in one task.
    """
    quartiles = cumulative_counts.groupBy(*key).agg(
        *(_quantile(probability).alias(name) for name, probability in QUARTILES.items())
    )
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = {
        "low_fence": F.col("q1") - fence_offset,
        "high_fence": F.col("q3") + fence_offset,
    }
    return broadcast_if_small(quartiles.withColumns(fences))


def medians(counts: DataFrame) -> DataFrame:
    """Compute the exact ``median`` of each column from its value counts."""
    cumulative_counts = with_running_totals(counts, ["column_name"], ["value"], ["n"])
    return cumulative_counts.groupBy("column_name").agg(_quantile(0.5).alias("median"))


def boxplot_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact box plot statistics per column and group.

    Each whisker ends at the most extreme value within the fences, or at the quartile if that is further out.
    """
    key = ["column_name", *by]
    cumulative_counts = with_running_totals(counts, key, ["value"], ["n"])
    within_fences = "value BETWEEN low_fence AND high_fence"
    stats = (
        null_safe_join(
            cumulative_counts, _quartiles_and_fences(cumulative_counts, key), key
        )
        .groupBy(*key, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"least(q1, min(IF({within_fences}, value, NULL))) AS low_whisker"),
            F.expr(
                f"greatest(q3, max(IF({within_fences}, value, NULL))) AS high_whisker"
            ),
            F.expr(f"sum(IF({within_fences}, 0, n)) AS n_outliers"),
        )
    )
    return stats.select(
        *key, "n", "low_whisker", *QUARTILES, "high_whisker", "n_outliers"
    )


def find_outliers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return the values strictly outside the fences of their column and group, with ``side`` as 'low' or 'high'."""
    key = ["column_name", *by]
    fences = _quartiles_and_fences(
        with_running_totals(value_counts(df, columns, by), key, ["value"], ["n"]), key
    )
    long_df = null_safe_join(to_long(df, columns, [*keep, *by]), fences, key)
    side = F.expr("IF(value < low_fence, 'low', 'high') AS side")
    return long_df.filter("value < low_fence OR value > high_fence").select(
        *keep, *key, "value", side
    )


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], accuracy: int = 4_000
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max in a single pass.

    The rank error of the quartiles is at most about ``n / accuracy``.
    """
    probabilities = ", ".join(f"{probability}D" for probability in QUARTILES.values())
    stats = aggregate_columns(
        df,
        columns,
        by,
        n="count({0})",
        min_value="min({0})",
        quartiles=f"percentile_approx({{0}}, array({probabilities}), {accuracy})",
        max_value="max({0})",
    )
    quartiles = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return stats.select(*by, "column_name", "n", "min_value", *quartiles, "max_value")
