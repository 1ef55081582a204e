"""Mergeable per-column summary statistics: count, mean, variance, min and max.

A moments table has ``column_name``, ``n``, ``mean``, ``m2`` (the sum of squared deviations from the mean),
``min_value`` and ``max_value``, in addition to its grouping columns. Groups, loads or batches can be merged without
rescanning the source rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.weighted import weighted_comoment, weighted_mean
from auscult.operators.reshape import aggregate_columns


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute moments per column and group, ignoring missing values. Supports streaming DataFrames."""
    value = "nanvl(double({0}), NULL)"
    moments = aggregate_columns(
        df,
        columns,
        by,
        n=f"count({value})",
        mean=f"try_divide(sum({value}), count({value}))",
        m2=f"var_pop({value}) * count({value})",
        min_value=f"min({value})",
        max_value=f"max({value})",
    )
    return _correct_constant_moments(moments)


def compute_moments_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the moments of the source data from its value counts."""
    value = F.col("value")
    partial_moments = counts.withColumns(
        {"mean": value, "m2": F.lit(0.0), "min_value": value, "max_value": value}
    )
    return merge_moments(partial_moments, by)


def merge_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial moments, grouping on the ``by`` columns and ``column_name``."""
    merged = moments.groupBy(*by, "column_name").agg(
        F.sum("n").alias("n"),
        weighted_mean("mean", "n").alias("mean"),
        (F.sum("m2") + F.abs(weighted_comoment("mean", "mean", "n"))).alias("m2"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    return _correct_constant_moments(merged)


def summarise_moments(moments: DataFrame) -> DataFrame:
    """Replace ``m2`` with the sample standard deviation ``stddev``, which is null for fewer than two values."""
    stddev = F.expr("CASE WHEN n > 1 THEN sqrt(m2 / (n - 1)) END")
    return moments.withColumn("m2", stddev).withColumnRenamed("m2", "stddev")


def compute_group_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute each group's row count ``n`` and column means, keeping the original column names."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"), *(F.avg(name).alias(name) for name in columns)
    )


def _correct_constant_moments(moments: DataFrame) -> DataFrame:
    """Correct floating-point rounding error for constant columns, so that ``m2 = 0`` reliably identifies them."""
    return moments.withColumns(
        {
            "mean": F.expr("IF(min_value = max_value, min_value, mean)"),
            "m2": F.expr("IF(min_value = max_value, 0D, m2)"),
        }
    )
