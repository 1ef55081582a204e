"""Value counts and the reports derived from them.

A counts table has ``column_name``, ``value`` and ``n``, in addition to its grouping columns.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.missing import is_missing
from auscult.operators.keyed import with_group_aggregates
from auscult.operators.reshape import to_long
from auscult.runtime import broadcast_if_small, checkpoint

DEFAULT_BINS = 20


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value per column and group in a single scan."""
    return (
        to_long(df, columns, by)
        .groupBy("column_name", *by, "value")
        .agg(F.count("*").alias("n"))
    )


def compute_proportions(df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute each group's row count ``n`` and its ``share`` of all rows."""
    counts = df.groupBy(*by).agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())


def compute_rates(
    df: DataFrame,
    by: Sequence[Column | str],
    condition: Column,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Compute each group's row count ``n``, the count ``n_hits`` of rows matching ``condition``, and their ``rate``.

    ``rate_low`` and ``rate_high`` bound the Wilson score interval, which remains reliable for small groups and for
    rates near 0 or 1.
    """
    z = NormalDist().inv_cdf((1 + confidence_level) / 2)
    n, hits = F.col("n"), F.col("n_hits")
    centre = (hits + z**2 / 2) / (n + z**2)
    margin = z * F.sqrt(hits / n * (n - hits) + z**2 / 4) / (n + z**2)
    rate_columns = {
        "rate": hits / n,
        "rate_low": F.when(hits > 0, centre - margin).otherwise(0.0),
        "rate_high": F.when(hits < n, centre + margin).otherwise(1.0),
    }
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("n"), F.count_if(condition).alias("n_hits"))
        .withColumns(rate_columns)
    )


def crosstab(
    df: DataFrame,
    by: Sequence[str],
    label_col: str,
    n_classes: int,
    weight: Column | None = None,
) -> DataFrame:
    """Count each group's rows per class (``n_0``, ``n_1``, ...) and overall (``n_total``). Absent classes count 0."""
    weight = F.lit(1) if weight is None else weight
    class_counts = (
        F.sum(F.when(F.col(label_col) == k, weight).otherwise(0)).alias(f"n_{k}")
        for k in range(n_classes)
    )
    return df.groupBy(*by).agg(*class_counts, F.sum(weight).alias("n_total"))


def _compute_value_ranges(counts: DataFrame) -> DataFrame:
    """Compute each column's min ``lo``, max ``hi`` and total count. The result is broadcast if small."""
    aggregates = (
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.sum("n").alias("n_values"),
    )
    return broadcast_if_small(counts.groupBy("column_name").agg(*aggregates))


def _bin_index(n_bins: int) -> Column:
    """Assign ``value`` to one of ``n_bins`` equal-width bins from ``lo`` to ``hi``, clamping out-of-range values."""
    return F.expr(
        f"IF(lo = hi, 0, int(greatest(0, least({n_bins - 1}, {n_bins} * (value - lo) / (hi - lo)))))"
    )


def compute_histogram(counts: DataFrame, n_bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute a histogram per column with ``n_bins`` equal-width bins from its min to its max, including empty bins.

    A bin includes its lower edge; the last one includes both. ``counts`` is read twice, so checkpoint it first.
    """
    ranges = _compute_value_ranges(counts)
    binned = counts.join(ranges, "column_name").select(
        "column_name", "lo", "hi", _bin_index(n_bins).alias("bin"), "n"
    )
    empty_bins = ranges.selectExpr(
        "column_name",
        "lo",
        "hi",
        f"explode(sequence(0, {n_bins - 1})) AS bin",
        "0L AS n",
    )
    bin_counts = (
        binned.unionByName(empty_bins)
        .groupBy("column_name", "lo", "hi", "bin")
        .agg(F.sum("n").alias("n"))
    )
    return bin_counts.selectExpr(
        "column_name",
        "bin",
        f"lo + bin * (hi - lo) / {n_bins} AS lower_edge",
        f"lo + (bin + 1) * (hi - lo) / {n_bins} AS upper_edge",
        "n",
    )


def compute_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    by: Sequence[str],
    coded: Sequence[str],
    binned: Sequence[str],
) -> DataFrame:
    """Compute the total variation ``distance`` from the baseline per group and column: 0 if identical, 1 if disjoint.

    The ``coded`` columns are compared value by value, the ``binned`` ones in histogram bins over the baseline's range.
    Missing values are excluded, and an empty baseline returns no rows.
    """
    columns = [*coded, *binned]
    baseline_counts = checkpoint(
        value_counts(baseline_df, columns).filter(~is_missing("value"))
    )
    ranges = _compute_value_ranges(baseline_counts)
    bucket = (
        F.when(F.col("column_name").isin(*binned), _bin_index(DEFAULT_BINS))
        .otherwise(F.col("value"))
        .alias("bucket")
    )

    baseline_buckets = baseline_counts.join(ranges, "column_name").groupBy(
        "column_name", bucket
    )
    expected = baseline_buckets.agg(F.expr("sum(n) / max(n_values) AS expected"))
    long_df = (
        to_long(current_df, columns, by)
        .filter(~is_missing("value"))
        .join(ranges, "column_name")
    )
    bucket_counts = long_df.groupBy(*by, "column_name", bucket).agg(
        F.count("*").alias("n")
    )
    observed = with_group_aggregates(
        bucket_counts, [*by, "column_name"], total=F.sum("n")
    )

    joined = observed.join(expected, ["column_name", "bucket"], "left")
    # Both distributions sum to 1, so the sum of positive differences equals half the sum of absolute differences.
    # Only the buckets present in the group are therefore needed.
    distance = F.expr(
        "least(1D, sum(greatest(0D, n / total - coalesce(expected, 0D))))"
    )
    return joined.groupBy(*by, "column_name").agg(
        F.sum("n").alias("n"), distance.alias("distance")
    )
