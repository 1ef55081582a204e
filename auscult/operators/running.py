"""Running totals over groups that may be too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.operators.keyed import null_safe_join
from auscult.runtime import broadcast_if_small, checkpoint, rows_per_task

# Beyond this many range partitions, computing the boundaries costs more than processing larger partitions.
_MAX_RANGES = 100_000


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_so_far`` (including the current row) and ``<name>_total`` per group for each of ``sum_cols``.

    ``order_by`` is ascending and must be unique within a group. A plain window sorts each group in a single task, so
    it is used only if a count shows that every group fits in one. Otherwise the rows are range-partitioned by the
    group and sort keys, and each partition is summed independently and offset by the totals of the preceding ones.
    """
    df = checkpoint(df)
    max_task_rows = rows_per_task(df.sparkSession)
    n_rows, max_group_size = (
        df.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_rows or max_group_size <= max_task_rows:
        totals = {
            f"{name}_total": F.sum(name).over(Window.partitionBy(*by))
            for name in sum_cols
        }
        return _with_cumulative_sums(df, by, order_by, sum_cols).withColumns(totals)

    # Range boundaries come from sampling, so checkpoint to ensure both uses below see the same partitions.
    ranged_df = df.repartitionByRange(
        min(math.ceil(n_rows / max_task_rows), _MAX_RANGES), *by, *order_by
    )
    ranged_df = checkpoint(ranged_df.withColumn("_range", F.spark_partition_id()))
    range_keys = [*by, "_range"]
    window = Window.partitionBy(*by)
    subtotals_df = ranged_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        *(
            (F.sum(name).over(window.orderBy("_range")) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in sum_cols
        ),
        *(F.sum(name).over(window).alias(f"{name}_total") for name in sum_cols),
    )
    return null_safe_join(
        _with_cumulative_sums(ranged_df, range_keys, order_by, sum_cols),
        broadcast_if_small(offsets_df),
        range_keys,
    ).select(
        *df.columns,
        *(
            (F.col(f"{name}_so_far") + F.col(f"{name}_before")).alias(f"{name}_so_far")
            for name in sum_cols
        ),
        *(f"{name}_total" for name in sum_cols),
    )


def _with_cumulative_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {f"{name}_so_far": F.sum(name).over(window) for name in sum_cols}
    )
