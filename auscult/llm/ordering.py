"""Distributed prefix sums and row numbers using a single range shuffle."""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auscult.llm.scratch import Scratch
from auscult.operators.keyed import null_safe_join
from auscult.runtime import create_local_dataframe


def with_prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    scratch: Scratch,
    by: str | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``, the exclusive prefix sum per ``by`` group, for each long or double in ``value_cols``.

    ``order_cols`` must keep each group contiguous. Columns in ``drop`` are used only for sorting. Rows are
    range-partitioned on the full sort key, so a large group spans many tasks. Each task computes local prefix sums,
    and its first group is then offset by that group's total in earlier partitions. These offsets take one row per
    partition and are broadcast.
    """
    sum_cols = [f"{name}_before" for name in value_cols]
    partitioned = (
        df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).drop(*drop)
    )
    output_cols = partitioned.columns
    partitioned = partitioned.withColumns(
        {"_group": F.col(by) if by else F.lit(0), "_range": F.spark_partition_id()}
    )
    schema = StructType(list(partitioned.schema))
    for name, sum_col in zip(value_cols, sum_cols):
        schema.add(sum_col, df.schema[name].dataType)
    schema.add("_ends_range", "boolean")
    local_sums = scratch.store(
        partitioned.mapInArrow(
            lambda batches: _partition_prefix_sums(batches, value_cols), schema
        )
    )

    totals = [
        (F.col(name) + F.col(sum_col)).alias(f"_carried_{sum_col}")
        for name, sum_col in zip(value_cols, sum_cols)
    ]
    partition_ends = local_sums.filter("_ends_range").select(
        "_range", "_group", *totals
    )
    offsets = create_local_dataframe(
        df.sparkSession,
        _partition_offsets(sorted(partition_ends.collect())),
        partition_ends.schema.toDDL(),
    )
    global_sums = [
        (F.col(sum_col) + F.coalesce(f"_carried_{sum_col}", F.lit(0))).alias(sum_col)
        for sum_col in sum_cols
    ]
    return null_safe_join(
        local_sums, F.broadcast(offsets), ["_range", "_group"], "left"
    ).select(*output_cols, *global_sums)


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], scratch: Scratch, by: str | None = None
) -> DataFrame:
    """Add ``number``, a consecutive zero-based row number within each ``by`` group."""
    numbered = with_prefix_sums(
        df.withColumn("_row", F.lit(1).cast("long")), order_cols, ["_row"], scratch, by
    )
    return numbered.withColumnRenamed("_row_before", "number").drop("_row")


def _partition_prefix_sums(
    batches: Iterator[pa.RecordBatch], value_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    prev_group = None
    running_totals = dict.fromkeys(value_cols, 0)
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        groups = batch["_group"]
        group_sizes = np.diff(pc.run_end_encode(groups).run_ends.to_numpy(), prepend=0)
        group_start = np.repeat(np.cumsum(group_sizes) - group_sizes, group_sizes)
        for name in value_cols:
            values = batch[name].to_numpy()
            prefix_sums = np.cumsum(values) - values
            prefix_sums -= prefix_sums[group_start]
            if groups[0].as_py() == prev_group:
                prefix_sums[: group_sizes[0]] += running_totals[name]
            running_totals[name] = prefix_sums[-1] + values[-1]
            batch = batch.append_column(f"{name}_before", pa.array(prefix_sums))
        prev_group = groups[-1].as_py()
        is_partition_end = np.zeros(len(batch), bool)
        is_partition_end[-1] = next_batch is None
        yield batch.append_column("_ends_range", pa.array(is_partition_end))


def _partition_offsets(partition_ends: Sequence[tuple]) -> Iterator[tuple]:
    """Yield the cumulative totals of each partition's last group as that group's offsets in the next partition."""
    offsets = {}
    for (_, group, *totals), (next_partition, *_) in pairwise(partition_ends):
        offsets[group] = [
            total + offset
            for total, offset in zip(totals, offsets.get(group, [0] * len(totals)))
        ]
        yield next_partition, group, *offsets[group]
