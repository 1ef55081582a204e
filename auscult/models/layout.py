"""Deterministic partitioning for training and for scoring held-out exams.

Partitioning depends only on the data, not on the input files or cluster size. A forest draws bootstrap samples by row
position, so this ensures that the same rows produce the same model, even when a lost partition is recomputed.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.runtime import cached

# Below this row count, a second task is not worth the overhead.
_BASE_ROWS_PER_TASK = 3_600

# A forest uses about 1 kB per training row, and a partition must fit in one cache block.
MAX_ROWS_PER_PARTITION = 500_000


def partition_count(n_rows: int) -> int:
    """Choose a partition count, using a square root to balance task duration against the merge cost of each pass."""
    balanced_count = math.sqrt(max(n_rows / _BASE_ROWS_PER_TASK, 1))
    return max(
        2 ** math.ceil(math.log2(balanced_count)),
        math.ceil(n_rows / MAX_ROWS_PER_PARTITION),
    )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within the row limit.

    Use only where the result does not depend on partitioning.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_rows / MAX_ROWS_PER_PARTITION / cores), 1)


def repartition_if_oversized(
    rows: DataFrame, n_rows: int, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from ``n_rows`` rows, repartitioning only if a partition exceeds the row limit.

    Files are split by compressed size, so one input split can hold many millions of narrow rows.
    """
    if n_rows > MAX_ROWS_PER_PARTITION:
        partition_sizes = (
            rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        if partition_sizes.agg(F.max("count")).first()[0] > MAX_ROWS_PER_PARTITION:
            rows = rows.repartition(
                task_count(rows.sparkSession, n_rows), *key, *columns
            )
    return rows.select(*columns)


def spread(
    rows: DataFrame, n_rows: int, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Hash-partition about ``n_rows`` rows evenly by a unique key, select ``columns`` and sort within partitions.

    Sorting makes row positions deterministic. It also clusters similar rows, and since those take the same
    branches, a forest trains and scores in about a quarter less time.
    """
    return (
        rows.repartition(partition_count(n_rows), *key)
        .select(*columns)
        .sortWithinPartitions(*columns)
    )


@contextmanager
def laid_out(
    rows: DataFrame, n_rows: int, key: Sequence[str], columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Cache and materialise the result of ``spread`` for the duration of a ``with`` block."""
    with cached(spread(rows, n_rows, key, columns)) as cached_df:
        cached_df.count()
        yield cached_df
