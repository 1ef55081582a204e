"""Helpers for writing streams to stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from auscult.runtime import default_settings, create_local_dataframe
from auscult.sources.files import Folder
from auscult.sources.stored import MAX_PARTS, KeyedTable, StoredTable

POLL_SETTING = "spark.auscult.stream.pollInterval"

# State is unbounded without a watermark, so it must stay off the heap. Explicit session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    df: DataFrame,
    mode: str,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass each uncommitted micro-batch to ``write_batch``, which must be idempotent.

    Stops after processing all available data, unless ``spark.auscult.stream.pollInterval`` is set (e.g. '1 minute').
    """
    spark = df.sparkSession
    interval = spark.conf.get(POLL_SETTING, None)
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, _STATE_STORE_DEFAULTS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Folder(spark, checkpoint_dir).find("commits/*"):
        # No file has landed yet. Write an empty batch 0 so the tables are readable; the first real batch replaces it.
        write_batch(create_local_dataframe(spark, [], df.schema.toDDL()), 0)


def append_to_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Append a stream to the table ``name`` and return the table's contents."""
    table = StoredTable(df.sparkSession, f"{folder}/{name}", max_parts=MAX_PARTS)
    run_stream(df, "append", f"{folder}/{name}_progress", table.append)
    return table.read()


def upsert_into_table(
    aggregates: DataFrame, folder: str, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into the table ``name``, writing only the groups updated in each micro-batch."""
    table = KeyedTable(aggregates.sparkSession, f"{folder}/{name}", key)
    run_stream(aggregates, "update", f"{folder}/{name}_progress", table.upsert)
    return table.read()


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``. Rows with the same key must be identical, and nested columns are not supported.

    A streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, so deduplicate map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key))
