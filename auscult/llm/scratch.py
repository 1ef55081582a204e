"""Temporary storage for intermediate results that survives executor loss and is deleted when the operator finishes."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from auscult.runtime import checkpoint, default_settings, get_shared_folder
from auscult.sources.files import Folder

_WRITE_CONF = {
    # Downstream steps read the materialized rows, so the upstream shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Batches are otherwise limited by row count, which is a poor proxy for the memory used by text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Scratch tables are mostly hashes and ranks, which don't benefit from dictionary encoding or higher compression levels.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def checkpoint_result(result: DataFrame) -> DataFrame:
    """Checkpoint an operator's result so that its lineage no longer depends on scratch tables."""
    with default_settings(result.sparkSession, _WRITE_CONF):
        return checkpoint(result)


class Scratch:
    """Context manager for one operator call's temporary directory under the shared folder, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = Folder(
            spark, f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        )
        self._tables = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._own_folder.file_system.delete(self._own_folder.child(""), True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. The result is valid until the context exits.

        Store an aggregate before joining it back on its grouping key; otherwise Spark can't split skewed join keys.
        """
        self._tables += 1
        path = f"{self._own_folder.path}/{self._tables}"
        with default_settings(self._spark, _WRITE_CONF):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
