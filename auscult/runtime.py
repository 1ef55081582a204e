"""Spark session utilities for all jobs: shared scratch space, size-checked broadcasts and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS_SETTING = "spark.auscult.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_ROWS_PER_TASK_SETTING = "spark.auscult.maxRowsPerTask"
DEFAULT_MAX_ROWS_PER_TASK = 100_000

Key = TypeVar("Key")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resource settings come from ``spark-submit`` unless overridden here."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("auscult").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="auscult-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir``, or a new shared folder for a one-off run."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/auscult-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that can be read without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may process. Operators split larger groups."""
    return int(
        spark.conf.get(MAX_ROWS_PER_TASK_SETTING, str(DEFAULT_MAX_ROWS_PER_TASK))
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Mark a lookup table for broadcast if its measured size is within limits; otherwise return it unchanged.

    Spark estimates an aggregate's size from its input, so it would shuffle a huge table to join a tiny lookup.
    Above ``spark.auscult.maxBroadcastRows`` the join is left to adaptive query execution, which handles skewed keys.
    """
    spark = frame.sparkSession
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))
    head = frame.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return frame
    return F.broadcast(spark.createDataFrame(head, frame.schema))


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Key], Result],
    keys: Iterable[Key],
    at_once: int = 3,
) -> dict[Key, Result]:
    """Run ``action`` for each key in a thread pool, so one job can use the cores another leaves idle between stages."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return list(
        map_concurrently(spark, lambda step: step(), steps, len(steps)).values()
    )
