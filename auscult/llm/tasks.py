"""Running Python inside tasks on Arrow batches, with only a slice of each batch unpacked at a time."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256
_KEYS_PER_BATCH = 2_000_000

Item = TypeVar("Item")
Rows = Iterator[tuple]


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
    """The rows as tuples of Python values, in which arrays are NumPy arrays and structs are dicts."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *map(_column_values, batch.slice(start, _ROWS_PER_BATCH).columns)
            )


def _column_values(column: pa.Array) -> Iterable:
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )


def map_rows(
    frame: DataFrame, function: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass the rows of each partition through a generator that yields any number of rows of ``schema``."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(function(batches_to_rows(batches)), _ROWS_PER_BATCH):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), fields)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    return frame.mapInArrow(run, schema)


def iter_chunks(
    items: Iterable[Item], limit: int, size: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each closed as soon as the sizes of its items reach ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += max(size(item), 1)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def count_keys(
    frame: DataFrame, keys_of: Callable[[Rows], Iterable[np.ndarray]]
) -> DataFrame:
    """How often (``n``) each 64-bit ``key`` is in the arrays that ``keys_of`` yields. Tasks count their own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in iter_chunks(keys_of(batches_to_rows(batches)), _KEYS_PER_BATCH):
            keys, counts = np.unique(np.concatenate(arrays), return_counts=True)
            yield pa.record_batch({"key": keys, "n": counts})

    return (
        frame.mapInArrow(run, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
