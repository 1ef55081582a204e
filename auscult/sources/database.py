"""Partitioned reads of a relational database table over parallel JDBC connections."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, chain, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from auscult.runtime import map_concurrently

SETTINGS_PREFIX = "spark.auscult.database."

# Each split is one branch of a CASE expression in the count query. Oversized splits are split again in the next pass.
_MAX_SPLITS_PER_PASS = 500
# Partition bounds are limited to 64-bit integers so that every database can parse them.
_MAX_PARTITION_BOUND = 2**63 - 1


class _KeyRange(NamedTuple):
    """A range of ``n`` rows whose floored keys lie between ``low`` and ``high``, inclusive."""

    low: int
    high: int
    n: int


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with its connection settings and concurrent connection limit.

    ``key`` is the numeric partition column. It may contain duplicates or nulls, and should ideally be indexed.
    """

    url: str = field(repr=False)
    table: str
    key: str = "exam_id"
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(
        cls, settings: Mapping[str, str], default_key: str = key
    ) -> "DatabaseTable":
        """Build from ``spark.auscult.database.*``: ``url``, ``table``, and optionally ``key`` and ``connections``.

        Every other setting under the prefix, such as ``user`` and ``password``, is passed through as a JDBC option.
        """
        db_settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in settings.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if missing := [
            SETTINGS_PREFIX + name
            for name in ("url", "table")
            if name not in db_settings
        ]:
            raise ValueError(f"missing database settings: {', '.join(missing)}")
        connections = int(db_settings.pop("connections", cls.connections))
        return cls(
            db_settings.pop("url"),
            db_settings.pop("table"),
            db_settings.pop("key", default_key),
            connections,
            db_settings,
        )

    def read_waves(
        self, spark: SparkSession, rows_per_range: int = 5_000_000
    ) -> list[DataFrame]:
        """Read the full table, with lower-case column names, as DataFrames that should be computed sequentially.

        Each key range is one partition, so a failed task rereads only that range. A DataFrame has up to ``connections``
        partitions. Filters and projections are pushed down to the database.
        """
        column_names = {
            name.lower(): name for name in self._scan(spark, self.table).columns
        }
        if self.key.lower() not in column_names:
            raise ValueError(
                f"table {self.table} has no column {self.key} to be divided by"
            )
        key = self._quoted(column_names[self.key.lower()])
        bounds = self._balanced_cuts(spark, key, rows_per_range)
        inner_predicates = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        )
        predicates = (
            [
                f"{key} < {bounds[0]} OR {key} IS NULL",
                *inner_predicates,
                f"{key} >= {bounds[-1]}",
            ]
            if bounds
            else ["1 = 1"]
        )
        predicate_batches = batched(predicates, self.connections)
        return [
            self._scan(spark, self.table, list(batch)).toDF(*column_names)
            for batch in predicate_batches
        ]

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's lower-cased columns, for schema validation before reading."""
        df = self._scan(spark, self.table)
        return df.toDF(*map(str.lower, df.columns)).limit(0)

    def append(self, df: DataFrame) -> None:
        """Insert rows in batches, creating the table if it doesn't exist."""
        properties = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, self.table, mode="append", properties=properties)

    def _scan(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {"fetchsize": "10000", **self.options}
        return spark.read.jdbc(
            self.url, source, predicates=predicates, properties=properties
        )

    def _quoted(self, identifier: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote + identifier.replace(quote, quote * 2) + quote

    def _balanced_cuts(
        self, spark: SparkSession, key: str, rows_per_range: int
    ) -> list[int]:
        """Compute partition bounds that split the table into key ranges of similar size.

        A uniform stride between the min and max key skews nearly all rows onto one connection when ids are
        clustered. Instead, only oversized ranges are repeatedly split and recounted.
        """
        ranges = self._count(spark, key, f"{key} IS NOT NULL", [])
        target_rows = max(
            min(
                sum(key_range.n for key_range in ranges) / self.connections,
                rows_per_range,
            ),
            1,
        )

        def split_range(key_range: _KeyRange) -> list[_KeyRange]:
            low, high, n = key_range
            n_splits = min(math.ceil(n / target_rows), _MAX_SPLITS_PER_PASS)
            bounds = sorted(
                {low + 1 + (high - low) * i // n_splits for i in range(1, n_splits)}
            )
            subranges = self._count(
                spark, key, f"{key} >= {low} AND {key} < {high + 1}", bounds
            )
            # Floating-point keys may lack the precision to be split at these bounds. Mark such a range as unsplittable.
            return (
                [key_range._replace(high=low)]
                if subranges == [key_range]
                else subranges
            )

        while oversized := {
            key_range
            for key_range in ranges
            if key_range.n > 1.5 * target_rows and key_range.low < key_range.high
        }:
            splits = map_concurrently(
                spark, split_range, oversized, at_once=self.connections
            )
            ranges = sorted(chain(set(ranges) - oversized, *splits.values()))
        return _merge_ranges(ranges, target_rows)

    def _count(
        self, spark: SparkSession, key: str, condition: str, bounds: Sequence[int]
    ) -> list[_KeyRange]:
        """Bucket rows matching ``condition`` by ``bounds`` and return the non-empty ranges, counted in the database."""
        branches = " ".join(
            f"WHEN {key} < {bound} THEN {index}" for index, bound in enumerate(bounds)
        )
        bucket_expr = f"CASE {branches} ELSE {len(bounds)} END" if bounds else "0"
        subquery = f"SELECT {key} AS id, {bucket_expr} AS piece FROM {self.table} WHERE {condition}"
        query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi, COUNT(*) AS n FROM ({subquery}) ids GROUP BY piece) sizes"
        return [
            _KeyRange(_floor_and_clamp(low), _floor_and_clamp(high), int(n))
            for low, high, n in self._scan(spark, query).collect()
        ]


def _floor_and_clamp(key: float) -> int:
    """Floor the key and clamp it to the valid bound range. NaN, which some databases sort last, maps to the maximum."""
    return (
        math.floor(max(key, -_MAX_PARTITION_BOUND))
        if key < _MAX_PARTITION_BOUND
        else _MAX_PARTITION_BOUND
    )


def _merge_ranges(ranges: Sequence[_KeyRange], target_rows: float) -> list[int]:
    """Merge adjacent ranges into partitions of about ``target_rows`` rows and return the bounds between them."""
    bounds, partition_rows = [], 0
    for low, _, n in ranges:
        if partition_rows and partition_rows + n / 2 > target_rows:
            bounds.append(low)
            partition_rows = 0
        partition_rows += n
    return bounds
