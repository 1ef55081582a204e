"""Test helpers for comparing DataFrames with DuckDB results and with each other."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from auscult.clinical import CLINICAL_COLUMNS
from auscult.sources.files import VersionedFolder
from auscult.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # Parquet statistics exclude NaN, so DuckDB would treat a column with one distinct number plus NaN as constant.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates floating-point rounding differences."""
    table = table.toArrow() if isinstance(table, DataFrame) else table

    def sort_key(value) -> str:
        if isinstance(value, datetime):
            return str(value.timestamp())
        return (
            f"{value + 0.0:.7g}"
            if isinstance(value, float)
            else "" if isinstance(value, list) else repr(value)
        )

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(name: str, actual, expected) -> bool:
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _values_match(name, a, e) for a, e in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        # Use relative tolerance even for tiny p-values, but a looser one: they amplify the statistic's rounding error.
        rel_tol, abs_tol = (1e-7, 1e-300) if name.endswith("p_value") else (1e-9, 1e-11)
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=rel_tol, abs_tol=abs_tol
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    assert actual.columns == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    columns = actual.columns
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, columns, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))


def load_complete_exams(data_dir: str) -> pd.DataFrame:
    """Load the complete exams, indexed by ``exam_id``, for brute-force checks. A null ``site_id`` becomes -1."""
    exams = run_sql(
        "SELECT * REPLACE (coalesce(site_id, -1) AS site_id) FROM exams", data_dir
    ).to_pandas()
    return exams.dropna(subset=list(CLINICAL_COLUMNS)).set_index("exam_id")


def to_pandas_by_exam_id(df: DataFrame) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index("exam_id", verify_integrity=True)
        .sort_index()
    )


def assert_proportion_close(successes: int, n: int, expected: float = 0.2) -> None:
    assert abs(successes / n - expected) <= 4 * math.sqrt(expected * (1 - expected) / n)


def assert_beats_majority_baseline(labels: pd.Series, predictions: pd.Series) -> None:
    assert (labels == predictions).mean() > labels.value_counts(
        normalize=True
    ).max() + 0.15


@contextmanager
def _fail_at_commit(table: str, commits_first: bool) -> Iterator[None]:
    original_write_text = VersionedFolder.write_text

    def write_or_fail(folder: VersionedFolder, name: str, text: str) -> None:
        is_target_commit = folder.path.endswith(f"/{table}") and name.startswith(
            "_commits/"
        )
        if commits_first or not is_target_commit:
            original_write_text(folder, name, text)
        if is_target_commit:
            raise RuntimeError("stopped by the test")

    with patch.object(VersionedFolder, "write_text", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def stop_before_commit(table: str):
    """Inject and expect a failure after the table's files are written but before they are committed."""
    return _fail_at_commit(table, commits_first=False)


def stop_after_commit(table: str):
    """Inject and expect a failure right after the table is committed, before the job records its progress."""
    return _fail_at_commit(table, commits_first=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Force the large-data code paths on small tables: groups span partitions and broadcast joins are disabled.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.auscult.maxBroadcastRows": "0",
    "spark.auscult.maxRowsPerTask": "10",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}
