"""Test JDBC reads against an embedded Derby database, which runs in the test JVM and opens no port."""

import uuid
from itertools import chain

import pytest
from pyspark.sql import functions as F
from auscult.runtime import create_local_dataframe
from auscult.sources.database import SETTINGS_PREFIX, DatabaseTable
from auscult.sources.tables import read_table
from tests.helpers import settings

KEY_DISTRIBUTIONS = {
    "none": [],
    "one": [7],
    "even": list(range(0, 1200, 3)),
    "clustered": [
        -(2**63),
        -5,
        *range(10**10, 10**10 + 300),
        *range(10**15, 10**15 + 100),
        2**63 - 1,
    ],
    "doubling": [2**power for power in range(63)],
}


@pytest.fixture(scope="module")
def url() -> str:
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def use_database_settings(spark, url: str, table: str):
    return settings(
        spark, {f"{SETTINGS_PREFIX}url": url, f"{SETTINGS_PREFIX}table": table}
    )


def get_keys_per_task(batches) -> list[list[int]]:
    task_groups = (
        df.select("id", F.spark_partition_id().alias("task")).toPandas().groupby("task")
        for df in batches
    )
    return [list(group.id) for _, group in chain(*task_groups)] or [[]]


@pytest.mark.parametrize("connections", [1, 4, 50])
@pytest.mark.parametrize("spread", KEY_DISTRIBUTIONS)
def test_reads_each_row_once_with_bounded_partition_skew(
    spark, url, spread, connections
):
    table = DatabaseTable(url, f"ids_{spread}_{connections}", "ID", connections)
    table.append(
        create_local_dataframe(
            spark, ([key] for key in KEY_DISTRIBUTIONS[spread]), "id bigint"
        )
    )
    keys_per_task = get_keys_per_task(table.read_waves(spark))
    assert sorted(chain(*keys_per_task)) == KEY_DISTRIBUTIONS[spread]
    assert max(map(len, keys_per_task)) <= 3 * max(
        len(KEY_DISTRIBUTIONS[spread]) / connections, 1
    )


def test_runs_one_task_per_range_within_connection_limit(spark, url):
    table = DatabaseTable(url, "many_ranges", "id", connections=3)
    table.append(spark.range(200))
    batches = table.read_waves(spark, rows_per_range=20)
    assert [len(get_keys_per_task([batch])) for batch in batches] == [3, 3, 3, 1]
    assert [sorted(keys) for keys in get_keys_per_task(batches)] == [
        list(range(low, low + 20)) for low in range(0, 200, 20)
    ]


def test_credentials_are_read_from_settings_and_omitted_from_repr():
    # The URL and password are dummy values.
    config = {
        "url": "jdbc:mysql://db.invalid/clinic",
        "table": "exams",
        "connections": "3",
        "password": "made-up",
    }
    table = DatabaseTable.from_settings(
        {SETTINGS_PREFIX + name: value for name, value in config.items()}
    )
    assert (table.connections, table.options) == (3, {"password": "made-up"})
    assert "made-up" not in repr(table) and "db.invalid" not in repr(table)
    with pytest.raises(ValueError, match="spark.auscult.database.url"):
        DatabaseTable.from_settings({})
