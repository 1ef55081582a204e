"""Parquet tables with overwrite, append and upsert writes that can be retried without duplicating rows."""

import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auscult.operators.keyed import get_latest_per_key, upsert, bloom_anti_join
from auscult.sources.files import PART_COLUMN, Part, VersionedFolder

MAX_PARTS = 20

_MANIFEST = "_manifest.json"
_REMOVED = "_removed"
_MAX_LOGGED_ROWS = 50

log = logging.getLogger(__name__)


class StoredTable:
    """A table that supports full overwrites and appends of numbered batches.

    A write can include metadata in ``notes``, such as job progress. It is committed atomically with the rows, so
    the two stay consistent after a failure. ``check`` validates the stored rows of each write before they become
    visible to readers. If it raises, the table is left unchanged.

    If ``max_parts`` is set, the newest parts are compacted before the table exceeds that limit. Compaction includes an
    older part only if it is no larger than all later parts combined. A large old part is therefore rewritten only after
    an equal amount of data has been added, which keeps write amplification low. Such a table can't be read as a stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        max_parts: int | None = None,
    ):
        self.folder = VersionedFolder(spark, path)
        self._partition_by = list(partition_by)
        self._check = check
        self._max_parts = max_parts

    def exists(self) -> bool:
        return bool(self.folder.current_parts())

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest write, or an empty dict if there is none."""
        parts = self.folder.current_parts()
        return self._manifest(parts[-1])["notes"] if parts else {}

    def read(self) -> DataFrame:
        return self._scan(self.folder.current_parts()).drop(PART_COLUMN)

    def read_before(self, batch: int) -> DataFrame:
        """Read the table, excluding its latest batch if that is ``batch``."""
        return self._scan(self._parts_before(batch)).drop(PART_COLUMN)

    def replace(self, *dfs: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``dfs``, which may be derived from it, and return the stored rows.

        Multiple DataFrames are written sequentially and committed atomically.
        """
        return self._write(dfs, None, [], notes)

    def append(
        self, df: DataFrame, batch: int | None = None, **notes: Any
    ) -> DataFrame:
        """Append ``df``, replacing the latest write if it has the same ``batch``, and return the stored rows."""
        batch = self.folder.next_batch() if batch is None else batch
        if (
            self._max_parts
            and len(earlier_parts := self._parts_before(batch)) >= self._max_parts
        ):
            self._merge_newest(earlier_parts)
        return self._write([df], batch, self._parts_before(batch), notes)

    def _parts_before(self, batch: int) -> list[Part]:
        return [part for part in self.folder.current_parts() if part.batch < batch]

    def _merge_newest(self, parts: Sequence[Part]) -> None:
        sizes = [self.folder.bytes_in(part.name) for part in parts]
        start = len(parts) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._write(
            [self._merged(parts[start:], is_whole=not start)],
            parts[-1].batch,
            parts[:start],
            self.notes(),
        )

    def _merged(self, parts: Sequence[Part], is_whole: bool) -> DataFrame:
        return self._scan(parts).drop(PART_COLUMN).hint("rebalance")

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read ``parts`` with an extra column for the part name. Part names sort in write order."""
        if not parts:
            raise FileNotFoundError(f"no table has been stored at {self.folder.path}")
        schema = StructType.fromJson(self._manifest(parts[-1])["schema"]).add(
            PART_COLUMN, "string"
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*map(self.folder.path_of, parts))

    def _manifest(self, part: Part) -> dict[str, Any]:
        return json.loads(self.folder.read_text(f"{part.name}/{_MANIFEST}"))

    def _write(
        self,
        dfs: Sequence[DataFrame],
        batch: int | None,
        base_parts: Sequence[Part],
        notes: dict,
    ) -> DataFrame:
        with self.folder.new_part(batch, base_parts) as part:
            for df in dfs:
                df.write.parquet(
                    self.folder.path_of(part), "append", self._partition_by or None
                )
            manifest = {"schema": dfs[0].schema.jsonValue(), "notes": notes}
            self.folder.write_text(f"{part.name}/{_MANIFEST}", json.dumps(manifest))
            stored_df = self._scan([part]).drop(PART_COLUMN)
            if self._check:
                self._check(stored_df)
        return stored_df


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Upserts write only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, max_parts=max_parts)
        self._key = list(key)

    def read(self) -> DataFrame:
        return (
            self._latest(self.folder.current_parts())
            .where(~F.col(_REMOVED))
            .drop(_REMOVED)
        )

    def upsert(
        self,
        df: DataFrame,
        batch: int | None = None,
        remove: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Upsert ``df``, which must have unique keys, and delete the keys that are in ``remove`` but not in ``df``."""
        changes = df.withColumn(_REMOVED, F.lit(False))
        if remove is not None and self.exists():
            tombstones = remove.select(*self._key, F.lit(True).alias(_REMOVED))
            changes = upsert(tombstones, changes, self._key).select(*changes.columns)
        self.append(changes, batch, key=self._key, **notes)

    def _merged(self, parts: Sequence[Part], is_whole: bool) -> DataFrame:
        """Merge ``parts``, keeping tombstones only while an older part may still contain the deleted key."""
        return (
            self._latest(parts).where(~(F.col(_REMOVED) & is_whole)).hint("rebalance")
        )

    def _latest(self, parts: Sequence[Part]) -> DataFrame:
        df = self._scan(parts[:1])
        if delta_parts := parts[1:]:
            changes = self._scan(delta_parts)
            latest_changes = (
                get_latest_per_key(changes, self._key, [PART_COLUMN])
                if len(delta_parts) > 1
                else changes
            )
            df = bloom_anti_join(df, changes, self._key).unionByName(
                latest_changes, allowMissingColumns=True
            )
        return df.drop(PART_COLUMN)


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite the table ``name`` with a job's result and return the stored rows."""
    return StoredTable(df.sparkSession, f"{folder}/{name}").replace(df)


def publish_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a small, human-readable table and log a preview of it."""
    stored_df = publish_table(df, folder, name)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s\n%s",
            name,
            stored_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False),
        )
    return stored_df


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a keyed or unkeyed table stored in ``folder``."""
    path = f"{folder}/{name}"
    table = StoredTable(spark, path)
    key = table.notes().get("key")
    return KeyedTable(spark, path, key).read() if key else table.read()
