"""File utilities for any Hadoop-compatible file system, and versioned folders for stored results.

Results are never overwritten or deleted. Every write goes to a new folder, which becomes visible only once committed.
A job that fails midway therefore leaves the last committed result readable, and its rerun starts from a clean state.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import astuple, dataclass

from pyspark.sql import SparkSession

PART_COLUMN = "part"

_PART_NAME = re.compile(rf"{PART_COLUMN}=(\d+)-(\d+)")


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str):
        """Return the Hadoop path of an entry in this folder."""
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self.file_system.exists(self.child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self.file_system.globStatus(self.child(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def bytes_in(self, name: str) -> int:
        return self.file_system.getContentSummary(self.child(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises ``OSError`` if the destination exists or the rename fails."""
        if self.has(new_name) or not self.file_system.rename(
            self.child(name), self.child(new_name)
        ):
            raise OSError(
                f"could not create {self.path}/{new_name}; is another job writing there?"
            )

    def read_text(self, name: str) -> str:
        with closing(self.file_system.open(self.child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises ``OSError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        with closing(self.file_system.create(self.child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)


def _batch_prefix(batch: int) -> str:
    return f"{PART_COLUMN}={batch:010d}-"


def _commit_name(version: int) -> str:
    return f"_commits/{version:010d}"


@dataclass(frozen=True, order=True)
class Part:
    """A single write attempt for a numbered batch."""

    batch: int
    attempt: int

    @property
    def name(self) -> str:
        return f"{_batch_prefix(self.batch)}{self.attempt:04d}"


class VersionedFolder(Folder):
    """A single-writer folder of parts with a commit log. Each numbered commit lists the parts active in that version."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._n_commits, self._current = 0, []

    def path_of(self, part: Part) -> str:
        return f"{self.path}/{part.name}"

    def current_parts(self) -> list[Part]:
        """Return the active parts, oldest first. Finds the latest commit by exponential search, without listing files."""
        start, step = self._n_commits, 1
        while self.has(_commit_name(start + step - 1)):
            step *= 2
        if step > 1:
            candidates = range(start + step // 2, start + step - 1)
            self._n_commits = candidates.start + bisect_left(
                candidates, True, key=lambda n: not self.has(_commit_name(n))
            )
            self._current = [
                Part(*part)
                for part in json.loads(
                    self.read_text(_commit_name(self._n_commits - 1))
                )
            ]
        return list(self._current)

    def obsolete_paths(self) -> list[str]:
        """Return the folders superseded by later commits, for a retention policy to delete."""
        active_parts = self.current_parts()
        older_parts = [
            part
            for part in self._written("*")
            if active_parts and part < active_parts[-1]
        ]
        return [self.path_of(part) for part in older_parts if part not in active_parts]

    def next_batch(self) -> int:
        return max((part.batch + 1 for part in self.current_parts()), default=0)

    @contextmanager
    def new_part(
        self, batch: int | None = None, retained_parts: Sequence[Part] = ()
    ) -> Iterator[Part]:
        """Yield a new part to write to. If the block succeeds, commit ``retained_parts`` followed by the new part."""
        batch = self.next_batch() if batch is None else batch
        part = Part(
            batch,
            max(
                (
                    existing.attempt + 1
                    for existing in self._written(f"{_batch_prefix(batch)}*")
                ),
                default=0,
            ),
        )
        self.current_parts()
        commit_file = _commit_name(self._n_commits)
        yield part
        self.write_text(
            commit_file, json.dumps(list(map(astuple, [*retained_parts, part])))
        )

    def _written(self, pattern: str) -> list[Part]:
        matches = filter(None, map(_PART_NAME.match, self.find(pattern)))
        return sorted(Part(int(match[1]), int(match[2])) for match in matches)
