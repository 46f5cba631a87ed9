"""Versioned output folders with atomic writes.

Each write goes to a new numbered subfolder and becomes visible only once a commit marker of the
same name exists in `_published`. Nothing is renamed, modified in place or deleted, so an
interrupted run leaves the previous contents intact, even on object stores. A folder supports only
one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ludorank.sources.folders import Folder

MARKERS_FOLDER = "_published"
COMPANIONS_FOLDER = "_companions"
FULL, ADDED = "full", "added"


class Version(NamedTuple):
    """A single write: either a full snapshot or an append to earlier versions."""

    number: str
    kind: str
    attempt: str
    label: str = ""

    @property
    def name(self) -> str:
        return "-".join(part for part in self if part)


class VersionedFolder:
    """The published versions of one output."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._history())

    def current(self) -> list[Version]:
        """Return the latest full snapshot and all subsequent appends."""
        history = self._history()
        start = max(
            (i for i, version in enumerate(history) if version.kind == FULL), default=0
        )
        return history[start:]

    def paths(self) -> list[str]:
        """Return the paths of the versions that make up the current contents."""
        versions = self.current()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.folder.path}")
        return [self.path_of(version) for version in versions]

    def superseded_paths(self) -> list[str]:
        """Return the paths of versions replaced by a later write, for use by a retention policy."""
        current_versions = set(self.current())
        return [
            self.path_of(version)
            for version in self._history()
            if version not in current_versions
        ]

    def path_of(self, version: Version) -> str:
        """Return the subfolder path for `version`."""
        return f"{self.folder.path}/{version.name}"

    def has(self, label: str) -> bool:
        """Return whether a write with this label was ever published."""
        return bool(label) and any(
            version.label == label for version in self._history()
        )

    @contextmanager
    def publish(self, kind: str = FULL, label: str = "") -> Iterator[Folder]:
        """Yield a new subfolder and publish it if the block exits without an error."""
        version_number = f"{len(self._history()) + 1:09d}"
        version = Version(version_number, kind, uuid.uuid4().hex[:8], label)
        yield self.folder / version.name
        (self.folder / MARKERS_FOLDER).write_note(version.name)

    def _history(self) -> list[Version]:
        return [
            Version(*name.split("-", 3))
            for name in (self.folder / MARKERS_FOLDER).names()
        ]


class Table(VersionedFolder):
    """A versioned Parquet table.

    A `label` acts as an idempotency key: each labeled write is applied at most once, so it is safe
    to replay a micro-batch or restart a stage.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._schema: StructType | None = None

    def read(self) -> DataFrame:
        """Read the current contents. Later writes do not affect the returned DataFrame."""
        reader = self.folder.spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            *self.paths()
        )

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read the table with `default_df`'s columns, or return `default_df` if it is missing."""
        return self.read().select(default_df.columns) if self.exists() else default_df

    def companion(self, name: str) -> DataFrame | None:
        """Read the companion table `name` published by `replace`, or return None if missing."""
        folder = (
            Folder(self.folder.spark, self.paths()[0]) / f"{COMPANIONS_FOLDER}/{name}"
        )
        return folder.spark.read.parquet(folder.path) if folder.exists() else None

    def seed(self, initial_df: DataFrame, **companions: DataFrame) -> Table:
        """Create the table from `initial_df` and any `companions` if it does not exist."""
        return self if self.exists() else self.replace(initial_df, **companions)

    def replace(self, df: DataFrame, label: str = "", **companions: DataFrame) -> Table:
        """Overwrite the table with `df`, publishing any `companions` in the same atomic write."""
        return self._write(df, FULL, label, companions)

    def append(self, df: DataFrame, label: str = "") -> Table:
        """Append `df` without rewriting existing rows."""
        return self._write(df, ADDED, label, {})

    def _write(
        self, df: DataFrame, kind: str, label: str, companions: dict[str, DataFrame]
    ) -> Table:
        if not self.has(label):
            with self.publish(kind, label) as version_folder:
                df.write.parquet(version_folder.path)
                for name, companion_df in companions.items():
                    companion_df.write.parquet(
                        f"{version_folder.path}/{COMPANIONS_FOLDER}/{name}"
                    )
        self._schema = df.schema
        return self


class UpsertTable:
    """A merge-on-read table whose write cost scales with update size rather than table size.

    Updates are appended, and `deduplicate` reduces the data to one row per key on read. The table
    is compacted only once the accumulated updates are at least as large as the base version.
    """

    def __init__(
        self,
        folder: Folder,
        deduplicate: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self.stored = Table(folder)
        self._resolve = deduplicate
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Read the table, deduplicated to one row per key."""
        return self._resolve(self.stored.read())

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df`, which may contain multiple rows per key."""
        base_version, *deltas = self.stored.append(self._resolve(df), label).current()
        if deltas and len(deltas) % self._compact_every == 0:
            folder = self.stored.folder
            delta_bytes = sum((folder / delta.name).size() for delta in deltas)
            if delta_bytes >= (folder / base_version.name).size():
                self.stored.replace(self.read())
