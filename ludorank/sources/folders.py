"""Folder access and scratch storage on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_scratch_owners: ContextVar[tuple[list[Folder], ...]] = ContextVar(
    "scratch_owners", default=()
)
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


class Folder:
    """A folder path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists and is a folder."""
        return self._files.isDirectory(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._files.getContentSummary(self._location).getLength()

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a text file written by `write_note`."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set the modification time of an entry."""
        self._files.setTimes(self._entry(name), epoch_millis, -1)

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")


def allocate_scratch_folder(spark: SparkSession) -> Folder:
    """Allocate a unique path in shared storage, deleted at the latest on application exit."""
    checkpoint_root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_root)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = _create_scratch_root(
                Folder(spark, checkpoint_root)
            )
    folder = Folder(spark, f"{_scratch_roots[cache_key]}/{uuid.uuid4().hex}")
    for tracked_folders in _scratch_owners.get():
        tracked_folders.append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete scratch folders allocated in the block. Results must not depend on them."""
    tracked_folders: list[Folder] = []
    try:
        with _track_scratch_folders(tracked_folders):
            yield
    finally:
        _delete_folders(tracked_folders)


class RollingScratch:
    """Scratch storage for iterative jobs where each step needs only the previous step's output."""

    def __init__(self):
        self._previous: list[Folder] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Delete the previous step's scratch folders once the block succeeds."""
        tracked_folders: list[Folder] = []
        with _track_scratch_folders(tracked_folders):
            yield
        _delete_folders(self._previous)
        self._previous = tracked_folders


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder at `out_dir`, or a scratch folder for a trial run if it is None."""
    return allocate_scratch_folder(spark) if out_dir is None else Folder(spark, out_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage and read it back.

    The result survives executor loss, has no upstream lineage, supports column pruning and gives
    the optimizer accurate size statistics.
    """
    return _write_and_read_back(df, allocate_scratch_folder(df.sparkSession).path)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize `build_fn()`, then delete its intermediate scratch folders and shuffle files."""
    path = allocate_scratch_folder(spark).path
    with temporary_scratch(), eager_shuffle_cleanup(spark):
        return _write_and_read_back(build_fn(), path)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as that query ends.

    Otherwise they remain until the JVM garbage-collects their references. The session's original
    setting is restored when the last active block across all threads exits.
    """
    with _scratch_lock:
        if not _shuffle_cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
        _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _scratch_lock:
            _shuffle_cleanup_ref_counts[spark] -= 1
            if not _shuffle_cleanup_ref_counts[spark]:
                del _shuffle_cleanup_ref_counts[spark]
                spark.conf.set(
                    SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings.pop(spark)
                )


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    # Scratch tables are mostly ids and vectors, for which dictionary encoding only adds overhead.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _track_scratch_folders(made: list[Folder]) -> Iterator[None]:
    token = _scratch_owners.set((*_scratch_owners.get(), made))
    try:
        yield
    finally:
        _scratch_owners.reset(token)


def _delete_folders(made: list[Folder]) -> None:
    for folder in made:
        folder._files.delete(folder._location, True)


def _create_scratch_root(checkpoint_root: Folder) -> str:
    """Create this application's scratch root. The library never deletes anything outside it."""
    scratch_root = checkpoint_root / f"ludorank-{uuid.uuid4().hex}"
    scratch_root._files.mkdirs(scratch_root._location)
    scratch_root._files.deleteOnExit(scratch_root._location)
    return scratch_root.path


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
