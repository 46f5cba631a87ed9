"""Resolve the source files a stream needs to read each row of a growing table exactly once."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, when, xxhash64

from ludorank.operators.sizing import cores, estimate_size_bytes
from ludorank.sources.folders import Folder, materialize
from ludorank.sources.store import ADDED, VersionedFolder
from ludorank.sources.tables import read_table, get_table_version

REPLAY_FILE_BYTES = 128 << 10
SOURCE_NOTE = "source"
VERSION_NOTE = "_table_version"
REPLAY_LABEL = "a replayed file"


class SourceChangedError(RuntimeError):
    """Raised when a stream's source table has changed other than by appending rows."""


def resolve_source_glob(
    data_folder: Folder, table: str, schema: str, work_folder: Folder, batches: int
) -> str:
    """Return a glob for the file source that still matches every file from previous runs.

    Parquet folders and versions appended to a published table are streamed in place. A single-file
    table is replayed from incremental snapshots in `work_folder`, with a new snapshot each time
    the file grows.
    """
    published = VersionedFolder(data_folder / table)
    parquet_folder = data_folder / f"{table}.parquet"
    previous_source = (
        work_folder.read_note(SOURCE_NOTE)
        if SOURCE_NOTE in work_folder.names()
        else None
    )
    if previous_source == REPLAY_LABEL or not (
        published.exists() or parquet_folder.exists()
    ):
        source, pattern = REPLAY_LABEL, None
    elif published.exists():
        source = Folder(data_folder.spark, published.paths()[0]).address()
        pattern = _build_versions_glob(published)
    else:
        source = parquet_folder.address()
        pattern = parquet_folder.path
    if previous_source is None:
        work_folder.write_note(SOURCE_NOTE, source)
    elif previous_source != source:
        raise SourceChangedError(
            f"The stream has been reading {previous_source}, but {table} is now {source}. "
            "Start over in a new output folder."
        )
    return pattern or _build_versions_glob(
        _write_replay_files(
            data_folder, table, schema, work_folder / "snapshot", batches
        )
    )


def _build_versions_glob(versions: VersionedFolder) -> str:
    names = ",".join(version.name for version in versions.current())
    return f"{versions.folder.path}/{{{names}}}"


def _write_replay_files(
    data_folder: Folder, table: str, schema: str, replay_folder: Folder, batches: int
) -> VersionedFolder:
    spark = data_folder.spark
    snapshots = VersionedFolder(replay_folder)
    version = get_table_version(spark, data_folder.path, table)
    df = read_table(spark, data_folder.path, table, schema)
    if snapshots.exists():
        latest_snapshot = Folder(spark, snapshots.paths()[-1])
        if (
            VERSION_NOTE in latest_snapshot.names()
            and latest_snapshot.read_note(VERSION_NOTE) == version
        ):
            return snapshots
        existing_df = spark.read.schema(schema).parquet(*snapshots.paths())
        if not existing_df.exceptAll(df).isEmpty():
            raise SourceChangedError(
                f"Rows that the stream has read are no longer in {table} of {data_folder.path}. "
                "Start over in a new output folder."
            )
        df = materialize(df.exceptAll(existing_df))
    with snapshots.publish(ADDED) as snapshot:
        _partition_by_arrival_order(df, batches).write.parquet(snapshot.path)
        # The file source processes files in order of modification time.
        file_names = snapshot.names()
        for mtime_seconds, file_name in enumerate(
            file_names, int(time.time()) - len(file_names)
        ):
            snapshot.set_modified(file_name, 1000 * mtime_seconds)
        snapshot.write_note(VERSION_NOTE, version)
    return snapshots


def _partition_by_arrival_order(df: DataFrame, batches: int) -> DataFrame:
    """Split into `batches` quantile ranges of the first column, then hash-partition each range."""
    target_files = estimate_size_bytes(df) // (batches * REPLAY_FILE_BYTES) + 1
    files_per_batch = min(target_files, cores(df.sparkSession))
    key = col(df.columns[0])
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = df.agg(percentile_approx(key, quantiles)).first()[0] or []
    batch_index = sum(
        (when(key > bound, 1).otherwise(0) for bound in upper_bounds[:-1]), lit(0)
    )
    partition_id = batch_index * files_per_batch + pmod(
        xxhash64(key), lit(files_per_batch)
    )
    return df.repartitionById(batches * files_per_batch, partition_id.cast("int"))
