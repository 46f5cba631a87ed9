"""Read input tables as streams and run queries until all available data is processed."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ludorank.sources.folders import Folder, temporary_scratch
from ludorank.sources.tables import SCHEMAS
from ludorank.streaming.following import resolve_source_glob

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# By default the file source ignores files that are a week older than the newest.
MAX_FILE_AGE = "36500d"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Stream:
    """A named streaming query, checkpointed in its output folder so that reruns can resume."""

    def __init__(self, out: Folder, name: str):
        self._spark = out.spark
        self._name = name
        self._work = out / f"_streams/{name}"

    def read(
        self,
        data_dir: str,
        table: str,
        batches: int = DEFAULT_BATCHES,
        schema: str | None = None,
    ) -> DataFrame:
        """Read a table as a stream, splitting its current files into about `batches` micro-batches.

        Each run reads the rows appended since the previous run, or raises `SourceChangedError`.
        """
        schema = schema or SCHEMAS[table]
        path = resolve_source_glob(
            Folder(self._spark, data_dir), table, schema, self._work, batches
        )
        n_files = len(self._spark.read.schema(schema).parquet(path).inputFiles())
        files_per_batch = max(min(math.ceil(n_files / batches), MAX_FILES_PER_BATCH), 1)
        reader = self._spark.readStream.schema(schema)
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        ).parquet(path)

    def append_files(self, df: DataFrame, folder: Folder, file_format: str) -> None:
        """Append `df` to a folder using Spark's exactly-once file sink."""
        self._run(df.writeStream.format(file_format).option("path", folder.path))

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> None:
        """Call `handler` with each micro-batch and a label to use as its idempotency key.

        A batch replayed after a restart gets the same label. Each batch's scratch tables are
        released when it finishes.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Force evaluation so state is committed even if `handler` skips completed writes.
            batch_df.persist().count()
            try:
                with temporary_scratch():
                    handler(batch_df, f"{self._name}.{batch_id}")
            finally:
                batch_df.unpersist()

        self._run(df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def _run(self, writer: DataStreamWriter) -> None:
        """Run the query to completion with the `availableNow` trigger.

        The state store defaults to RocksDB because late data is never dropped, so state is large.
        """
        conf = self._spark.conf
        configured_provider = conf.get(STATE_STORE_SETTING, None)
        conf.set(STATE_STORE_SETTING, configured_provider or ROCKSDB)
        try:
            checkpoint = f"{self._work.path}/checkpoint"
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            )
        finally:
            if not configured_provider:
                conf.unset(STATE_STORE_SETTING)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def parse_batch_number(label: str) -> int:
    """Return the 1-based micro-batch number for a batch label."""
    return int(label.rpartition(".")[2]) + 1
