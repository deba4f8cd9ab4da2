"""A streaming job: a group of queries that share an output directory and a lifecycle."""

import json
import threading
from collections.abc import Callable, Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from roomtide.domain import BATCH_INTERVAL
from roomtide.functions import ColumnOrName
from roomtide.functions.clock import to_interval_string, shift_time
from roomtide.session import settings
from roomtide.sources.folders import Folder
from roomtide.sources.scratch import scratch_scope
from roomtide.sources.tables import PARQUET_SETTINGS, read_batches, table_path

# Spark's watermark starts at the Unix epoch and drops earlier rows, so shift event times forward.
WATERMARK_SHIFT = timedelta(days=1_000_000)

# Sentinel in epoch microseconds: later than any timestamp with a four-digit year, shifted or not.
END_OF_TIME = 2**59

CLOSED_FOR_GOOD = (
    "the job was closed and cannot take more input; start it on a new folder"
)

# Use RocksDB for state that may exceed executor memory. On a cluster it is used for all state.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Hadoop already checksums local files, and its default rename spawns a process per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session config on startup, so queries must not start concurrently.
_start_lock = threading.Lock()


def undo_watermark_shift(time_col: ColumnOrName) -> Column:
    """Restore the original value of a timestamp shifted by ``StreamJob.watermarked``."""
    return shift_time(time_col, -WATERMARK_SHIFT)


def _raise_on_dropped_rows(reports: Iterable[StreamingQueryProgress | None]) -> None:
    operators = (
        op for report in reports if report is not None for op in report.stateOperators
    )
    if any(op.numRowsDroppedByWatermark for op in operators):
        raise RuntimeError(
            "rows came out of arrival order, after their windows had been written"
        )


class StreamJob:
    """Manages a job's streaming queries, each with a table and a checkpoint in ``out_dir``.

    ``every`` is the trigger interval. With ``every=None``, queries process the available input and
    terminate. Restarting the same queries in the same directory resumes from their checkpoints.
    ``tuning`` holds SQL config overrides for all subsequently started queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        every: timedelta | None = BATCH_INTERVAL,
    ):
        self.spark = spark
        self.out_dir = str(out_dir)
        self.tuning: dict[str, str] = {}
        self._trigger = (
            {"processingTime": to_interval_string(every)}
            if every
            else {"availableNow": True}
        )
        self._closing = Folder(spark, f"{out_dir}/checkpoints/closing")
        self._needs_closing = False
        self._queries: list[StreamingQuery] = []
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    def append(
        self, name: str, df: DataFrame, tuning: Mapping[str, str] | None = None
    ) -> None:
        """Start appending a stream to the table ``name`` with exactly-once semantics."""
        path = table_path(self.out_dir, name)
        self.start(name, df.writeStream.format("parquet").option("path", path), tuning)
        self.expose(name, lambda: read_batches(self.spark, path, df.schema))

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        tuning: Mapping[str, str] | None = None,
    ) -> None:
        """Start calling ``handler`` with each batch and its id. A restart may replay the last."""

        def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                handler(batch, batch_id)

        self.start(
            name,
            df.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup),
            tuning,
        )

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        tuning: Mapping[str, str] | None = None,
    ) -> None:
        """Start a query in this job. ``tuning`` overrides the SQL config for this query only."""
        checkpoint = Folder(self.spark, f"{self.out_dir}/checkpoints/{name}")
        storage_conf = (
            _LOCAL_DISK_SETTINGS
            if checkpoint.uri.startswith("file:")
            else STATE_ON_DISK
        )
        query_conf = {
            **PARQUET_SETTINGS,
            **storage_conf,
            **self.tuning,
            **(tuning or {}),
        }
        writer = writer.option("checkpointLocation", checkpoint.path).trigger(
            **self._trigger
        )
        try:
            with _start_lock, settings(self.spark, query_conf):
                self._queries.append(writer.start())
        except Exception:
            self.stop()
            raise

    def checkpoint_id(self, name: str) -> str:
        """Return a started query's unique id, which is stable across restarts."""
        checkpoint = Folder(self.spark, f"{self.out_dir}/checkpoints/{name}")
        return json.loads(checkpoint.read_note("metadata"))["id"]

    def expose(self, name: str, reader: Callable[[], DataFrame]) -> None:
        """Register the reader for the output ``name``."""
        self._readers[name] = reader

    def read(self, name: str) -> DataFrame:
        """Return the current contents of the output ``name``."""
        return self._readers[name]()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails or drops rows, stop all and raise."""
        try:
            while not all([query.awaitTermination(1) for query in self._queries]):
                if self._needs_closing:
                    _raise_on_dropped_rows(
                        query.lastProgress for query in self._queries
                    )
            if self._needs_closing:
                self._confirm_end()
        finally:
            self.stop()

    def finish_stage(self) -> None:
        """With an ``availableNow`` trigger, await started queries so later ones see the output."""
        if "availableNow" in self._trigger:
            self.wait()

    def _confirm_end(self) -> None:
        _raise_on_dropped_rows(
            report for query in self._queries for report in query.recentProgress
        )
        if self.is_closed and not self.has_ended:
            self._closing.write_note(
                "_ended.txt", "All that was open has been written."
            )

    def stop(self) -> None:
        """Stop all queries without data loss. Open windows resume on the next start."""
        while self._queries:
            self._queries.pop().stop()

    @property
    def is_closed(self) -> bool:
        return bool(self._closing.names())

    @property
    def has_ended(self) -> bool:
        """Whether closing the job has flushed results that further input could have changed."""
        return (self._closing / "_ended.txt").exists()

    def close(self) -> None:
        """Signal the permanent end of the stream so that all pending results are flushed.

        Windows and sessions are normally finalized by later input; this signal takes its place.
        Any remaining backlog must fit in one batch, and input that arrives later is an error.
        """
        if not self.is_closed:
            self._closing.write_note("closed.txt", "The feed has ended.")

    def until_closed(self, df: DataFrame) -> DataFrame:
        """Union the stream with a sentinel row at ``END_OF_TIME``, emitted once the job is closed.

        Its non-timestamp columns are zero rather than null, so null filters do not drop it.
        """
        self._needs_closing = True
        if self.has_ended:
            df = df.filter(F.raise_error(CLOSED_FOR_GOOD).isNull())
        sentinels = {
            "timestamp": F.timestamp_micros(F.lit(END_OF_TIME)),
            "binary": F.lit(b"0"),
        }
        columns = [
            sentinels.get(dtype, F.lit(0).cast(dtype)).alias(name)
            for name, dtype in df.dtypes
        ]
        return df.union(
            self.spark.readStream.text(self._closing.create().path).select(*columns)
        )

    def watermarked(self, df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
        """Add a watermark on ``time_col`` that advances past all rows when the job is closed.

        The column is shifted by whole days, so apply ``undo_watermark_shift`` to it in results.
        """
        shifted = df.withColumn(time_col, shift_time(time_col, WATERMARK_SHIFT))
        watermarked = self.until_closed(shifted).withWatermark(
            time_col, to_interval_string(delay)
        )
        return watermarked.filter(F.unix_micros(time_col) < END_OF_TIME)
