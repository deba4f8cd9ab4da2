"""Replay historical data through a streaming job to backfill its tables with the same code."""

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtide.operators.joins import estimated_bytes
from roomtide.operators.periods import compute_load_boundaries, load_number
from roomtide.session import max_batch_bytes, task_count
from roomtide.sources.bookmarks import Bookmark
from roomtide.sources.folders import Folder, OwnFolder
from roomtide.sources.scratch import materialize, output_folder
from roomtide.sources.tables import SCRATCH_WRITE_OPTIONS, write_table
from roomtide.streaming.job import CLOSED_FOR_GOOD, StreamJob

# A replay has at least this many batches, and more if they would be too large for the cluster.
MIN_LOADS = 3

# Above this many loads, a shuffle is cheaper than writing one file per task and load.
MAX_LOADS_PER_TASK = 16

_BOOKMARK = "_bookmark.json"


class StoredFeed:
    """A streaming source that replays a stored table one load at a time, in arrival order.

    The table's files are unordered, so each run partitions its new rows into loads. The directory
    layout records which loads were delivered, so an interrupted replay can resume.
    """

    def __init__(self, table: DataFrame, arrival_col: str, folder: str):
        self._table, self._arrival = table, arrival_col
        root = Folder(table.sparkSession, folder)
        self._cuts = root / "waiting"
        self._bookmarks = root / "bookmarks"
        self._delivered = (root / "delivered").create()
        self._own_loads: OwnFolder | None = None

    @property
    def _newest_cut(self) -> Folder:
        return self._cuts / self._cuts.names()[-1]

    @property
    def has_begun(self) -> bool:
        return bool(self._cuts.names())

    @property
    def is_exhausted(self) -> bool:
        return not self._newest_cut.names()

    def new_rows(self) -> DataFrame:
        """Return the rows added to the table since the last bookmark."""
        bookmark = Bookmark(*json.loads(self._newest_cut.read_note(_BOOKMARK)))
        return bookmark.rest_of(self._table, self._arrival, self._bookmarks)

    def cut(self, df: DataFrame, min_loads: int, with_bookmark: bool) -> None:
        """Partition the table's new rows into loads and stage them for delivery."""
        spark = df.sparkSession
        num_loads = max(
            min_loads, math.ceil(estimated_bytes(df) / max_batch_bytes(spark))
        )
        load_id = load_number(
            self._arrival, compute_load_boundaries(df, self._arrival, num_loads)
        )
        loads_df = df.withColumn("load", F.lpad(load_id.cast("string"), 6, "0"))
        if num_loads > MAX_LOADS_PER_TASK:
            loads_df = loads_df.hint("rebalance", "load")

        def write_loads(path: str) -> None:
            write_table(loads_df, path, "load", **SCRATCH_WRITE_OPTIONS)
            if with_bookmark:
                bookmark = Bookmark.at_end_of(
                    self._table, self._arrival, self._bookmarks
                )
                Folder(spark, path).write_note(_BOOKMARK, json.dumps(bookmark))

        self._cuts.publish_once(f"{len(self._cuts.names()):09d}", write_loads)
        self._own_loads = self._delivered.new_child("run")

    def deliver_next(self) -> None:
        """Make the oldest pending load, if there is one, visible to the stream."""
        staging_dir = self._newest_cut
        for name in staging_dir.names()[:1]:
            (staging_dir / name).move_to(
                (self._own_loads or self._delivered.new_child("run")) / name
            )

    def stream(self) -> DataFrame:
        reader = self._table.sparkSession.readStream.schema(self._table.schema)
        return reader.parquet(self._delivered.path, recursiveFileLookup=True)

    def discard(self) -> None:
        """Delete the delivered loads that this run staged."""
        if self._own_loads:
            self._own_loads.remove()


def replay(
    table: DataFrame,
    arrival_col: str,
    start_queries: Callable[[StreamJob, DataFrame], None],
    out_dir: str | None = None,
    min_loads: int = MIN_LOADS,
) -> StreamJob:
    """Stream a stored table in ``arrival_col`` order through the queries from ``start_queries``.

    Each load is one batch, for which the queries resume from their checkpoints. The job is closed
    on the last load. Rerunning with the same output directory completes an interrupted replay and
    then ingests any new rows. A job that had to be closed to flush its final results cannot ingest
    new rows, and raises an error if there are any.
    """
    spark = table.sparkSession
    job = StreamJob(spark, output_folder(spark, out_dir), every=None)
    job.tuning["spark.sql.shuffle.partitions"] = str(task_count(spark))
    feed = StoredFeed(table, arrival_col, f"{job.out_dir}/checkpoints/feed")

    def process_pending_loads() -> None:
        is_last = False
        while not is_last:
            feed.deliver_next()
            if is_last := feed.is_exhausted:
                job.close()
            # Windows closed by one load are emitted with the next, so only the last needs a flush.
            job.tuning["spark.sql.streaming.noDataMicroBatches.enabled"] = str(is_last)
            start_queries(job, feed.stream())
            job.wait()

    pending_df = table
    if feed.has_begun:
        process_pending_loads()
        if (pending_df := materialize(feed.new_rows())).isEmpty():
            return job
        if job.has_ended:
            raise RuntimeError(CLOSED_FOR_GOOD)
    # A run in a scratch directory cannot be resumed, so it needs no bookmark.
    feed.cut(pending_df, min_loads, with_bookmark=bool(out_dir))
    process_pending_loads()
    feed.discard()
    return job
