"""Preview of a running stream: the first few readings of each 30-second interval."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.domain import BATCH_INTERVAL
from roomtide.functions.clock import DAY, floor_time, time_bucket
from roomtide.operators.parsing import READING_COLUMNS, filter_accepted, validate_landed
from roomtide.sources.tables import Tables
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming.job import StreamJob
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import has_batch

PREVIEW_ROWS = 10

_FEED_ORDER = ["landed_at", "file_name", "line_no", "line"]


def take_first_per_interval(parsed: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` lines per ``batch_start``, numbered by ``seq_no``."""
    window_spec = Window.partitionBy("batch_start").orderBy(*_FEED_ORDER)
    ranked = parsed.withColumn("seq_no", F.row_number().over(window_spec))
    return ranked.filter(F.col("seq_no") <= count)


def start_preview(job: StreamJob, lines: DataFrame, count: int = PREVIEW_ROWS) -> None:
    """Start maintaining the ``preview`` table. Intervals that span micro-batches are re-ranked."""
    batch_start = floor_time("landed_at", BATCH_INTERVAL).alias("batch_start")
    parsed = filter_accepted(validate_landed(lines, strict=False))
    parsed = parsed.select(
        batch_start, F.lit(0).alias("seq_no"), *READING_COLUMNS, *_FEED_ORDER
    )
    day_partition = time_bucket("batch_start", DAY)
    table = VersionedTable(
        job.spark, f"{job.out_dir}/preview", parsed.schema, day_partition
    )

    def rerank(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return take_first_per_interval(existing.unionByName(incoming), count)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not has_batch(table, batch_id):
            line_no = F.coalesce("line_no", F.monotonically_increasing_id())
            first_rows = take_first_per_interval(
                batch.withColumn("line_no", line_no), count
            )
            table.merge(first_rows, rerank, batch_id=batch_id)

    job.for_each_batch("preview", parsed, merge_batch)
    job.expose("preview", lambda: table.read().drop(*_FEED_ORDER))


def start_console_preview(
    job: StreamJob, lines: DataFrame, count: int = PREVIEW_ROWS
) -> None:
    """Start printing up to ``count`` parsed readings per micro-batch."""
    readings = filter_accepted(validate_landed(lines, strict=False)).select(
        *READING_COLUMNS
    )
    job.for_each_batch(
        "console", readings, lambda batch, _: batch.show(count, truncate=False)
    )


def batch_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    count: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first ``count`` parsed readings of each 30-second batch, to monitor a stream."""
    start_fn = partial(start_preview, count=count)
    return replay(
        Tables(spark, data_dir).landed_lines, "landed_at", start_fn, out_dir
    ).read("preview")
