"""Streaming ingestion of landed lines into tables.

Duplicate and late lines are stored like any other. A line that cannot be parsed is written to the
``line_quarantine`` table with its rejection reason, and never fails its batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import time_slot
from roomtide.functions.numbers import round_tenth
from roomtide.operators.joins import union_all
from roomtide.operators.parsing import READING_COLUMNS, filter_accepted, validate_landed
from roomtide.operators.readings import filter_temperatures
from roomtide.operators.sliding import DASHBOARD_FACTOR
from roomtide.sources import schemas
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables
from roomtide.streaming.frequency import make_burst_snapshot_writer
from roomtide.streaming.job import StreamJob
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import (
    BatchWriter,
    make_date_partitioned_writer,
    fan_out,
    make_quarantine_writer,
)

RECEPTION_TABLES = ("statistics", "timeslots", "window")

# Reserving this many ids per batch leaves enough for thirty years of 30-second batches.
_IDS_PER_BATCH = 2**38
_ROWS_PER_PARTITION = 2**33


def reading_rows(checked: DataFrame, batch_id: int, rounded: bool) -> DataFrame:
    """Convert a batch's valid lines to readings, optionally rounded to one decimal place.

    Each id combines the batch id and the line's position, so duplicate lines get distinct ids.
    """
    row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    batch_offset = row_index * checked.rdd.getNumPartitions() + F.spark_partition_id()
    reading_id = F.lit(batch_id).cast("long") * _IDS_PER_BATCH + F.col("place")
    overflow_error = F.raise_error("a batch has more lines than ids")
    output_columns = {
        "reading_id": F.when(F.col("place") < _IDS_PER_BATCH, reading_id).otherwise(
            overflow_error
        ),
        "measurement": round_tenth("measurement") if rounded else F.col("measurement"),
        "arrived_at": F.col("landed_at"),
    }
    return (
        filter_accepted(checked)
        .withColumn("place", batch_offset)
        .withColumns(output_columns)
    )


def slot_rows(checked: DataFrame, batch_id: int) -> DataFrame:
    """Return the valid temperature readings, unrounded, with their time-of-day slot."""
    return filter_temperatures(filter_accepted(checked)).withColumn(
        "slot", time_slot("ts")
    )


def receive(
    job: StreamJob, name: str, lines: DataFrame, *writers: BatchWriter, strict: bool
) -> None:
    """Start parsing each batch once for all writers. Only rejected rows retain their raw text."""
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    validated_df = (
        validate_landed(lines, strict)
        .withColumn("line", rejected_line)
        .drop("tokens", "token_count")
    )
    fan_out(
        job,
        name,
        validated_df,
        *writers,
        make_quarantine_writer(job, "line_quarantine", lines),
    )


def start_readings(
    job: StreamJob, lines: DataFrame, strict: bool = False, rounded: bool = False
) -> None:
    """Start appending every valid line to ``readings``."""
    to_readings = partial(reading_rows, rounded=rounded)
    readings_writer = make_date_partitioned_writer(
        job, "readings", schemas.READINGS, to_readings
    )
    receive(job, "readings", lines, readings_writer, strict=strict)


def start_timeslots(job: StreamJob, lines: DataFrame, strict: bool = False) -> None:
    """Start appending temperature readings and their time slots to ``timeslots``."""
    timeslots_writer = make_date_partitioned_writer(
        job, "timeslots", schemas.TIMESLOTS, slot_rows
    )
    receive(job, "timeslots", lines, timeslots_writer, strict=strict)


def start_reception(job: StreamJob, lines: DataFrame) -> None:
    """Start the dashboard's three outputs: ``statistics``, ``timeslots`` and ``window``."""
    to_rounded_readings = partial(reading_rows, rounded=True)
    statistics_writer = make_date_partitioned_writer(
        job, "statistics", schemas.READINGS, to_rounded_readings
    )
    timeslots_writer = make_date_partitioned_writer(
        job, "timeslots", schemas.TIMESLOTS, slot_rows
    )
    window_writer = make_burst_snapshot_writer(job, "window", DASHBOARD_FACTOR)
    receive(
        job,
        "reception",
        lines,
        statistics_writer,
        timeslots_writer,
        window_writer,
        strict=True,
    )


def ingest_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    strict: bool = False,
    rounded: bool = False,
) -> DataFrame:
    """Parse landed lines as they arrive and append them to the readings table.

    Tokens after the sixth are ignored unless ``strict`` is set. Measurements are stored unchanged,
    or rounded to one decimal place if ``rounded`` is set.
    """
    lines = Tables(spark, data_dir).landed_lines
    out_dir = out_dir and output_folder(spark, out_dir, other_than=data_dir)
    start_queries = partial(start_readings, strict=strict, rounded=rounded)
    job = replay(lines, "landed_at", start_queries, out_dir)
    return job.read("readings").select(*READING_COLUMNS)


def ingest_timeslots(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Assign each incoming temperature to its 15-minute slot and append it to ``timeslots``."""
    lines = Tables(spark, data_dir).landed_lines
    return replay(lines, "landed_at", start_timeslots, out_dir).read("timeslots")


def receive_into_three_tables(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the main streaming job: strictly parse landed lines into the three dashboard tables.

    Returns the union of all three with a ``table_name`` column. Columns a table lacks are null.
    """
    job = replay(
        Tables(spark, data_dir).landed_lines, "landed_at", start_reception, out_dir
    )
    tagged_dfs = [
        job.read(name).withColumn("table_name", F.lit(name))
        for name in RECEPTION_TABLES
    ]
    return union_all(*tagged_dfs).select(
        "table_name", *READING_COLUMNS, "slot", "frequency"
    )
