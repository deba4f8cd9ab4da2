"""Inactivity alerts for spaces that stop sending readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.functions.clock import HOUR, year_month, shift_time, time_bucket, utc_date
from roomtide.functions.keys import parse_sensor_id
from roomtide.operators.places import with_space
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming.job import StreamJob
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import start_stateful_batches

ALERTS = "space_id BIGINT, last_heard TIMESTAMP, raised_at TIMESTAMP, back_at TIMESTAMP"


def find_silences(
    arrivals: DataFrame, patience: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return open and closed gaps longer than ``patience``, and each space's latest arrival.

    No such gap fits inside a time bucket of that length, so only the first and last arrival of
    each bucket matter. Arrivals with a null ``space_id`` only advance the current time.
    """
    buckets_df = materialize(
        arrivals.groupBy(
            "space_id", time_bucket("arrived_at", patience).alias("interval")
        ).agg(
            F.min("arrived_at").alias("first_heard"),
            F.max("arrived_at").alias("last_heard"),
        )
    )
    latest_arrival = buckets_df.agg(F.max("last_heard")).scalar()
    space_buckets_df = buckets_df.filter(F.col("space_id").isNotNull())
    space_window = Window.partitionBy("space_id").orderBy("interval")
    alerts_df = (
        space_buckets_df.withColumn("raised_at", shift_time("last_heard", patience))
        .withColumn("back_at", F.lead("first_heard").over(space_window))
        .filter(F.coalesce("back_at", latest_arrival) > F.col("raised_at"))
        .select("space_id", "last_heard", "raised_at", "back_at")
    )
    return alerts_df, space_buckets_df.groupBy("space_id").agg(
        F.max("last_heard").alias("arrived_at")
    )


def start_silent_space_alerts(
    job: StreamJob, readings: DataFrame, sensors: DataFrame, patience: timedelta = HOUR
) -> None:
    """Start upserting into ``silent_space_alerts``. Open alerts are updated when they close."""
    name = "silent_space_alerts"
    month = year_month(utc_date("last_heard"))
    table = VersionedTable(job.spark, f"{job.out_dir}/{name}", ALERTS, month)
    job.expose(name, table.read)
    keyed_df = readings.withColumn("sensor_id", parse_sensor_id("sensor_key"))
    enriched_df = with_space(keyed_df, sensors, "left")
    start_stateful_batches(
        job,
        name,
        enriched_df.select("space_id", "arrived_at"),
        step=partial(find_silences, patience=patience),
        write=lambda alerts_df, _: table.upsert(alerts_df, ["space_id", "last_heard"]),
    )


def stream_silent_space_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a space sends no data for over an hour, and close it once data resumes."""
    tables = Tables(spark, data_dir)
    start_queries = partial(start_silent_space_alerts, sensors=tables.sensors)
    arrivals = tables.readings.select("sensor_key", "arrived_at")
    return replay(arrivals, "arrived_at", start_queries, out_dir).read(
        "silent_space_alerts"
    )
