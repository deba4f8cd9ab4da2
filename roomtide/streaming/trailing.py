"""Exact statistics over a sliding 24-hour window.

A minimum cannot be retracted when its reading leaves the window, so the window's readings are
retained, partitioned by hour. A batch does not rescan all of them. Full hours come from running
aggregates, and only the partial hour at the start of the window is read again.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import DAY, HOUR, to_micros, time_bucket
from roomtide.operators.joins import union_all
from roomtide.operators.periods import filter_trailing_period
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_valid_readings
from roomtide.operators.summaries import merge_summaries, statistics, summarize
from roomtide.sources.tables import Tables
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming.job import StreamJob
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import has_batch

TRAILING_STATISTICS = (
    "space_id BIGINT, sensor_type INT, as_of TIMESTAMP, reading_count BIGINT, "
    "max_value DOUBLE, min_value DOUBLE, mean_value DOUBLE"
)

_KEYS = ["space_id", "sensor_type"]
_READINGS = (
    "space_id BIGINT, sensor_type INT, hour BIGINT, ts TIMESTAMP, measurement DOUBLE"
)
_HOURS = (
    "space_id BIGINT, sensor_type INT, hour BIGINT, reading_count BIGINT, "
    "value_sum DOUBLE, min_value DOUBLE, max_value DOUBLE"
)


class TrailingStatistics:
    """Maintains the report and its two state tables, which each record their last batch id."""

    def __init__(self, job: StreamJob, sensors: DataFrame, period: timedelta):
        spark = job.spark
        state_prefix = f"{job.out_dir}/checkpoints/trailing_statistics"
        report_path = f"{job.out_dir}/trailing_statistics"
        self.report = VersionedTable(spark, report_path, TRAILING_STATISTICS)
        self.readings = VersionedTable(
            spark, f"{state_prefix}-readings", _READINGS, F.col("hour"), versions_kept=1
        )
        self._hours = VersionedTable(
            spark, f"{state_prefix}-hours", _HOURS, versions_kept=1
        )
        self._sensors = sensors
        self._period = period

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_end_micros = F.lit(self.readings.properties.get("now")).cast("long")
        end_micros = batch_df.agg(
            F.greatest(F.unix_micros(F.max("ts")), previous_end_micros)
        ).first()[0]
        if end_micros is None:
            return
        window_end = F.timestamp_micros(F.lit(end_micros))
        start_hour = (end_micros - to_micros(self._period)) // to_micros(HOUR)
        incoming_df = with_space(
            filter_trailing_period(
                filter_valid_readings(batch_df), self._period, window_end
            ),
            self._sensors,
        )
        incoming_df = incoming_df.withColumn("hour", time_bucket("ts", HOUR))

        if not has_batch(self.readings, batch_id):
            expired_hours = [
                hour for hour in self.readings.partitions if hour < start_hour
            ]
            self.readings.append(
                incoming_df, dropping=expired_hours, batch_id=batch_id, now=end_micros
            )
        if not has_batch(self._hours, batch_id):
            hourly_df = union_all(
                summarize(incoming_df, *_KEYS, "hour"), self._hours.read()
            )
            full_hours_df = merge_summaries(
                hourly_df.filter(F.col("hour") > start_hour), *_KEYS, "hour"
            )
            self._hours.replace(full_hours_df, batch_id=batch_id)

        partial_hour_df = summarize(
            filter_trailing_period(
                self.readings.read([start_hour]), self._period, window_end
            ),
            *_KEYS,
        )
        totals_df = merge_summaries(
            union_all(self._hours.read(), partial_hour_df), *_KEYS
        )
        self.report.replace(
            totals_df.select(*_KEYS, window_end.alias("as_of"), *statistics())
        )


def start_trailing_statistics(
    job: StreamJob, readings: DataFrame, sensors: DataFrame, period: timedelta = DAY
) -> None:
    """Start refreshing ``trailing_statistics`` after each batch."""
    trailing_stats = TrailingStatistics(job, sensors, period)
    job.for_each_batch("trailing_statistics", readings, trailing_stats.update)
    job.expose("trailing_statistics", trailing_stats.report.read)


def stream_trailing_statistics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, hours: int = 24
) -> DataFrame:
    """Maintain each space's statistics over a sliding window, 24 hours by default.

    The window ends at the latest event time seen. Readings within it count however late they arrive.
    """
    tables = Tables(spark, data_dir)
    start_queries = partial(
        start_trailing_statistics, sensors=tables.sensors, period=hours * HOUR
    )
    readings = tables.readings.drop("reading_id", "voltage")
    return replay(readings, "arrived_at", start_queries, out_dir).read(
        "trailing_statistics"
    )
