"""Move readings older than the retention period into an hourly archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import REPORT_PERIODS
from roomtide.functions.clock import DAY, year_month, shift_time, utc_date
from roomtide.functions.numbers import finite_or_null
from roomtide.operators.periods import get_latest_time
from roomtide.operators.summaries import (
    hour_start,
    summary_merge_aggregates,
    summary_aggregates,
)
from roomtide.sources import schemas
from roomtide.sources.bookmarks import Bookmark
from roomtide.sources.folders import Folder
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import (
    Tables,
    conform_to_schema,
    empty_dataframe,
    overwrite_table,
    table_path,
)
from roomtide.sources.versioned import VersionedTable

HOURLY_ARCHIVE_SCHEMA = (
    "sensor_key STRING, sensor_type INT, hour_start TIMESTAMP, reading_count BIGINT, "
    "value_sum DOUBLE, min_value DOUBLE, max_value DOUBLE, value_count BIGINT"
)

_KEYS = ["sensor_key", "sensor_type", "hour_start"]


class RetainedReadings:
    """A live readings table partitioned by month, plus an hourly archive of expired readings.

    Each update writes one archive part. The part becomes visible in the same live table commit
    that removes its readings, so an interrupted run can neither lose nor duplicate data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        month = year_month(utc_date("ts"))
        path = f"{folder}/live_readings"
        self.live = VersionedTable(
            spark, path, schemas.READINGS, month, versions_kept=1
        )
        self._bookmarks = Folder(spark, f"{path}/bookmarks")
        self._spark = spark
        self._archive_folder = f"{folder}/hourly_archive"

    @property
    def _parts(self) -> list[str]:
        return self.live.properties.get("archive_parts", [])

    def update(self, readings: DataFrame, retention: timedelta) -> None:
        """Ingest the readings that arrived since the last update and archive expired ones.

        A reading expires once it is at least ``retention`` older than the latest reading.
        Existing data in partitions after the cutoff month is not rewritten.
        """
        bookmark = Bookmark(*self.live.properties.get("bookmark", ()))
        new_readings = bookmark.rest_of(readings, "arrived_at", self._bookmarks)
        latest_month = sorted(self.live.partitions)[-1:]
        cutoff = shift_time(
            get_latest_time(new_readings.union(self.live.read(latest_month))),
            -retention,
        )
        cutoff_month = (
            self._spark.range(1).select(year_month(utc_date(cutoff))).first()[0]
        )
        old_months = {month for month in self.live.partitions if month <= cutoff_month}
        candidates = new_readings.union(self.live.read(old_months))
        expired = candidates.filter(F.col("ts") <= cutoff)
        if not new_readings.isEmpty():
            bookmark = Bookmark.at_end_of(readings, "arrived_at", self._bookmarks)
        elif expired.isEmpty():
            return
        part = f"from-version-{self.live.version}"
        overwrite_table(_aggregate_hourly(expired), self._archive_folder, part)
        self.live.commit(
            candidates.filter(F.col("ts") > cutoff),
            replacing=old_months,
            archive_parts=[*self._parts, part],
            bookmark=bookmark,
        )

    def archive(self) -> DataFrame:
        """Return one row per key, type and hour, merging hours that span multiple archive parts."""
        paths = [table_path(self._archive_folder, part) for part in self._parts]
        reader = self._spark.read.schema(HOURLY_ARCHIVE_SCHEMA)
        parts = (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self._spark, HOURLY_ARCHIVE_SCHEMA)
        )
        return (
            parts.groupBy(*_KEYS)
            .agg(*summary_merge_aggregates(), F.sum("value_count").alias("value_count"))
            .select(
                *_KEYS,
                F.col("reading_count").alias("row_count"),
                "value_count",
                "min_value",
                "max_value",
                F.try_divide("value_sum", "value_count").alias("mean_value"),
            )
        )


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    return (
        readings.withColumn("measurement", finite_or_null("measurement"))
        .groupBy("sensor_key", "sensor_type", hour_start())
        .agg(*summary_aggregates(), F.count("measurement").alias("value_count"))
    )


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    keep_days: int = max(REPORT_PERIODS),
) -> DataFrame:
    """Move readings older than ``keep_days`` into an hourly archive and return the archive.

    Each run appends new readings to the job's own live table. The input is never modified.
    """
    retained = RetainedReadings(spark, output_folder(spark, out_dir))
    retained.update(
        conform_to_schema(Tables(spark, data_dir).readings, schemas.READINGS),
        keep_days * DAY,
    )
    return retained.archive()
