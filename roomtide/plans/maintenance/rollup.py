"""Incrementally maintain a daily summary per space and sensor type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import year_month, utc_date
from roomtide.operators.periods import compute_load_boundaries, load_number
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_valid_readings
from roomtide.operators.summaries import (
    mean_value,
    summary_merge_aggregates,
    summary_aggregates,
)
from roomtide.sources.scratch import materialize, output_folder
from roomtide.sources.tables import Tables
from roomtide.sources.versioned import VersionedTable

DAILY_SUMMARY_SCHEMA = (
    "space_id BIGINT, sensor_type INT, reading_date DATE, reading_count BIGINT, "
    "value_sum DOUBLE, min_value DOUBLE, max_value DOUBLE, last_arrived_at TIMESTAMP"
)

_KEYS = ["space_id", "sensor_type", "reading_date"]


class DailyRollup:
    """The daily summary table and the high-water mark of the loads applied to it.

    A load contains the readings that arrived after the previous load's end, up to and including
    its own. The end of the last applied load, in microseconds, is therefore enough to track
    progress, provided the source exposes each second's arrivals only after that second has ended.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, DAILY_SUMMARY_SCHEMA, year_month("reading_date")
        )

    @property
    def applied_until(self) -> int | None:
        return self._table.properties.get("applied_until")

    def pending(self, readings: DataFrame) -> DataFrame:
        """Return the readings that arrived after the high-water mark."""
        if self.applied_until is None:
            return readings
        return readings.filter(
            F.col("arrived_at") > F.timestamp_micros(F.lit(self.applied_until))
        )

    def apply_loads(
        self, readings: DataFrame, sensors: DataFrame, load_ends: list[int]
    ) -> None:
        """Merge one load per entry in ``load_ends`` (ascending), skipping those already applied.

        All loads are aggregated in one pass. Each merge rewrites only the months it affects.
        """
        load_ends = [
            end
            for end in load_ends
            if self.applied_until is None or end > self.applied_until
        ]
        if not load_ends:
            return
        is_in_load_range = F.col("arrived_at") <= F.timestamp_micros(
            F.lit(load_ends[-1])
        )
        additions = (
            with_space(
                filter_valid_readings(self.pending(readings).filter(is_in_load_range)),
                sensors,
            )
            .withColumns(
                {
                    "reading_date": utc_date("ts"),
                    "load": load_number("arrived_at", load_ends),
                }
            )
            .groupBy(*_KEYS, "load")
            .agg(*summary_aggregates(), F.max("arrived_at").alias("last_arrived_at"))
        )
        additions = materialize(additions, "load")
        for load_index, load_end in enumerate(load_ends):
            load = additions.filter(F.col("load") == load_index).drop("load")
            self._table.merge(load, _merge_daily_summaries, applied_until=load_end)

    def report(self) -> DataFrame:
        return self._table.read().select(
            *_KEYS,
            "reading_count",
            "min_value",
            "max_value",
            mean_value(),
            "last_arrived_at",
        )


def _merge_daily_summaries(stored: DataFrame, additions: DataFrame) -> DataFrame:
    return (
        stored.unionByName(additions)
        .groupBy(*_KEYS)
        .agg(
            *summary_merge_aggregates(),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )
    )


def daily_rollup_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert readings that arrived since the last run into the daily summary per space and type.

    New readings are committed in several loads, so an interrupted run loses little work.
    A late-arriving reading updates the day on which it was measured.
    """
    tables = Tables(spark, data_dir)
    readings = tables.readings
    sensors = tables.sensors
    rollup = DailyRollup(spark, f"{output_folder(spark, out_dir)}/daily_summary")
    rollup.apply_loads(
        readings,
        sensors,
        compute_load_boundaries(rollup.pending(readings), "arrived_at", loads),
    )
    return rollup.report()
