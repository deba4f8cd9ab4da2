"""The earliest and latest rows of the readings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.numbers import finite_or_null
from roomtide.sources.tables import Tables

_SORT_KEYS = ["ts", "sensor_key", "reading_id"]


def get_earliest_readings(readings: DataFrame, count: int = 1) -> DataFrame:
    """Return the earliest readings, oldest first. A per-partition top-N avoids a full sort."""
    return readings.orderBy(*_SORT_KEYS).limit(count)


def get_latest_readings(readings: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest readings, oldest first."""
    return (
        readings.orderBy(*_SORT_KEYS, ascending=False).limit(count).orderBy(*_SORT_KEYS)
    )


def _label_and_number(side: str, limited_readings: DataFrame) -> DataFrame:
    sorted_readings = F.sort_array(F.collect_list(F.struct(*_SORT_KEYS, "measurement")))
    return (
        limited_readings.agg(sorted_readings.alias("readings"))
        .select(F.posexplode("readings").alias("position", "reading"))
        .select(
            F.lit(side).alias("side"),
            (F.col("position") + 1).alias("seq_no"),
            "reading.reading_id",
            "reading.ts",
            "reading.sensor_key",
            finite_or_null("reading.measurement").alias("measurement"),
        )
    )


def earliest_and_latest_readings(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the earliest and latest ``count`` readings of the unfiltered table, oldest first."""
    readings = Tables(spark, data_dir).readings
    earliest = _label_and_number("earliest", get_earliest_readings(readings, count))
    return earliest.unionByName(
        _label_and_number("latest", get_latest_readings(readings, count))
    )
