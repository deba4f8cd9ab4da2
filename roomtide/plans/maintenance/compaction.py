"""Compact the append-only readings into a clean table partitioned for report queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import utc_date
from roomtide.functions.numbers import finite_or_null, is_finite
from roomtide.operators.readings import filter_finite_measurements
from roomtide.sources.schemas import DATE_FOLDER
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables, overwrite_table


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the latest-arriving finite reading per key and timestamp, with its ``copy_count``.

    Uses an aggregate rather than a ranking window so that duplicates collapse before the shuffle.
    """
    reading = F.struct(
        "arrived_at", "reading_id", "sensor_type", "measurement", "voltage"
    )
    return (
        filter_finite_measurements(readings)
        .groupBy("ts", "sensor_key")
        .agg(F.max(reading).alias("kept"), F.count("*").alias("copy_count"))
        .select("sensor_key", "ts", "kept.*", "copy_count")
        .withColumn("voltage", finite_or_null("voltage"))
    )


def write_compacted(readings: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the ``readings`` and ``unmeasured_readings`` tables in ``out_dir``.

    ``out_dir`` must differ from the input directory. Readings are partitioned by sensor type and
    date to enable partition pruning in reports, and each file is sorted by timestamp.
    """
    overwrite_table(
        readings.filter(~is_finite("measurement")), out_dir, "unmeasured_readings"
    )
    partition_columns = ["sensor_type", DATE_FOLDER]
    deduplicated = deduplicate_readings(readings).withColumn(
        DATE_FOLDER, utc_date("ts")
    )
    return overwrite_table(
        deduplicated.orderBy(*partition_columns, "ts"),
        out_dir,
        "readings",
        *partition_columns
    )


def compact_readings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the readings without duplicates or non-finite values, partitioned by type and date.

    Readings with the same key and timestamp are duplicates. A later arrival counts as a correction.
    """
    out_dir = output_folder(spark, out_dir, other_than=data_dir)
    return write_compacted(Tables(spark, data_dir).readings, out_dir).select(
        "sensor_key",
        "ts",
        "reading_id",
        "sensor_type",
        "measurement",
        "voltage",
        "copy_count",
    )
