"""End-to-end pipeline from the raw log to a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import MUNICIPALITY, SENSOR_TYPES
from roomtide.plans.ingestion.log import write_prepared_log
from roomtide.plans.ingestion.topics import publish_lines
from roomtide.plans.reports.statistics import place_statistics
from roomtide.sources.kafka import topics_for_types
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables
from roomtide.sources.text_files import read_log, read_landing_stream
from roomtide.streaming.job import StreamJob
from roomtide.streaming.landing import landing_folder, start_landing
from roomtide.streaming.reception import start_readings


def ingest_log(lines: DataFrame, out_dir: str) -> DataFrame:
    """Prepare, publish, land and parse log lines, and return the stored readings, rounded to 0.1.

    Each stage reads the previous stage's output and writes rejected rows to its own table. The
    first overwrites its output, the second publishes incrementally and the last two resume from
    checkpoints. Rerunning after an interruption or with a longer log creates no duplicates.
    """
    spark = lines.sparkSession
    prepared = read_log(spark, write_prepared_log(lines, out_dir))
    messages = publish_lines(prepared, out_dir).subscribe()

    job = StreamJob(spark, out_dir, every=None)
    start_landing(job, messages)
    is_subscribed = F.col("topic").isin(topics_for_types(SENSOR_TYPES))
    job.append("unsubscribed_messages", messages.filter(~is_subscribed))
    job.wait()
    start_readings(
        job, read_landing_stream(spark, landing_folder(job)), strict=True, rounded=True
    )
    job.wait()
    return job.read("readings")


def raw_log_to_statistics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline from raw log via topics and landed files to municipality statistics."""
    tables = Tables(spark, data_dir)
    readings = ingest_log(
        tables.raw_log, output_folder(spark, out_dir, other_than=data_dir)
    )
    report = place_statistics(
        readings, tables.sensors, tables.spaces, levels=[MUNICIPALITY]
    )
    return report.select(
        "sensor_type",
        "period_days",
        F.col("place_id").cast("int").alias("municipality"),
        "reading_count",
        "max_value",
        "min_value",
        "mean_value",
    )
