"""Ingestion directly from text files, for when no stored table exists yet."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators.parsing import filter_rejected
from roomtide.plans.ingestion.chain import ingest_log
from roomtide.plans.ingestion.log import write_prepared_log
from roomtide.plans.ingestion.topics import to_messages, route_by_type, topic_partition
from roomtide.plans.registry.dimensions import rebuild_registry, build_spaces
from roomtide.sources import kafka
from roomtide.sources.text_files import read_location_files, read_log


def sort_log_files(spark: SparkSession, log: str, out_dir: str) -> DataFrame:
    """Clean gateway log files and write them sorted by timestamp."""
    return read_log(spark, write_prepared_log(read_log(spark, log), out_dir))


def load_log_files(spark: SparkSession, log: str, out_dir: str) -> DataFrame:
    """Load gateway log files into a readings table through the full ingestion pipeline."""
    return ingest_log(read_log(spark, log), out_dir)


def send_log_files(
    spark: SparkSession, log: str, servers: str, *, partitions: int = 1
) -> DataFrame:
    """Send a gateway log to the Kafka topics, and return the lines that could not be routed.

    Every topic must have the given number of ``partitions``. They are written in parallel, each in
    timestamp order, and a sensor always maps to the same partition. This is not idempotent:
    resending a log produces duplicates.
    """
    routed = route_by_type(read_log(spark, log))
    kafka.send(to_messages(routed, topic_partition(partitions)), servers)
    return filter_rejected(routed, "line")


def load_location_files(
    spark: SparkSession, folder: str, out_dir: str, *, seed: int = 0
) -> DataFrame:
    """Build the sensor and space tables from a folder with one location file per space."""
    lines = read_location_files(spark, folder)
    return rebuild_registry(lines, build_spaces(lines, seed), out_dir)
