"""Replay stored readings as messages so that a new consumer can rebuild the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import SENSOR_TYPES
from roomtide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    time_bucket,
    utc_date,
)
from roomtide.functions.keys import parse_sensor_type
from roomtide.functions.labels import first_matching_label
from roomtide.functions.numbers import is_finite
from roomtide.operators.parsing import filter_accepted, parse_records, filter_rejected
from roomtide.plans.ingestion.topics import topic_partition, with_offsets
from roomtide.sources.folders import Folder
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import (
    Tables,
    append_batch,
    conform_to_schema,
    read_batches,
    overwrite_table,
)

# Each message carries its reading_id so that later runs can skip readings already published.
MESSAGES_SCHEMA = "topic STRING, partition_no INT, msg_offset BIGINT, reading_id BIGINT, payload BINARY"

_PARTITION_KEYS = ["topic", "partition_no"]


def validate_for_resend(readings: DataFrame) -> DataFrame:
    """Add the ``topic`` from the sensor key and a rejection ``reason`` for invalid readings."""
    reason = first_matching_label(
        malformed_key=parse_sensor_type("sensor_key").isNull(),
        unknown_type=~parse_sensor_type("sensor_key").isin(*SENSOR_TYPES),
        bad_time=~F.year(utc_date("ts")).between(1, 9999),
        bad_measurement=~is_finite("measurement"),
        bad_voltage=~is_finite("voltage"),
    )
    return readings.withColumns(
        {"topic": F.right("sensor_key", F.lit(1)), "reason": reason}
    )


def _format_record() -> Column:
    def format_time_field(value: Column, modulus: int) -> Column:
        return F.lpad(F.pmod(value, modulus).cast("string"), len(str(modulus - 1)), "0")

    units = [(HOUR, DAY), (MINUTE, HOUR), (SECOND, MINUTE)]
    hms = F.concat_ws(
        ":",
        *(
            format_time_field(time_bucket("ts", unit), period // unit)
            for unit, period in units
        ),
    )
    time = F.concat_ws(
        ".", hms, format_time_field(F.unix_micros("ts"), to_micros(SECOND))
    )
    return F.concat_ws(
        " ", utc_date("ts"), time, "sensor_key", "measurement", "voltage"
    )


def replay_readings_to_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Replay stored readings to partitioned topics, ordered by timestamp within each partition.

    A rerun appends only unpublished readings. Invalid readings overwrite the
    ``unsendable_readings`` table. Returns all messages, parsed as a consumer would parse them.
    """
    readings = Tables(spark, data_dir).readings
    out_dir = output_folder(spark, out_dir)
    validated = validate_for_resend(readings)
    topics = Folder(spark, f"{out_dir}/partitioned_topics")
    overwrite_table(
        filter_rejected(validated, *readings.columns), out_dir, "unsendable_readings"
    )

    published = read_batches(spark, topics.path, MESSAGES_SCHEMA)
    unpublished = filter_accepted(validated).join(published, "reading_id", "left_anti")
    unpublished = unpublished.select("*", topic_partition(partitions)).drop(
        "sensor_type", "arrived_at"
    )
    messages = with_offsets(
        unpublished, published, _PARTITION_KEYS, ["ts", "reading_id"]
    )
    if not messages.isEmpty():
        messages = conform_to_schema(
            messages.withColumn("payload", _format_record().cast("binary")),
            MESSAGES_SCHEMA,
        )
        sorted_messages = messages.sortWithinPartitions(*_PARTITION_KEYS, "msg_offset")
        append_batch(
            sorted_messages, topics.path, len(topics.names()), *_PARTITION_KEYS
        )

    received = read_batches(spark, topics.path, MESSAGES_SCHEMA)
    return parse_records(received, F.col("payload").cast("string")).select(
        *_PARTITION_KEYS, "msg_offset", "ts", "sensor_key", "measurement", "voltage"
    )
