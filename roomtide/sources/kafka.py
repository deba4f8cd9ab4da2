"""Read and write Kafka sensor topics. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.arguments import validate_choices
from roomtide.domain import SENSOR_TYPES
from roomtide.session import max_batch_bytes, task_count

CONNECTOR = "kafka"

_BYTES_PER_MESSAGE = 64


def topics_for_types(sensor_types: Iterable[int]) -> list[str]:
    """Return the topic names for the given sensor types, rejecting types other than 0 to 3."""
    return [
        str(sensor_type)
        for sensor_type in validate_choices("sensor types", sensor_types, SENSOR_TYPES)
    ]


def filter_by_topics(
    messages: DataFrame, sensor_types: Iterable[int] = SENSOR_TYPES
) -> DataFrame:
    """Filter messages to the topics of the given sensor types."""
    return messages.filter(F.col("topic").isin(topics_for_types(sensor_types)))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the topic_messages schema, plus ``partition_no``.

    Offsets are per partition, so a message's unique key is its topic, partition and offset.
    """
    return records.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("timestamp").alias("sent_at"),
        F.col("value").alias("payload"),
        F.col("partition").alias("partition_no"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages.select("topic", "partition_no", "payload").toDF(
        "topic", "partition", "value"
    )


def subscribe(
    spark: SparkSession, servers: str, sensor_types: Iterable[int] = SENSOR_TYPES
) -> DataFrame:
    """Stream the topics of the given sensor types, starting from the earliest retained offsets."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics_for_types(sensor_types)),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max_batch_bytes(spark) // _BYTES_PER_MESSAGE,
    }
    return from_kafka_records(
        spark.readStream.format(CONNECTOR).options(**options).load()
    )


def send(messages: DataFrame, servers: str) -> None:
    """Send each ``payload`` to its ``topic`` and ``partition_no`` with at-least-once delivery.

    Each Kafka partition is written by a single task to preserve ``sent_at`` order.
    """
    partitioned = messages.repartition(
        task_count(messages.sparkSession), "topic", "partition_no"
    )
    records = to_kafka_records(partitioned.sortWithinPartitions("sent_at"))
    writer = records.write.format(CONNECTOR).mode("append")
    writer.option("kafka.bootstrap.servers", servers).save()
