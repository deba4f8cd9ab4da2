"""Publish log lines to one topic per sensor type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.keys import parse_sensor_type, extract_sensor_id_unchecked
from roomtide.operators.parsing import filter_accepted, filter_rejected
from roomtide.operators.sequences import with_row_number
from roomtide.plans.ingestion.log import validate_log_lines
from roomtide.session import max_batch_bytes
from roomtide.sources import schemas
from roomtide.sources.folders import Folder
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import (
    Tables,
    append_batch,
    conform_to_schema,
    read_batches,
    overwrite_table,
)

_STORED_MESSAGES_SCHEMA = (
    "msg_offset BIGINT, sent_at TIMESTAMP, payload BINARY, batch INT, topic STRING"
)


def route_by_type(lines: DataFrame) -> DataFrame:
    """Validate log lines and add the ``topic``, which is the last digit of a well-formed key."""
    routed = validate_log_lines(lines).withColumn(
        "topic", parse_sensor_type("sensor_key").cast("string")
    )
    routing_error = F.when(F.col("topic").isNull(), "malformed_key")
    return routed.withColumn("reason", F.coalesce("reason", routing_error))


def topic_partition(partitions: int) -> Column:
    """Return the ``partition_no`` for a well-formed key. Each sensor maps to a single partition."""
    if partitions < 1:
        raise ValueError(f"a topic needs at least one partition, got {partitions}")
    return (
        (extract_sensor_id_unchecked("sensor_key") % partitions)
        .cast("int")
        .alias("partition_no")
    )


def to_messages(routed: DataFrame, *extra_columns: Column) -> DataFrame:
    """Encode routable lines as UTF-8 payloads. ``sent_at`` is the event time, with no throttling."""
    payload = F.col("record").cast("binary").alias("payload")
    return filter_accepted(routed).select(
        "topic", F.col("ts").alias("sent_at"), payload, *extra_columns
    )


def with_offsets(
    messages: DataFrame, published: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Assign each new message a ``msg_offset``, continuing from the published messages."""
    end_offsets = published.groupBy(*keys).agg(F.count("*").alias("sent_before"))
    numbered = with_row_number(messages, keys, order, "position").join(
        end_offsets, keys, "left"
    )
    return numbered.withColumn(
        "msg_offset", F.zeroifnull("sent_before") + F.col("position")
    )


class StoredTopics:
    """An append-only table, partitioned by topic, that emulates a message broker."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = Folder(spark, f"{folder}/topics")

    def read(self) -> DataFrame:
        return read_batches(self._spark, self._table.path, schemas.TOPIC_MESSAGES)

    def subscribe(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        reader = self._spark.readStream.option(
            "maxBytesPerTrigger", max_batch_bytes(self._spark)
        )
        stream = reader.schema(_STORED_MESSAGES_SCHEMA).parquet(
            self._table.create().path
        )
        return conform_to_schema(stream, schemas.TOPIC_MESSAGES)

    def publish(self, messages: DataFrame) -> None:
        """Append unpublished messages, continuing each topic's offsets in timestamp order.

        Messages are compared as a multiset, so duplicates are preserved, republishing a log is
        idempotent, and publishing a log that has grown appends only its new lines.
        """
        batch_id = len(self._table.names())
        new_messages = self._unpublished(messages) if batch_id else messages
        batch = with_offsets(
            new_messages, self.read(), ["topic"], ["sent_at", "payload"]
        )
        if batch_id and batch.isEmpty():
            return
        append_batch(
            conform_to_schema(batch, schemas.TOPIC_MESSAGES),
            self._table.path,
            batch_id,
            "topic",
        )

    def _unpublished(self, messages: DataFrame) -> DataFrame:
        """Return the messages not yet stored, comparing only within the input's time range."""
        min_sent_at, max_sent_at = (
            messages.agg(agg_fn("sent_at")).scalar() for agg_fn in (F.min, F.max)
        )
        stored = self.read().filter(F.col("sent_at").between(min_sent_at, max_sent_at))
        return messages.exceptAll(stored.select(*messages.columns))


def publish_lines(lines: DataFrame, out_dir: str) -> StoredTopics:
    """Publish log lines to the topics in ``out_dir`` and overwrite ``unroutable_lines`` there."""
    routed = route_by_type(lines)
    overwrite_table(
        filter_rejected(routed, *lines.columns), out_dir, "unroutable_lines"
    )
    topics = StoredTopics(lines.sparkSession, out_dir)
    topics.publish(to_messages(routed))
    return topics


def publish_log_to_topics(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Route each valid log line to the topic for its sensor type, in timestamp order.

    Returns all stored messages with their payloads decoded.
    """
    topics = publish_lines(
        Tables(spark, data_dir).raw_log, output_folder(spark, out_dir)
    )
    return topics.read().select("topic", "msg_offset", F.col("payload").cast("string"))
