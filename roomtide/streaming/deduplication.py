"""Streaming deduplication of messages redelivered by brokers or resent by gateways."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.sources import schemas
from roomtide.sources.kafka import filter_by_topics
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables
from roomtide.streaming.job import STATE_ON_DISK, StreamJob
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import make_append_writer, start_stateful_batches

_DEDUP_KEYS = ["topic", "payload"]


def _merge_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*_DEDUP_KEYS).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def split_ready_and_pending(
    updates: DataFrame, emitted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split updated messages into those ready to emit and those still pending.

    A message first sent at the latest timestamp stays pending, as a lower offset may still arrive.
    Any other is ready unless it appears in ``emitted`` between its first and last occurrence.
    """
    updates = materialize(_merge_duplicates(updates))
    bounds = updates.agg(
        F.unix_micros(F.min("first.sent_at")), F.unix_micros(F.max("last"))
    ).first()
    min_ts, max_ts = (F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)
    is_final = F.col("first.sent_at") < max_ts
    seen = emitted.filter(F.col("sent_at").between(min_ts, max_ts))
    seen = seen.join(updates, _DEDUP_KEYS, "left_semi")
    ready = updates.filter(is_final).join(seen, _DEDUP_KEYS, "left_anti")
    return ready.select(*_DEDUP_KEYS, "first.*"), updates.filter(~is_final)


def start_deduplication(job: StreamJob, messages: DataFrame) -> None:
    """Start appending the earliest message per topic and payload to ``unique_messages``.

    Uses an aggregation because ``dropDuplicates`` keeps an arbitrary row within a batch, not the
    earliest. Duplicates can be arbitrarily far apart, so state never expires and is kept on disk.
    """
    table_name = "unique_messages"
    sensor_messages = filter_by_topics(messages).filter(F.col("payload").isNotNull())
    occurrences = job.until_closed(sensor_messages).withColumns(
        {"first": F.struct("sent_at", "msg_offset"), "last": F.col("sent_at")}
    )
    start_stateful_batches(
        job,
        table_name,
        _merge_duplicates(occurrences),
        step=lambda updates: split_ready_and_pending(updates, job.read(table_name)),
        write=make_append_writer(job, table_name, schemas.TOPIC_MESSAGES),
        mode="update",
        tuning=STATE_ON_DISK,
    )


def stream_deduplicate_messages(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate sensor messages by topic and payload bytes."""
    job = replay(
        Tables(spark, data_dir).topic_messages, "sent_at", start_deduplication, out_dir
    )
    payload_bytes = F.length("payload").alias("payload_bytes")
    return job.read("unique_messages").select(
        "topic", "msg_offset", "sent_at", payload_bytes
    )
