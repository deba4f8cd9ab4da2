"""Ingestion of topic messages into text files in the landing directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import SENSOR_TYPES
from roomtide.functions.labels import first_matching_label
from roomtide.functions.text import split_tokens
from roomtide.operators.parsing import RECORD_TOKENS, filter_accepted
from roomtide.sources.kafka import filter_by_topics
from roomtide.sources.tables import Tables
from roomtide.sources.text_files import land_batch, read_landing
from roomtide.streaming.job import StreamJob
from roomtide.streaming.replay import replay
from roomtide.streaming.sinks import BatchWriter, fan_out, make_quarantine_writer


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the output ``line`` (the topic plus five tokens) and the rejection ``reason``, if any.

    Token values are not validated here. Only messages that cannot form one six-token line fail.
    """
    text = F.col("payload").cast("string")
    reason = first_matching_label(
        null_payload=text.isNull(),
        invalid_utf8=~F.is_valid_utf8(text),
        line_break=text.contains("\n") | text.contains("\r"),
        token_count=F.size(split_tokens(text)) < RECORD_TOKENS,
    )
    line = F.concat_ws(" ", "topic", F.substring_index(text, " ", RECORD_TOKENS))
    return messages.withColumns({"line": line, "reason": reason})


def landing_folder(job: StreamJob) -> str:
    """Return the job's default landing directory."""
    return f"{job.out_dir}/landing"


def landing(job: StreamJob, folder: str) -> BatchWriter:
    """Return a writer that lands the decoded lines of the job's ``landing`` query.

    Batch names include the checkpoint id, so multiple consumers can share a directory.
    """
    job.expose("landing", lambda: read_landing(job.spark, folder))

    def write_batch(decoded: DataFrame, batch_id: int) -> None:
        land_batch(
            filter_accepted(decoded),
            folder,
            f"{batch_id:09d}-of-{job.checkpoint_id('landing')}",
        )

    return write_batch


def start_landing(
    job: StreamJob,
    messages: DataFrame,
    sensor_types: Sequence[int] = SENSOR_TYPES,
    folder: str | None = None,
) -> None:
    """Start landing ``sensor_types`` messages as text, with rejects in ``message_quarantine``."""
    fan_out(
        job,
        "landing",
        decode_messages(filter_by_topics(messages, sensor_types)),
        landing(job, folder or landing_folder(job)),
        make_quarantine_writer(job, "message_quarantine", messages),
    )


def land_topic_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sensor_types: Sequence[int] = SENSOR_TYPES,
) -> DataFrame:
    """Consume the sensor topics and land their messages as text files in one shared directory.

    Returns every landed line with its topic.
    """
    messages = filter_by_topics(Tables(spark, data_dir).topic_messages, sensor_types)
    start_fn = partial(start_landing, sensor_types=sensor_types)
    return replay(messages, "sent_at", start_fn, out_dir).read("landing")
