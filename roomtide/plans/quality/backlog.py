"""Pending and already stored record counts for each ingestion stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.keys import parse_sensor_type
from roomtide.functions.text import trim_whitespace
from roomtide.operators.joins import union_all
from roomtide.operators.parsing import (
    RECORD_TOKENS,
    filter_accepted,
    validate_landed,
    parse_message_records,
    parse_valid_records,
)
from roomtide.sources.kafka import filter_by_topics
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import Tables

_RECORD_KEYS = ["ts", "sensor_key"]


def get_in_transit_records(
    log: DataFrame, messages: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the ``stage``, timestamp and key of every valid record in the three feeds."""
    stages = {
        "log": parse_valid_records(log, trim_whitespace("line")).filter(
            F.col("token_count") == RECORD_TOKENS
        ),
        "topics": parse_message_records(filter_by_topics(messages)),
        "landed": filter_accepted(validate_landed(lines, strict=False)),
    }
    return union_all(
        *(
            df.select(F.lit(stage).alias("stage"), *_RECORD_KEYS)
            for stage, df in stages.items()
        )
    )


def compute_backlog(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Count duplicate, stored and pending records per stage and key type.

    Only readings at or after the earliest record's timestamp are scanned.
    """
    deduplicated = materialize(records.groupBy(*_RECORD_KEYS, "stage").count())
    recent = readings.filter(F.col("ts") >= deduplicated.agg(F.min("ts")).scalar())
    stored = (
        recent.select(*_RECORD_KEYS)
        .distinct()
        .join(deduplicated, _RECORD_KEYS, "left_semi")
    )
    pending_ts = F.when(F.col("is_stored").isNull(), F.col("ts"))
    return (
        deduplicated.join(
            stored.withColumn("is_stored", F.lit(True)), _RECORD_KEYS, "left"
        )
        .groupBy("stage", parse_sensor_type("sensor_key").alias("key_type"))
        .agg(
            F.sum("count").alias("record_count"),
            F.sum(F.col("count") - 1).alias("repeat_count"),
            F.count("is_stored").alias("stored_count"),
            F.count(pending_ts).alias("waiting_count"),
            F.min(pending_ts).alias("oldest_waiting"),
            F.max(pending_ts).alias("newest_waiting"),
        )
    )


def ingestion_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log, topics and landed files against stored readings to locate backlogs.

    A record counts as stored if a reading matches its key and timestamp. ``key_type`` is null for
    malformed keys.
    """
    tables = Tables(spark, data_dir)
    records = get_in_transit_records(
        tables.raw_log, tables.topic_messages, tables.landed_lines
    )
    return compute_backlog(records, tables.readings)
