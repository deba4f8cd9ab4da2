"""Backfill stored readings from an archived gateway log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.domain import SENSOR_TYPES
from roomtide.functions.clock import year_month, utc_date
from roomtide.functions.keys import parse_sensor_type
from roomtide.functions.labels import first_matching_label
from roomtide.functions.numbers import finite_or_null
from roomtide.functions.text import trim_whitespace
from roomtide.operators.joins import union_all
from roomtide.operators.parsing import (
    RECORD_TOKENS,
    filter_accepted,
    parse_records,
    record_error_conditions,
    filter_rejected,
)
from roomtide.sources.scratch import materialize, output_folder
from roomtide.sources.tables import Tables, conform_to_schema, overwrite_table
from roomtide.sources.versioned import VersionedTable

MERGED_READINGS_SCHEMA = (
    "reading_id BIGINT, sensor_type INT, ts TIMESTAMP, sensor_key STRING, "
    "measurement DOUBLE, voltage DOUBLE, outcome STRING"
)

_MERGE_KEYS = ["ts", "sensor_key"]


def sync_merge_target(readings: DataFrame, path: str) -> VersionedTable:
    """Add any missing readings to the merge target table and return it.

    A late-arriving reading replaces the matching record previously backfilled from a log.
    """
    month = year_month(utc_date("ts"))
    table = VersionedTable(readings.sparkSession, path, MERGED_READINGS_SCHEMA, month)
    cleaned_values = {name: finite_or_null(name) for name in ("measurement", "voltage")}
    source = conform_to_schema(
        readings.withColumns({**cleaned_values, "outcome": F.lit("kept")}),
        MERGED_READINGS_SCHEMA,
    )
    if not table.version:
        table.replace(source)
    elif not (
        new_readings := materialize(
            source.join(table.read(), "reading_id", "left_anti")
        )
    ).isEmpty():
        table.merge(new_readings, _upsert_new_readings)
    return table


def _upsert_new_readings(stored: DataFrame, new: DataFrame) -> DataFrame:
    is_from_log = F.col("outcome") == "inserted"
    unmatched_log_records = stored.filter(is_from_log).join(
        new, _MERGE_KEYS, "left_anti"
    )
    return union_all(stored.filter(~is_from_log), unmatched_log_records, new)


def validate_log_records(log: DataFrame) -> DataFrame:
    """Parse log lines and add a rejection ``reason`` for incomplete or invalid records."""
    reason = first_matching_label(
        token_count=F.col("token_count") != RECORD_TOKENS,
        **record_error_conditions(),
        malformed_key=F.col("sensor_type").isNull(),
        unknown_type=~F.col("sensor_type").isin(*SENSOR_TYPES),
    )
    parsed = parse_records(log, trim_whitespace("line")).withColumn(
        "sensor_type", parse_sensor_type("sensor_key")
    )
    return parsed.withColumn("reason", reason)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.groupBy(*_MERGE_KEYS, "sensor_type").agg(
        F.max_by("measurement", "line_no").alias("measurement"),
        F.max_by("voltage", "line_no").alias("voltage"),
    )


def _find_changes(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return records that are not stored yet or whose stored reading has a null measurement.

    If the log is small enough to broadcast, Spark applies the semi join before any shuffle.
    """
    matched_keys = (
        stored.groupBy(*_MERGE_KEYS)
        .agg(F.max(F.col("measurement").isNull()).alias("has_gap"))
        .join(records, _MERGE_KEYS, "left_semi")
    )
    outcome = first_matching_label(
        inserted=F.col("has_gap").isNull(), repaired=F.col("has_gap")
    )
    return (
        records.join(matched_keys, _MERGE_KEYS, "left")
        .withColumn("outcome", outcome)
        .filter(F.col("outcome").isNotNull())
        .drop("has_gap")
    )


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    repaired_columns = ["measurement", "voltage", "outcome"]
    repairs = changes.filter(F.col("outcome") == "repaired").select(
        *_MERGE_KEYS, F.struct(*repaired_columns).alias("repair")
    )
    is_missing_measurement = F.col("measurement").isNull()
    repaired = (
        stored.filter(is_missing_measurement)
        .join(repairs, _MERGE_KEYS, "left")
        .withColumns(
            {name: F.coalesce(f"repair.{name}", name) for name in repaired_columns}
        )
        .drop("repair")
    )
    inserted = changes.filter(F.col("outcome") == "inserted")
    return union_all(stored.filter(~is_missing_measurement), repaired, inserted)


def merge_records(table: VersionedTable, records: DataFrame) -> None:
    """Insert missing records and repair readings with a null measurement in a single commit.

    Only monthly partitions covered by the log are read, and only those that change are rewritten.
    """
    records = materialize(_deduplicate_records(records))
    changes = materialize(
        _find_changes(records, table.read(table.partitions_of(records)))
    )
    if changed_partitions := table.partitions_of(changes):
        table.commit(
            _apply_changes(table.read(changed_partitions), changes),
            replacing=changed_partitions,
        )


def backfill_log_merge(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge an archived raw log into a copy of the readings without overwriting valid measurements.

    Log records are deduplicated by key and timestamp, keeping the last line. ``outcome`` indicates
    whether a row was kept, repaired or inserted. Invalid lines go to the ``log_quarantine`` table.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    validated = validate_log_records(tables.raw_log)
    overwrite_table(
        filter_rejected(validated, "line_no", "line"), out_dir, "log_quarantine"
    )
    table = sync_merge_target(tables.readings, f"{out_dir}/merged_readings")
    merge_records(table, filter_accepted(validated))
    return table.read()
