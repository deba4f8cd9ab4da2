"""Audits of the raw text files landed by consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.operators.parsing import (
    landed_rejection_reason,
    parse_landed,
    filter_rejected,
)
from roomtide.operators.sequences import (
    greatest,
    sequence_by_keys,
    with_preceding_aggregates,
)
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables, overwrite_table


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return one row per rejected line and parse mode. Each line is parsed once for both modes."""
    reasons_by_mode = F.stack(
        F.lit(2),
        *(F.lit("strict"), landed_rejection_reason(strict=True)),
        *(F.lit("lenient"), landed_rejection_reason(strict=False)),
    )
    validated = parse_landed(lines).select(
        "*", reasons_by_mode.alias("parse_mode", "reason")
    )
    return filter_rejected(validated, "parse_mode", "file_name", "line_no", "line")


def rejected_lines(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return landed lines rejected in strict or lenient mode, with the first rejection reason.

    Overwrites the ``rejected_lines`` table with the result.
    """
    lines = Tables(spark, data_dir).landed_lines
    return overwrite_table(
        find_rejected_lines(lines), output_folder(spark, out_dir), "rejected_lines"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return row counts and the timestamp range for each landed file.

    Rows with the same line number are sorted by timestamp, so they are never counted as out of
    order relative to each other.
    """
    validated = parse_landed(lines).select(
        "file_name",
        "line_no",
        F.when(landed_rejection_reason(strict=False).isNull(), F.col("ts")).alias("ts"),
        landed_rejection_reason(strict=True).isNull().alias("is_strict"),
    )
    with_preceding_max = with_preceding_aggregates(
        sequence_by_keys(validated, ["file_name"], ["line_no", "ts"]),
        ["file_name"],
        line_before=greatest("line_no"),
        newest_before=greatest("ts"),
    )
    return with_preceding_max.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("line_no") == F.col("line_before")).alias("repeat_count"),
        F.count("ts").alias("valid_count"),
        F.count_if("is_strict").alias("strict_count"),
        F.count_if(F.col("ts") < F.col("newest_before")).alias("out_of_order_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landed file for duplicate ingestion, unparsable lines and out-of-order records."""
    return audit_files(Tables(spark, data_dir).landed_lines)
