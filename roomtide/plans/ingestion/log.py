"""Cleaning the gateway log and sorting it by timestamp."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.functions.labels import first_matching_label
from roomtide.functions.text import parse_time, split_tokens, trim_whitespace
from roomtide.operators.parsing import (
    RECORD_TOKENS,
    filter_accepted,
    with_columns_no_pushdown,
    filter_rejected,
    token_at,
    with_tokens,
)
from roomtide.operators.sequences import sort_with_salt
from roomtide.session import runs_in_tasks
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import Tables, overwrite_table
from roomtide.sources.text_files import write_log

# A file split is the part of a file that is read by a single task.
_FILE_SPLIT_KEYS = ["file", "file_block_start"]


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """Add each line's trimmed ``record``, ``ts``, ``sensor_key`` and any rejection ``reason``.

    Validates only what sorting requires, and rejects empty measurements, which mark failed reads.
    Malformed keys and numbers pass through, because downstream stages apply their own rules.
    """
    tokenized = with_tokens(
        lines.withColumn("record", trim_whitespace("line")), "record"
    )
    reason = first_matching_label(
        token_count=F.col("token_count") != RECORD_TOKENS,
        empty_measurement=token_at(3) == "",
        bad_time=F.col("ts").isNull(),
    )
    parsed = with_columns_no_pushdown(
        tokenized, ts=parse_time(token_at(0), token_at(1))
    )
    return parsed.withColumns({"sensor_key": token_at(2), "reason": reason})


def sort_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the valid lines, trimmed and globally sorted by timestamp."""
    return sort_with_salt(
        filter_accepted(validated).select("ts", F.col("record").alias("line")), ["ts"]
    )


def write_prepared_log(lines: DataFrame, out_dir: str) -> str:
    """Overwrite the ``prepared_log`` text files and the ``log_quarantine`` table in ``out_dir``.

    Returns the path of the text files.
    """
    validated = validate_log_lines(lines)
    overwrite_table(
        filter_rejected(validated, *lines.columns), out_dir, "log_quarantine"
    )
    path = prepared_log_path(out_dir)
    write_log(sort_valid_lines(validated), path)
    return path


def prepared_log_path(out_dir: str) -> str:
    """Return the path of the text files written by ``write_prepared_log``."""
    return f"{out_dir}/prepared_log"


@runs_in_tasks
def _mark_timestamp_starts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add ``began``, the first row id (``place``) with each line's ``ts`` in its sorted split."""
    prev_key, prev_start_id = np.array([-1, 0, 0]), 0
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].cast(pa.int64()) for name in (*_FILE_SPLIT_KEYS, "ts")]
        )
        is_new_key = np.diff(keys, axis=0, prepend=[prev_key]).any(axis=1)
        start_ids = np.maximum.accumulate(
            np.where(is_new_key, batch["place"], prev_start_id)
        )
        prev_key, prev_start_id = keys[-1], start_ids[-1]
        yield batch.append_column("began", pa.array(start_ids))


def _with_timestamp_starts(lines: DataFrame) -> DataFrame:
    return lines.mapInArrow(
        _mark_timestamp_starts, lines.withColumn("began", F.col("place")).schema
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's row-id-to-rank offset and the rank of any timestamp carried into it."""
    split_window = Window.orderBy(*_FILE_SPLIT_KEYS)
    continues_prev_ts = (
        F.lag("last_ts").over(split_window).eqNullSafe(F.col("first_ts"))
    )
    has_new_ts = ~F.col("continues") | (F.col("last_ts") > F.col("first_ts"))
    last_rank = F.when(has_new_ts, F.col("last_began") + F.col("offset"))
    prev_rank = F.max(last_rank).over(
        split_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lines.groupBy(*_FILE_SPLIT_KEYS)
        .agg(
            F.count("*").alias("size"),
            F.max("place").alias("last_place"),
            F.max_by("place", F.struct("ts", -F.col("place"))).alias("last_began"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("offset", F.sum("size").over(split_window) - F.col("last_place"))
        .withColumn("continues", continues_prev_ts)
        .select(
            *_FILE_SPLIT_KEYS,
            "offset",
            "continues",
            "first_ts",
            prev_rank.alias("rank_before"),
        )
    )


def read_ranked_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared log with ``ts`` and ``time_rank``: 1 plus the number of earlier lines.

    The files are already sorted, so ranks are derived from row positions without shuffling the
    lines. Only one row per file split is broadcast.
    """
    timestamp_tokens = split_tokens(F.substring_index("value", " ", 2))
    lines = spark.read.text(path).select(
        F.split_part("_metadata.file_name", F.lit("-"), F.lit(2))
        .cast("long")
        .alias("file"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        parse_time(timestamp_tokens[0], timestamp_tokens[1]).alias("ts"),
        F.col("value").alias("line"),
    )
    continues_prev_ts = F.col("continues") & (F.col("ts") == F.col("first_ts"))
    rank = F.when(continues_prev_ts, F.col("rank_before")).otherwise(
        F.col("began") + F.col("offset")
    )
    lines_with_offsets = _with_timestamp_starts(lines).join(
        F.broadcast(_compute_split_offsets(lines)), _FILE_SPLIT_KEYS
    )
    return lines_with_offsets.select(rank.alias("time_rank"), "ts", "line")


def prepare_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Remove invalid records from the raw log and write it as text files sorted by timestamp.

    Returns the lines as read back from those files, each with its ``ts`` and ``time_rank``.
    """
    path = write_prepared_log(
        Tables(spark, data_dir).raw_log, output_folder(spark, out_dir)
    )
    return read_ranked_log(spark, path)
