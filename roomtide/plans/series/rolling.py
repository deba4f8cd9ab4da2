"""Rolling statistics over each reading's trailing one-hour window.

A sliding window frame would rescan the whole hour for every reading and put all of a sensor's rows
in one task. Instead, time is bucketed into blocks. A reading's window consists of the head of its
own block, the tail of the block one hour earlier, and any full blocks in the middle. Heads and
tails are running aggregates, and each full block is pre-aggregated to one row.

Readings are shuffled once, by key and time span, and each span also receives the preceding hour as
lookback. Regular spans use one-hour blocks, so there are no middle blocks and no join is needed.

A skewed span, one too large for a single task, is split into short blocks at the cost of several
shuffles. Its readings are pre-aggregated by timestamp, which bounds block size even for hot keys.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from roomtide.functions import ColumnOrName
from roomtide.functions.clock import HOUR, MINUTE, to_micros, shift_time, time_bucket
from roomtide.operators.readings import filter_finite_measurements
from roomtide.operators.summaries import merge_summaries, summarize
from roomtide.session import task_count
from roomtide.sources.tables import Tables

BLOCK_LENGTH = 5 * MINUTE
SPAN_LENGTH = 8 * HOUR

# Sorting this many readings and their shifted copies takes about 200 MB per task.
READINGS_PER_TASK = 500_000

# A span is skewed if it exceeds either this row count or this share of all readings.
SKEW_COUNT_THRESHOLD = 4 * READINGS_PER_TASK
SKEW_SHARE_THRESHOLD = 0.05

type _Aggregates = dict[str, tuple[Callable[[Column], Column], str]]

_MERGE_FUNCTIONS = {
    "reading_count": F.sum,
    "value_sum": F.sum,
    "min_value": F.min,
    "max_value": F.max,
}
_SUMMARY_AGGREGATES = {
    name: (merge_fn, name) for name, merge_fn in _MERGE_FUNCTIONS.items()
}
_READING_AGGREGATES = {
    name: (agg_fn, "measurement")
    for name, agg_fn in (_MERGE_FUNCTIONS | {"reading_count": F.count}).items()
}

# Putting the block hash first lets sorts resolve most comparisons on the first column.
# Including the span avoids a window shuffle when the data is already partitioned by span.
_BLOCK_KEYS = ["block_hash", "sensor_key", "block", "span"]


def _span_hash(time_col: ColumnOrName) -> Column:
    """Hash the sensor key and time span. Only used for partitioning, so collisions are harmless."""
    return F.xxhash64("sensor_key", time_bucket(time_col, SPAN_LENGTH))


def _assign_blocks(df: DataFrame, time_col: str, length: timedelta) -> DataFrame:
    bucketed = df.withColumn("block", time_bucket(time_col, length))
    return bucketed.withColumn("block_hash", F.xxhash64("sensor_key", "block"))


def _aggregate_over_frame(
    frame: WindowSpec, condition: Column, prefix: str, aggregates: _Aggregates
) -> dict[str, Column]:
    return {
        f"{prefix}_{name}": agg_fn(F.when(condition, F.col(column))).over(frame)
        for name, (agg_fn, column) in aggregates.items()
    }


def _add_shifted_copies(df: DataFrame) -> DataFrame:
    """Emit each row twice: with ``seen_at`` equal to ``ts``, and one hour later (``is_echo``)."""
    offset_micros = F.col("is_echo").cast("long") * to_micros(HOUR)
    duplicated = df.withColumn("is_echo", F.explode(F.lit([False, True])))
    return duplicated.withColumn(
        "seen_at", F.timestamp_micros(F.unix_micros("ts") + offset_micros)
    )


def _with_head_and_tail(
    with_copies: DataFrame, length: timedelta, aggregates: _Aggregates
) -> DataFrame:
    """Add each row's head and tail aggregates and drop the shifted copies.

    The head covers the row's own block up to and including ``ts``. The tail covers the part of the
    block one hour earlier that falls after the window start.
    """
    is_shifted_copy = F.col("is_echo")
    block_window = Window.partitionBy(*_BLOCK_KEYS)
    descending_window = block_window.orderBy(F.desc("seen_at"), is_shifted_copy)
    return (
        _assign_blocks(with_copies, "seen_at", length)
        .withColumns(
            _aggregate_over_frame(
                descending_window, is_shifted_copy, "tail", aggregates
            )
        )
        .filter(~is_shifted_copy)
        .withColumns(
            _aggregate_over_frame(
                block_window.orderBy("ts"), F.lit(True), "head", aggregates
            )
        )
    )


def _aggregate_middle_blocks(summaries: DataFrame) -> DataFrame:
    """For each key and ``block``, aggregate the blocks between it and the one an hour earlier."""
    bucketed = _assign_blocks(
        summaries.withColumn("span", _span_hash("ts")), "ts", BLOCK_LENGTH
    )
    sensor_window = Window.partitionBy("sensor_key").orderBy("block")
    middle_frame = sensor_window.rangeBetween(1 - HOUR // BLOCK_LENGTH, -1)
    middle_columns = _aggregate_over_frame(
        middle_frame, F.lit(True), "middle", _SUMMARY_AGGREGATES
    )
    return (
        merge_summaries(bucketed, *_BLOCK_KEYS)
        .withColumns(middle_columns)
        .drop(*_MERGE_FUNCTIONS)
    )


def _merge_partial_aggregates(df: DataFrame, *prefixes: str) -> DataFrame:
    def get_partial_columns(name: str) -> list[str]:
        return [f"{prefix}_{name}" for prefix in prefixes]

    count = sum(map(F.zeroifnull, get_partial_columns("reading_count")))
    return df.select(
        "reading_id",
        "sensor_key",
        "ts",
        count.alias("hour_count"),
        F.least(*get_partial_columns("min_value")).alias("hour_min"),
        F.greatest(*get_partial_columns("max_value")).alias("hour_max"),
        (sum(map(F.zeroifnull, get_partial_columns("value_sum"))) / count).alias(
            "hour_mean"
        ),
    )


def _aggregate_regular_spans(
    readings: DataFrame, skewed_spans: list[int], num_partitions: int
) -> DataFrame:
    """Compute statistics for non-skewed spans. Shifted copies are added only after the shuffle."""
    target_spans = F.array_distinct(
        F.array(_span_hash("ts"), _span_hash(shift_time("ts", HOUR)))
    )
    partitioned = (
        readings.withColumn("span", F.explode(target_spans))
        .filter(~F.col("span").isin(skewed_spans))
        .repartition(num_partitions, "span")
    )
    with_copies = _add_shifted_copies(partitioned).filter(
        _span_hash("seen_at") == F.col("span")
    )
    return _merge_partial_aggregates(
        _with_head_and_tail(with_copies, HOUR, _READING_AGGREGATES), "head", "tail"
    )


def _aggregate_skewed_spans(readings: DataFrame, skewed_spans: list[int]) -> DataFrame:
    """Compute statistics for skewed spans per timestamp, then join them back to the readings."""
    in_skewed_span = _span_hash("ts").isin(skewed_spans)
    with_lookback = readings.filter(
        in_skewed_span | _span_hash(shift_time("ts", HOUR)).isin(skewed_spans)
    )
    summaries = summarize(with_lookback, "ts", "sensor_key")
    with_copies = _add_shifted_copies(summaries).withColumn(
        "span", _span_hash("seen_at")
    )
    head_and_tail = _with_head_and_tail(with_copies, BLOCK_LENGTH, _SUMMARY_AGGREGATES)
    partial_aggregates = head_and_tail.join(
        _aggregate_middle_blocks(summaries), _BLOCK_KEYS
    )
    joined = readings.filter(in_skewed_span).join(
        partial_aggregates, ["ts", "sensor_key"]
    )
    return _merge_partial_aggregates(joined, "head", "middle", "tail")


def _find_skewed_spans(readings: DataFrame, total_count: int) -> list[int]:
    """Return the hashes of spans too large for one task. These are few enough to collect."""
    span_counts = readings.groupBy(_span_hash("ts").alias("span")).count()
    skewed = span_counts.filter(
        F.col("count") > min(SKEW_COUNT_THRESHOLD, SKEW_SHARE_THRESHOLD * total_count)
    )
    return [row.span for row in skewed.collect()]


def with_rolling_hour_statistics(readings: DataFrame) -> DataFrame:
    """Return one row per valid reading, with its sensor key's statistics over the trailing hour."""
    valid_readings = filter_finite_measurements(readings).dropna(
        subset=["sensor_key", "ts"]
    )
    total_count = readings.count()
    skewed_spans = _find_skewed_spans(valid_readings, total_count)
    num_partitions = max(
        task_count(readings.sparkSession), total_count // READINGS_PER_TASK + 1
    )
    regular_stats = _aggregate_regular_spans(
        valid_readings, skewed_spans, num_partitions
    )
    return (
        regular_stats.unionByName(_aggregate_skewed_spans(valid_readings, skewed_spans))
        if skewed_spans
        else regular_stats
    )


def rolling_hour_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's trailing one-hour count, minimum, maximum and mean by sensor key.

    The window is ``(ts - 1 hour, ts]``, so it includes other readings with the same timestamp.
    """
    return with_rolling_hour_statistics(Tables(spark, data_dir).readings)
