"""Ordered operations on series of any length: row numbers, running aggregates and run detection.

A window partitioned by sensor would send a hot sensor's entire history to one task. Instead, rows
are range-partitioned, sorted and split into blocks of bounded size. Window functions run within a
block, and state from preceding blocks is carried forward through one summary row per block.

To compute running aggregates or find runs, call ``sequence_by_keys`` first and pass its result or
any subset of it. When ordering by time alone, ``sequence_by_time`` uses fixed time intervals as
blocks and avoids the sort. Series keys must not be null. Without keys, all rows form one series.
Spark then warns about an unpartitioned window, but that window contains only the summary rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions import ColumnOrName, as_column
from roomtide.functions.numbers import clamp
from roomtide.sources.scratch import materialize

# A block holds at most 2 ** BLOCK_BITS rows.
BLOCK_BITS = 18

# A time-based block spans 2 ** TIME_BLOCK_BITS microseconds.
TIME_BLOCK_BITS = 32

SEQUENCE = "_sequence"
_BLOCK = "_block"


def sort_with_salt(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally, breaking ties by input partition ID to spread duplicate keys across tasks."""
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(*order, "_origin").drop("_origin")


def _with_sequence_id(sorted_df: DataFrame) -> DataFrame:
    """Add a sequence ID that increases in sort order and is consecutive within a block.

    The result is materialized because range boundaries are sampled, so recomputing it would
    produce different IDs.
    """
    return materialize(sorted_df.withColumn(SEQUENCE, F.monotonically_increasing_id()))


def sequence_by_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign sequence IDs in ascending ``order`` within each series.

    Spark sorts fastest when the first column decides most comparisons, so time series get a sort
    prefix with a hash of the keys in the high bits and the epoch second in the low bits.
    """
    if not keys or dict(df.dtypes)[order[0]] != "timestamp":
        return _with_sequence_id(sort_with_salt(df, [*keys, *order]))
    epoch_seconds = clamp(F.unix_seconds(order[0]), 0, 2**32 - 1)
    prefixed = df.withColumn(
        "_lead", F.shiftleft(F.hash(*keys).cast("long"), 32) + epoch_seconds
    )
    return _with_sequence_id(
        sort_with_salt(prefixed, ["_lead", *keys, *order]).drop("_lead")
    )


def sequence_by_time(df: DataFrame, goes_last: Column | None = None) -> DataFrame:
    """Assign sequence IDs by ``ts``, in blocks of a little over an hour.

    For equal timestamps, rows matching ``goes_last`` sort last. Other ties have no defined order.
    """
    sequence_id = 2 * F.unix_micros("ts") + (
        0 if goes_last is None else goes_last.cast("int")
    )
    return df.withColumns(
        {SEQUENCE: sequence_id, _BLOCK: F.shiftright(sequence_id, TIME_BLOCK_BITS + 1)}
    )


def _with_block_id(sequenced: DataFrame) -> DataFrame:
    if _BLOCK in sequenced.columns:
        return sequenced
    return sequenced.withColumn(_BLOCK, F.shiftright(SEQUENCE, BLOCK_BITS))


def _preceding_rows_window(partition_cols: Sequence[str], order: str) -> Window:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each series, sorted by ``order``."""
    blocks = _with_block_id(_with_sequence_id(sort_with_salt(df, [*keys, *order])))
    block_sizes = blocks.groupBy(*keys, _BLOCK).agg(
        F.count("*").alias("_size"), F.min(SEQUENCE).alias("_first")
    )
    preceding_count = F.coalesce(
        F.sum("_size").over(_preceding_rows_window(keys, _BLOCK)), F.lit(0)
    )
    offsets = block_sizes.select(
        *keys, _BLOCK, (preceding_count - F.col("_first")).alias("_offset")
    )
    return (
        blocks.join(offsets, [*keys, _BLOCK])
        .withColumn(output_col, F.col(SEQUENCE) + F.col("_offset"))
        .drop(SEQUENCE, _BLOCK, "_offset")
    )


@dataclass(frozen=True)
class Fold:
    """An aggregate that can be computed by merging partial results. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def latest(value: ColumnOrName) -> Fold:
    """Build an aggregate that returns the last non-null value."""
    return Fold(
        as_column(value),
        aggregate=lambda values, order: F.max_by(
            values, F.when(values.isNotNull(), order)
        ),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )


def greatest(value: ColumnOrName) -> Fold:
    """Build an aggregate that returns the maximum value."""
    return Fold(
        as_column(value), aggregate=lambda values, _: F.max(values), combine=F.greatest
    )


def total(value: ColumnOrName) -> Fold:
    """Build an aggregate that returns the sum of the values, or 0 if there are none."""
    return Fold(
        as_column(value),
        aggregate=lambda values, _: F.sum(values),
        combine=lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


def with_preceding_aggregates(
    sequenced: DataFrame, keys: Sequence[str], **folds: Fold
) -> DataFrame:
    """Add the named aggregates, computed over all preceding rows in each row's series."""
    blocks = _with_block_id(sequenced)
    block_keys = [*keys, _BLOCK]
    preceding_blocks = _preceding_rows_window(keys, _BLOCK)
    preceding_rows = _preceding_rows_window(block_keys, SEQUENCE)

    block_aggs, carry_exprs, result_exprs = [], {}, {}
    for name, fold in folds.items():
        carry_col = f"_carried_{name}"
        block_agg = fold.aggregate(fold.value, F.col(SEQUENCE))
        block_aggs.append(block_agg.alias(carry_col))
        carry_exprs[carry_col] = fold.aggregate(F.col(carry_col), F.col(_BLOCK)).over(
            preceding_blocks
        )
        result_exprs[name] = fold.combine(F.col(carry_col), F.col(name))

    carry_df = blocks.groupBy(*block_keys).agg(*block_aggs).withColumns(carry_exprs)
    local_aggs = {
        name: fold.aggregate(fold.value, F.col(SEQUENCE)).over(preceding_rows)
        for name, fold in folds.items()
    }
    joined = blocks.withColumns(local_aggs).join(carry_df, block_keys)
    return joined.withColumns(result_exprs).drop(_BLOCK, *carry_exprs)


def with_following_aggregates(
    sequenced: DataFrame, keys: Sequence[str], **folds: Fold
) -> DataFrame:
    """Apply ``with_preceding_aggregates`` in reverse order, so ``latest`` gives the next value."""
    reversed_order = {name: -F.col(name) for name in (SEQUENCE, _BLOCK)}
    return with_preceding_aggregates(
        _with_block_id(sequenced).withColumns(reversed_order), keys, **folds
    )


def _find_block_runs(
    sequenced: DataFrame,
    keys: Sequence[str],
    value_col: str,
    boundary_cols: Sequence[str],
) -> DataFrame:
    """Return the last row of each run within a block, with the run's length and first values."""
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(SEQUENCE)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def get_run_start_value(column: str) -> Column:
        is_run_start = ~F.col("_before").eqNullSafe(F.col(value_col))
        return F.last(F.when(is_run_start, F.col(column)), ignorenulls=True).over(
            running_window
        )

    window_exprs = {
        "_place": F.row_number().over(block_window),
        "_before": F.lag(value_col).over(block_window),
        "_after": F.lead(value_col).over(block_window),
    }
    run_exprs = {f"first_{name}": get_run_start_value(name) for name in boundary_cols}
    run_exprs["run_length"] = F.col("_place") - get_run_start_value("_place") + 1
    return (
        _with_block_id(sequenced)
        .withColumns(window_exprs)
        .withColumns(run_exprs)
        .filter(~F.col("_after").eqNullSafe(F.col(value_col)))
        .withColumn(
            "_at_edge",
            F.col("_after").isNull() | (F.col("run_length") == F.col("_place")),
        )
    )


def find_runs(
    sequenced: DataFrame,
    keys: Sequence[str],
    value_col: str,
    boundary_cols: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` consecutive equal values.

    The output has the keys, the value, ``run_length``, and ``first_<c>`` and ``last_<c>`` for each
    of ``boundary_cols``. Values must not be null. Runs are detected within blocks. Only a block's
    first and last runs can cross its boundaries, so only those are merged across the series.
    """
    block_runs = (
        _find_block_runs(sequenced, keys, value_col, boundary_cols)
        .filter(F.col("_at_edge") | (F.col("run_length") >= min_length))
        .withColumn("_alone", F.when(~F.col("_at_edge"), F.col(SEQUENCE)))
    )
    series_window = Window.partitionBy(*keys, "_alone").orderBy(SEQUENCE)
    is_same_value = F.lag(value_col).over(series_window).eqNullSafe(F.col(value_col))
    is_continuation = is_same_value & (
        F.lag(_BLOCK).over(series_window) != F.col(_BLOCK)
    )
    return (
        block_runs.withColumn(
            "_start", F.when(is_continuation, None).otherwise(F.col(SEQUENCE))
        )
        .withColumn("_run", F.max("_start").over(series_window))
        .groupBy(*keys, "_alone", "_run", value_col)
        .agg(
            F.sum("run_length").alias("run_length"),
            *(
                F.min_by(f"first_{name}", SEQUENCE).alias(f"first_{name}")
                for name in boundary_cols
            ),
            *(F.max_by(name, SEQUENCE).alias(f"last_{name}") for name in boundary_cols),
        )
        .filter(F.col("run_length") >= min_length)
        .drop("_alone", "_run")
    )
