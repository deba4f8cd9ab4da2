"""Exponential smoothing of series of any length, without row-by-row iteration."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.numbers import floor_div
from roomtide.operators.sequences import with_row_number

# Lower bound on the cumulative decay within a chunk, which sets the chunk size. It does not
# underflow a double, yet after two chunks even the largest value's contribution is negligible.
_MIN_DECAY = 1e-200


def with_exponential_smoothing(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    weight: float,
) -> DataFrame:
    """Add the smoothed ``level_before`` and ``level_after``, and an ``is_last`` flag, to each row.

    The first value of a series initializes the level and has a null ``level_before``. Later values
    update it with smoothing factor ``weight``. The recurrence expands to an exponentially weighted
    sum, computed as a running sum within each chunk plus the carryover from the previous two.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the smoothing weight must lie between 0 and 1, got {weight}")
    decay = 1 - weight
    chunk_size = math.floor(math.log(_MIN_DECAY, decay))
    position = F.col("_position")
    offset = position % chunk_size
    contribution = F.when(position == 0, F.col(value_col)).otherwise(
        F.col(value_col) * weight
    )
    chunked = with_row_number(df, keys, order, "_position").withColumns(
        {
            "_chunk": floor_div(position, chunk_size),
            "_at_chunk_end": contribution * F.pow(decay, chunk_size - 1 - offset),
        }
    )

    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carryover = [F.lag("_total", lag, 0.0).over(by_chunk) for lag in (1, 2)]
    initial_levels = (
        chunked.groupBy(*keys, "_chunk")
        .agg(F.sum("_at_chunk_end").alias("_total"), F.max(position).alias("_last"))
        .withColumn("_opening", carryover[0] + carryover[1] * decay**chunk_size)
        .withColumn("_last", F.max("_last").over(Window.partitionBy(*keys)))
    )

    within_chunk = Window.partitionBy(*keys, "_chunk").orderBy(position)
    running_sum = F.sum("_at_chunk_end").over(
        within_chunk.rowsBetween(Window.unboundedPreceding, -1)
    )
    level = F.col("_opening") * F.pow(decay, offset) + F.col("_so_far") / F.pow(
        decay, chunk_size - offset
    )
    return (
        chunked.withColumn("_so_far", F.zeroifnull(running_sum))
        .join(initial_levels, [*keys, "_chunk"])
        .select(
            *df.columns,
            F.when(position > 0, level).alias("level_before"),
            (level * decay + contribution).alias("level_after"),
            (position == F.col("_last")).alias("is_last"),
        )
    )
