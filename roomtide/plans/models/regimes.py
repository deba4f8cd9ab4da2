"""Change point detection on each space's temperature history."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.functions.clock import utc_date
from roomtide.functions.numbers import TOLERANCE
from roomtide.operators.groups import apply_to_groups
from roomtide.operators.places import with_space
from roomtide.operators.readings import filter_plausible_temperatures
from roomtide.session import runs_in_tasks
from roomtide.sources.tables import Tables

_SEGMENTS_SCHEMA = (
    "space_id BIGINT, first_date DATE, last_date DATE, day_count INT, mean_level DOUBLE"
)


@runs_in_tasks
def cheapest_segments(values: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Segment a sequence to minimize the sum of squared errors plus a per-segment penalty.

    Uses optimal partitioning (Jackson et al., 2005). Ties are broken by the longest last segment,
    then the longest second-to-last segment, and so on.
    """
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    square_sums = np.concatenate([[0.0], np.cumsum(centred**2)])
    min_costs = np.zeros(len(values) + 1)

    def cost_by_start(end: int) -> np.ndarray:
        lengths = end - np.arange(end)
        errors = (
            square_sums[end]
            - square_sums[:end]
            - (sums[end] - sums[:end]) ** 2 / lengths
        )
        return min_costs[:end] + errors + penalty

    for end in range(1, len(min_costs)):
        min_costs[end] = cost_by_start(end).min()

    segments, end, remaining_tolerance = [], len(values), TOLERANCE
    while end:
        excess_costs = cost_by_start(end) - min_costs[end]
        start = int(np.argmax(excess_costs <= remaining_tolerance))
        segments.append((start, end))
        end, remaining_tolerance = start, remaining_tolerance - excess_costs[start]
    return segments[::-1]


@runs_in_tasks
def _segment_space(days: pd.DataFrame, penalty: float) -> pd.DataFrame:
    days = days.sort_values("reading_date")
    space_id = days["space_id"].iloc[0]
    dates = days["reading_date"].to_list()
    means = days["mean_value"].to_numpy()
    return pd.DataFrame(
        (space_id, dates[start], dates[end - 1], end - start, means[start:end].mean())
        for start, end in cheapest_segments(means, penalty)
    )


def segment_daily_means(
    readings: DataFrame, sensors: DataFrame, penalty: float
) -> DataFrame:
    """Segment each space's daily means. Pre-aggregation limits each group to one row per day."""
    means = (
        with_space(filter_plausible_temperatures(readings), sensors)
        .groupBy("space_id", utc_date("ts").alias("reading_date"))
        .agg(F.avg("measurement").alias("mean_value"))
    )
    return apply_to_groups(
        means,
        ["space_id"],
        lambda days: _segment_space(days, penalty),
        _SEGMENTS_SCHEMA,
    )


def detect_regime_changes(
    spark: SparkSession, data_dir: str, *, penalty: float = 2.0
) -> DataFrame:
    """Split each space's history into constant-mean segments to detect seasonal or heating changes.

    ``penalty`` is the reduction in squared error (degrees squared) required to add a segment.
    """
    tables = Tables(spark, data_dir)
    return segment_daily_means(tables.readings, tables.sensors, penalty)
