"""Detect unusually frequent values (heavy hitters) in a sliding window.

Readings are pre-aggregated into *entries*: one count per rounded value and slide. The number of
entries depends on the time span and value cardinality, not on the number of readings.

To avoid replicating each entry into all 120 windows of its hour, time is split into blocks of one
window length. Each entry becomes three count deltas, and running sums within a block give the
counts for every window. This takes a single shuffle. Windows are identified by their last slide.

An entry with a null ``last_ts`` has already been processed: it counts towards windows but does not
trigger one. Streaming jobs use this for entries retained from earlier micro-batches.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.domain import BATCH_INTERVAL
from roomtide.functions import ColumnOrName, as_column
from roomtide.functions.clock import HOUR, time_bucket, time_bucket_start
from roomtide.functions.numbers import floor_div, round_tenth

# A value is frequent if its count exceeds the window's mean count by this factor. The dashboard
# uses a stricter threshold, while the snapshot history retains more values for analysts.
DASHBOARD_FACTOR = 5
HISTORY_FACTOR = 2


@dataclass(frozen=True)
class SlidingWindow:
    """A clock-aligned window of duration ``length`` that advances every ``slide``."""

    length: timedelta = HOUR
    slide: timedelta = BATCH_INTERVAL

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "a window's length must be a positive whole number of slides"
            )

    @classmethod
    def parse(cls, text: str) -> "SlidingWindow":
        """Parse a window from its length and slide in seconds, such as ``3600/30``."""
        length, slide = (timedelta(seconds=int(part)) for part in text.split("/"))
        return cls(length, slide)

    def __str__(self) -> str:
        return f"{self.length.total_seconds():g}/{self.slide.total_seconds():g}"

    @property
    def span(self) -> int:
        """The number of slides in a window."""
        return self.length // self.slide

    def start_of(self, slide: ColumnOrName) -> Column:
        return time_bucket_start(slide, self.slide)

    def end_of(self, slide: ColumnOrName) -> Column:
        return time_bucket_start(as_column(slide) + 1, self.slide)


SLIDING_HOUR = SlidingWindow()


def rounded_value() -> Column:
    """Return the measurement rounded to one decimal place, used as the grouping key."""
    return round_tenth("measurement").alias("measurement")


def entry_aggregates() -> list[Column]:
    """Return the aggregates for an entry: reading count ``n`` and latest timestamp ``last_ts``."""
    return [F.count("*").alias("n"), F.max("ts").alias("last_ts")]


def count_entries(
    readings: DataFrame, time_col: str, window: SlidingWindow
) -> DataFrame:
    """Aggregate readings into entries, assigning them to slides by ``time_col``."""
    slide = time_bucket(time_col, window.slide).alias("slide")
    return readings.groupBy(slide, rounded_value()).agg(*entry_aggregates())


def _block_end(window: SlidingWindow) -> Column:
    return (F.col("block") + 1) * window.span


def _value_counts(entries: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return each value's deltas and running count ``n``, valid from ``slide`` to ``next_change``."""

    def make_delta(slide: Column, sign: int) -> Column:
        return F.struct(slide.alias("at"), F.lit(sign).alias("sign"))

    slide = F.col("slide")
    next_block_delta = make_delta((floor_div(slide, window.span) + 1) * window.span, 1)
    entry_deltas = F.array(
        make_delta(slide, 1), next_block_delta, make_delta(slide + window.span, -1)
    )
    deltas = entries.select("*", F.inline(entry_deltas)).select(
        floor_div("at", window.span).alias("block"),
        F.col("at").alias("slide"),
        slide.alias("entry_slide"),
        "measurement",
        F.col("sign").alias("entry_change"),
        (F.col("sign") * F.col("n")).alias("count_change"),
        F.when(F.col("at") == slide, F.col("last_ts")).alias("news_ts"),
    )

    value_window = Window.partitionBy("block", "measurement").orderBy(
        "slide", F.desc("entry_change")
    )
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas.repartition("block").withColumns(
        {
            "n": F.sum("count_change").over(running_window),
            "next_change": F.coalesce(
                F.lead("slide").over(value_window), _block_end(window)
            ),
        }
    )


def _with_totals(entries: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return the deltas with window totals. ``until`` on a slide's last row marks their expiry."""
    is_present = (F.col("n") > 0).cast("int")
    was_present = (F.col("n") > F.col("count_change")).cast("int")
    arrival_count = F.when(
        F.col("news_ts").isNotNull(), F.col("count_change")
    ).otherwise(0)
    running_window = Window.partitionBy("block").orderBy("slide")
    slide_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    return _value_counts(entries, window).withColumns(
        {
            "until": F.coalesce(
                F.lead("slide").over(running_window), _block_end(window)
            ),
            "total_count": F.sum("count_change").over(running_window),
            "distinct_values": F.sum(is_present - was_present).over(running_window),
            "entry_count": F.sum("entry_change").over(running_window),
            "slide_count": F.sum(arrival_count).over(slide_window),
            "last_ts": F.max("news_ts").over(slide_window),
        }
    )


def _is_slide_end() -> Column:
    return F.col("until") > F.col("slide")


def _has_arrivals() -> Column:
    return F.col("last_ts").isNotNull()


def window_totals(entries: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return the totals for each window whose last slide has new entries.

    ``total_count``, ``distinct_values`` and ``entry_count`` cover the whole window, while
    ``slide_count`` and ``last_ts`` cover only its last slide.
    """
    totals = _with_totals(entries, window).filter(_is_slide_end() & _has_arrivals())
    count_cols = ["total_count", "distinct_values", "entry_count", "slide_count"]
    return totals.select("slide", *count_cols, "last_ts")


def is_frequent(
    count: ColumnOrName, cardinality: ColumnOrName, factor: float
) -> Column:
    """Check whether ``count`` exceeds ``factor`` times the mean, ``total_count / cardinality``.

    The comparison avoids division, so with an integer factor a count exactly at the threshold
    never passes.
    """
    return as_column(count) * as_column(cardinality) > F.col("total_count") * factor


def _filter_frequent(
    deltas: DataFrame,
    should_evaluate: Column,
    end_slide: Column,
    cardinality_col: str,
    factor: float,
) -> DataFrame:
    """Keep each count ``n`` for the windows in ``[slide, end_slide)`` where it is frequent.

    A block has at most one window per slide, so its windows fit in an array. Counts below the
    block's minimum threshold are pruned before that array is attached and exploded.
    """
    block_window = Window.partitionBy("block")
    mean_count = F.call_function(
        "div", F.col("total_count"), F.greatest(cardinality_col, F.lit(1))
    )
    totals = F.struct("slide", "until", "total_count", cardinality_col, "last_ts")
    min_threshold = (
        F.min(F.when(should_evaluate, mean_count)).over(block_window) * factor
    )
    interval_cols = [
        "block",
        "measurement",
        "n",
        "entry_slide",
        "first_slide",
        "end_slide",
    ]
    candidate_exprs = {
        "first_slide": F.col("slide"),
        "end_slide": end_slide,
        "totals": F.when(should_evaluate, totals),
        "is_candidate": (end_slide > F.col("slide")) & (F.col("n") > min_threshold),
    }
    return (
        deltas.withColumns(candidate_exprs)
        .filter(F.col("is_candidate") | F.col("totals").isNotNull())
        .select(
            *interval_cols,
            "is_candidate",
            F.collect_list("totals").over(block_window).alias("windows"),
        )
        .filter("is_candidate")
        .select(*interval_cols, F.inline("windows"))
        .filter(F.col("slide").between(F.col("first_slide"), F.col("end_slide") - 1))
        .filter(is_frequent("n", cardinality_col, factor))
        .withColumn("frequency", F.col("n") / F.col("total_count"))
        .drop("first_slide", "end_slide")
    )


def frequent_values(
    entries: DataFrame,
    window: SlidingWindow,
    factor: float,
    quiet_windows: bool = False,
) -> DataFrame:
    """Return the frequent values in each window, with their count ``n`` and the window's totals.

    Only windows whose last slide has new entries are evaluated, unless ``quiet_windows`` is set.
    In that case each row represents all the identical windows in the range ``[slide, until)``.
    """
    deltas = _with_totals(entries, window)
    should_evaluate = (
        _is_slide_end() if quiet_windows else _is_slide_end() & _has_arrivals()
    )
    frequent = _filter_frequent(
        deltas, should_evaluate, F.col("next_change"), "distinct_values", factor
    )
    return frequent.drop("entry_slide")


def frequent_entries(
    entries: DataFrame, window: SlidingWindow, factor: float
) -> DataFrame:
    """Return the individual entries that are frequent relative to all entries in a window.

    This detects bursts: a value appears once for each ``entry_slide`` in which it was frequent.
    """
    deltas = _with_totals(entries, window).withColumn("n", F.col("count_change"))
    expiry_slide = F.col("entry_slide") + window.span
    return _filter_frequent(
        deltas, _is_slide_end() & _has_arrivals(), expiry_slide, "entry_count", factor
    )


def frequency_rank() -> Column:
    """Rank each window's frequent rows by descending count, starting at 1. Ties share a rank."""
    rank_window = Window.partitionBy("block", "slide").orderBy(F.desc("n"))
    return F.rank().over(rank_window).alias("frequency_rank")
