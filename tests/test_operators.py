"""Test shared operators against brute force, using tiny blocks to exercise cross-block state."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, groupby
from math import ceil, dist

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomtide.operators import joins, sequences, sliding
from roomtide.operators.components import connected_components
from roomtide.operators.percentiles import exact_percentiles
from roomtide.operators.periods import compute_load_boundaries
from roomtide.operators.smoothing import with_exponential_smoothing
from roomtide.operators.spatial import join_within_radius
from roomtide.session import settings
from roomtide.sources.scratch import materialize
from tests.support.tables import collect_rows


@pytest.fixture(autouse=True)
def many_small_pieces(spark, monkeypatch):
    monkeypatch.setattr(sequences, "BLOCK_BITS", 3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples and space-separated column names."""

    def create_df(rows, column_names):
        return spark.createDataFrame(
            pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
        )

    return create_df


def skewed_series(count: int = 600) -> list[tuple]:
    """Generate (key, position, value) rows skewed to one key, with many null or repeated values."""
    rng = random.Random(1)
    values = [None] * 6 + [1] * 10 + [2, 3]
    return [
        (rng.choice("aaaabcd"), position, rng.choice(values))
        for position in range(count)
    ]


def test_preceding_aggregates_include_all_earlier_rows(table):
    rows = skewed_series()
    aggregated_df = sequences.with_preceding_aggregates(
        sequences.sequence_by_keys(table(rows, "key place value"), ["key"], ["place"]),
        ["key"],
        latest=sequences.latest("value"),
        greatest=sequences.greatest("value"),
        total=sequences.total("value"),
    )
    expected, values_by_key = [], defaultdict(list)
    for key, position, value in rows:
        preceding = values_by_key[key]
        expected.append(
            (
                position,
                [None, *preceding][-1],
                max(preceding, default=None),
                sum(preceding),
            )
        )
        preceding += [] if value is None else [value]
    assert (
        collect_rows(aggregated_df, "place", "latest", "greatest", "total") == expected
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_are_consecutive(table, keys):
    rows = skewed_series()
    numbered_df = sequences.with_row_number(
        table(rows, "key place value"), keys, ["place"], "n"
    )
    expected = [
        (
            position,
            sum(not keys or other_key == key for other_key, _, _ in rows[:position]),
        )
        for key, position, _ in rows
    ]
    assert collect_rows(numbered_df, "place", "n") == expected


@pytest.mark.parametrize("min_length", [1, 4, 20])
def test_runs_are_merged_across_blocks(table, min_length):
    rows = [(key, position, value or 1) for key, position, value in skewed_series()]
    sequenced_df = sequences.sequence_by_keys(
        table(rows, "key place value"), ["key"], ["place"]
    )
    runs_df = sequences.find_runs(sequenced_df, ["key"], "value", ["place"], min_length)
    all_runs = [
        list(run) for _, run in groupby(sorted(rows), lambda row: (row[0], row[2]))
    ]
    expected = [
        (run[0][1], run[-1][1], len(run)) for run in all_runs if len(run) >= min_length
    ]
    assert expected
    assert collect_rows(runs_df, "first_place", "last_place", "run_length") == sorted(
        expected
    )


def test_salted_sort_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        (F.col("id") % 1).alias("line")
    )
    partition_ids_df = sequences.sort_with_salt(duplicates_df, ["line"]).select(
        F.spark_partition_id().alias("task")
    )
    assert max(Counter(collect_rows(partition_ids_df)).values()) <= 2000


def test_exponential_smoothing_matches_sequential_recurrence(table):
    rng = random.Random(2)
    series = {
        "long": [rng.gauss(20, 5) for _ in range(12_000)],
        "short": [7.0, 9.0],
        "one": [3.0],
    }
    series["long"][3440] = 1e290
    rows = [
        (key, position, value)
        for key in series
        for position, value in enumerate(series[key])
    ]
    smoothed_df = with_exponential_smoothing(
        table(rows, "key place value"), ["key"], ["place"], "value", 0.125
    )
    actual = collect_rows(
        smoothed_df, "key", "place", "level_before", "level_after", "is_last"
    )

    for key, values in series.items():
        expected = list(
            accumulate(values, lambda level, value: 0.875 * level + 0.125 * value)
        )
        _, _, levels_before, levels_after, is_last = zip(
            *(row for row in actual if row[0] == key)
        )
        assert levels_after == pytest.approx(expected, rel=1e-11)
        assert levels_before[0] is None
        assert levels_before[1:] == pytest.approx(expected[:-1], rel=1e-11)
        assert is_last == (False,) * (len(values) - 1) + (True,)


def test_exact_percentiles_use_nearest_rank(table):
    rng = random.Random(3)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
        "narrow": [19 + rng.random() * 1e-9 for _ in range(333)],
        "tied": [rng.choice([-0.0, 0.0, 1.0]) for _ in range(200)],
        "one": [4.5],
    }
    df = table([(key, value) for key in groups for value in groups[key]], "key value")
    expected = [
        (
            key,
            len(values),
            *(sorted(values)[ceil(p * len(values) / 100) - 1] for p in (1, 50, 100)),
        )
        for key, values in sorted(groups.items())
    ]
    percentiles_df = exact_percentiles(
        df, ["key"], "value", {"low": 1, "mid": 50, "top": 100}
    )
    assert collect_rows(percentiles_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_uses_salting_above_broadcast_limit(
    table, monkeypatch, how, capsys
):
    facts_df = materialize(table(skewed_series(), "key place value"))
    lookup_df = materialize(
        table([("a", "x"), ("a", "y"), ("b", "z"), ("e", "w")], "key name")
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], how)
    joined_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert collect_rows(joined_df) == collect_rows(facts_df.join(lookup_df, "key", how))


def test_join_within_radius_returns_each_pair_once(table):
    rng = random.Random(4)
    points = [
        (n, n % 2, rng.randint(-30, 30) * 1.0, rng.randint(-15, 15) * 2.0)
        for n in range(300)
    ]
    points += [(300, 0, 1e300, 0.0), (301, 0, 1e300, 6.0), (302, 0, 2e300, 0.0)]
    invalid_points = [
        (303, 0, None, 0.0),
        (304, 0, float("nan"), 0.0),
        (305, 0, 0.0, float("inf")),
    ]
    points_df = table(points + invalid_points, "id space_id x y")
    pairs_df = (
        join_within_radius(points_df, points_df, 10.0)
        .selectExpr("a.id AS a", "b.id AS b")
        .filter("a < b")
    )
    assert collect_rows(pairs_df) == [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1] and dist(a[2:], b[2:]) <= 10
    ]


def test_connected_components_resolve_long_chains_across_partitions(table):
    nodes = random.Random(5).sample(range(-1000, 1000), 700)
    chains = [nodes[:600], nodes[600:698], nodes[698:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    expected = sorted((node, min(chain)) for chain in chains for node in chain)
    assert collect_rows(connected_components(table(edges, "a b"))) == expected


def test_load_boundaries_cover_all_rows_and_keep_equal_timestamps_together(spark):
    arrivals_df = spark.range(900).select(
        F.timestamp_millis(F.col("id") * 500 + 1).alias("at")
    )
    first_end, second_end, last_end = (
        end / 1e6 for end in compute_load_boundaries(arrivals_df, "at", 3)
    )
    assert (first_end, second_end) == pytest.approx((150, 300), abs=15)
    assert last_end >= 449.501
    assert (
        len(
            compute_load_boundaries(
                arrivals_df.withColumn("at", F.timestamp_seconds(F.lit(5))), "at", 3
            )
        )
        == 1
    )
    assert compute_load_boundaries(arrivals_df.limit(0), "at", 3) == []


class TestSlidingWindows:
    WINDOW = sliding.SlidingWindow(timedelta(seconds=50), timedelta(seconds=10))

    @pytest.fixture
    def entries(self):
        rng = random.Random(6)
        slides = rng.sample(range(-20, 40), 30)
        return [
            (slide, float(value), rng.choice([1, 1, 2, 15]))
            for slide in slides
            for value in rng.sample(range(6), rng.randint(1, 4))
        ]

    @pytest.fixture
    def entry_table(self, table, entries):
        df = table(entries, "slide measurement n")
        return df.withColumn("last_ts", self.WINDOW.start_of("slide"))

    def windows(self, entries, slides):
        for slide in sorted(slides):
            window_entries = [
                entry for entry in entries if slide - 5 < entry[0] <= slide
            ]
            counts = sum(
                (Counter({value: n}) for _, value, n in window_entries), Counter()
            )
            yield slide, window_entries, counts

    def test_window_totals(self, entries, entry_table):
        totals_df = sliding.window_totals(entry_table, self.WINDOW)
        assert collect_rows(
            totals_df, "slide", "total_count", "distinct_values", "entry_count"
        ) == [
            (slide, counts.total(), len(counts), len(window_entries))
            for slide, window_entries, counts in self.windows(
                entries, {entry[0] for entry in entries}
            )
        ]

    def test_frequent_values_include_windows_without_new_entries(
        self, entries, entry_table
    ):
        frequent_df = sliding.frequent_values(
            entry_table, self.WINDOW, 2, quiet_windows=True
        )
        intervals = collect_rows(frequent_df, "slide", "until", "measurement", "n")
        actual = [
            (slide, value, n)
            for start, end, value, n in intervals
            for slide in range(start, end)
        ]
        assert sorted(actual) == sorted(
            (slide, value, n)
            for slide, _, counts in self.windows(entries, range(-30, 50))
            for value, n in counts.items()
            if n * len(counts) > 2 * counts.total()
        )

    def test_frequent_entries(self, entries, entry_table):
        frequent_df = sliding.frequent_entries(entry_table, self.WINDOW, 2)
        assert collect_rows(
            frequent_df, "slide", "entry_slide", "measurement", "n"
        ) == sorted(
            (slide, *entry)
            for slide, window_entries, counts in self.windows(
                entries, {entry[0] for entry in entries}
            )
            for entry in window_entries
            if entry[2] * len(window_entries) > 2 * counts.total()
        )

    def test_count_equal_to_threshold_is_not_frequent(self, table):
        df = table([(0, 20.0, 4), (0, 21.0, 1), (0, 22.0, 1)], "slide measurement n")
        entries_df = df.withColumn("last_ts", self.WINDOW.start_of("slide"))
        assert sliding.frequent_values(entries_df, self.WINDOW, 2).isEmpty()

    def test_window_duration_must_be_multiple_of_slide(self):
        with pytest.raises(ValueError, match="whole number of slides"):
            sliding.SlidingWindow(timedelta(seconds=45), timedelta(seconds=30))
