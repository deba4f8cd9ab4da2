"""Tests that sketches and samples match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from roomtide.plans.estimates import sampling
from roomtide.plans.estimates.sampling import sample_readings_by_space
from roomtide.plans.estimates.sketches import (
    approx_frequent_measurements,
    approx_period_percentiles,
    approx_reporting_sensors,
)
from roomtide.session import settings
from tests.support.awkward import make_edge_case_tables
from tests.support.comparing import select
from tests.support.tables import at, reading, collect_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create a dataset with far more sensors and distinct values than a sketch can hold exactly."""

    def make_value(n: int) -> float:
        conditions = {
            5.0: n % 50 == 0,
            6.0: n % 101 == 1,
            -0.0: n % 50 == 7,
            0.0: n % 50 == 8,
        }
        return next(
            (value for value, matches in conditions.items() if matches), n * 0.37 % 1000
        )

    readings = [
        reading(f"{n % 45_000}-0", make_value(n), at(days=n // 20_000 * 4))
        for n in range(60_000)
    ]
    sensors = [(sensor_id, 1, 0.0, 0.0) for sensor_id in range(45_000)]
    spaces = make_edge_case_tables()["spaces"]
    input_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(input_dir, readings=readings, sensors=sensors, spaces=spaces)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    exact = select(
        tables,
        """SELECT municipality, sensor_type, period_days, list(measurement ORDER BY measurement)
        FROM usable JOIN sensors USING (sensor_id) JOIN spaces USING (space_id),
            newest_reading, report_periods
        WHERE ts > now - to_days(period_days) GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_rows(approx_period_percentiles(spark, tables))
    assert [row[:4] for row in actual] == [
        (*group, len(values)) for *group, values in exact
    ]
    for (*_, n, p05, p50, p95), (*_, values) in zip(actual, exact):
        assert values[0] <= p05 <= p50 <= p95 <= values[-1]
        for quantile, estimate in [(0.05, p05), (0.5, p50), (0.95, p95)]:
            assert bisect_left(values, estimate) <= (quantile + 0.01) * n + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * n - 1


def test_distinct_sensor_counts_are_within_five_percent(spark, tables, out_dir):
    exact = select(
        tables,
        """SELECT sensor_type, ts::DATE, count(*), list(DISTINCT sensor_id) FROM keyed
        WHERE sensor_type BETWEEN 0 AND 3 AND sensor_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_rows(approx_reporting_sensors(spark, tables, out_dir=out_dir))
    assert [row[:3] for row in actual] == [day[:3] for day in exact]
    for sensor_type, date, _, *estimates in actual:
        for window_days, estimate in zip([1, 7, 30], estimates):
            ids_in_window = [
                ids
                for row_type, day, _, ids in exact
                if row_type == sensor_type and 0 <= (date - day).days < window_days
            ]
            assert estimate == pytest.approx(
                len(set().union(*ids_in_window)), rel=0.05, abs=2
            )

    sketches = collect_rows(
        spark.read.parquet(f"{out_dir}/daily_sensor_sketches.parquet"), "sketch"
    )
    assert len(sketches) == len(exact)
    assert max(len(sketch) for (sketch,) in sketches) < 17_000


def test_frequent_measurements_include_two_percent_and_exclude_below_one_percent(
    spark, tables
):
    exact = select(
        tables,
        """SELECT sensor_type, ts::DATE, count(*), list(measurement) FROM keyed
        WHERE sensor_type BETWEEN 0 AND 3 AND is_measured GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_rows(approx_frequent_measurements(spark, tables))
    assert [row[:3] for row in actual] == [day[:3] for day in exact]
    for (*_, total, frequent_values, estimates), (*_, values) in zip(actual, exact):
        counts = Counter(values)
        assert frequent_values == sorted(set(frequent_values))
        assert {value for value in counts if counts[value] >= 0.02 * total} <= set(
            frequent_values
        )
        for value, estimate in zip(frequent_values, estimates, strict=True):
            assert counts[value] >= 0.01 * total
            assert abs(estimate - counts[value]) <= 0.01 * total


def test_stratified_samples_are_full_size_ordered_and_unbiased(spark, tables):
    strata = select(
        tables,
        """SELECT space_id, sensor_type, list((reading_id, ts, measurement) ORDER BY ts, reading_id)
        FROM usable JOIN sensors USING (sensor_id) GROUP BY ALL""",
    )
    sample = collect_rows(sample_readings_by_space(spark, tables))
    relative_ranks = []
    for *stratum, population in strata:
        sampled = [row for row in sample if list(row[:2]) == stratum]
        ranks = [population.index(row[3:6]) for row in sampled]
        assert [row[2] for row in sampled] == list(
            range(1, min(100, len(population)) + 1)
        )
        assert ranks == sorted(set(ranks))
        assert {row[6:] for row in sampled} == {
            (len(population), len(population) / len(sampled))
        }
        relative_ranks += [(rank + 0.5) / len(population) for rank in ranks]
    assert len(relative_ranks) == len(sample)
    assert sum(relative_ranks) / len(sample) == pytest.approx(
        0.5, abs=2 / len(sample) ** 0.5
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    baseline = collect_rows(sample_readings_by_space(spark, awkward_dir, seed=1))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_rows(sample_readings_by_space(spark, awkward_dir, seed=1))
            == baseline
        )
    assert (
        collect_rows(sample_readings_by_space(spark, awkward_dir, seed=2)) != baseline
    )


def test_undersized_candidate_set_does_not_change_sample(
    spark, awkward_dir, monkeypatch
):
    baseline = collect_rows(sample_readings_by_space(spark, awkward_dir))
    monkeypatch.setattr(sampling, "SPARE_CANDIDATES", -150)
    assert collect_rows(sample_readings_by_space(spark, awkward_dir)) == baseline
