"""Test the business rules of each report on minimal datasets."""

import pytest

from roomtide.plans.floors.heatmap import floor_heatmap
from roomtide.plans.reports.clipping import clipped_statistics
from roomtide.plans.reports.ends import earliest_and_latest_readings
from roomtide.plans.reports.statistics import sensor_statistics
from roomtide.plans.reports.timeslots import classify_timeslots
from tests.support.comparing import assert_same_rows
from tests.support.tables import at, reading, collect_rows, read_output_table


@pytest.fixture
def city(data_dir):
    """Return a data directory factory with sensors 1 and 2 in two spaces of one municipality."""
    sensors = [(1, 1, None, None), (2, 2, None, None)]
    spaces = [(1, 1000, "private"), (2, 1000, "private")]
    return lambda *readings: data_dir(readings=readings, sensors=sensors, spaces=spaces)


def test_means_weight_readings_equally_and_only_city_level_includes_unknown_sensors(
    spark, city
):
    input_dir = city(
        *[reading("1-0", 10.0)] * 3, reading("2-0", 30.0), reading("9-0", 40.0)
    )
    report_df = sensor_statistics(spark, input_dir, periods=[1])
    assert collect_rows(
        report_df, "place_level", "place_id", "reading_count", "mean_value"
    ) == [
        ("city", 0, 5, 20.0),
        ("municipality", 1000, 4, 15.0),
        ("space", 1, 3, 10.0),
        ("space", 2, 1, 30.0),
    ]
    timeslots_df = classify_timeslots(spark, input_dir, levels=["city"], periods=[30])
    assert collect_rows(timeslots_df, "slot", "mean_value", "label") == [
        (47, 15.0, "nighttime")
    ]


def test_newer_humidity_reading_shifts_statistics_period_but_not_timeslot_period(
    spark, city
):
    on_boundary = reading("1-0", 19.0)
    inside_boundary = reading("1-0", 20.0, at(microseconds=1))
    input_dir = city(on_boundary, inside_boundary, reading("1-1", 50.0, at(days=30)))
    report_df = sensor_statistics(
        spark, input_dir, sensor_types=[0], levels=["city"], periods=[30]
    )
    assert collect_rows(report_df, "min_value") == [(20.0,)]
    assert (
        classify_timeslots(spark, input_dir, levels=["city"], periods=[30]).count() == 2
    )


def test_statistics_use_sensor_type_column_and_timeslots_use_sensor_key(spark, city):
    input_dir = city(
        reading("1-0", 19.0, sensor_type=1), reading("1-0", 20.0, sensor_type=1)
    )
    assert set(collect_rows(sensor_statistics(spark, input_dir), "type_name")) == {
        ("Humidity",)
    }
    assert set(collect_rows(classify_timeslots(spark, input_dir), "label")) == {
        ("daytime",)
    }
    higher_threshold_df = classify_timeslots(spark, input_dir, threshold=19.6)
    assert set(collect_rows(higher_threshold_df, "label")) == {("nighttime",)}


def test_statistics_support_rounding_and_as_of_timestamp(spark, city):
    input_dir = city(reading("1-0", 17.95), reading("1-0", 30.0, at(microseconds=1)))
    report_df = sensor_statistics(
        spark, input_dir, levels=["city"], periods=[1], as_of=at(), rounded=True
    )
    assert collect_rows(report_df, "reading_count", "max_value") == [(1, 17.9)]


def test_filtered_report_matches_full_report_subset_and_is_sorted_by_place(
    spark, awkward_dir
):
    filtered_df = sensor_statistics(
        spark, awkward_dir, sensor_types=[1], levels=["space"], periods=[7]
    )
    full_df = sensor_statistics(spark, awkward_dir)
    expected_df = full_df.filter(
        "sensor_type = 1 AND place_level = 'space' AND period_days = 7"
    )
    assert_same_rows(filtered_df, expected_df)
    place_ids = [row["place_id"] for row in filtered_df.collect()]
    assert len(place_ids) > 1 and place_ids == sorted(place_ids)

    filtered_df = classify_timeslots(
        spark, awkward_dir, levels=["city"], privacy=["public"], periods=[30]
    )
    full_df = classify_timeslots(spark, awkward_dir)
    expected_df = full_df.filter(
        "place_level = 'city' AND privacy = 'public' AND period_days = 30"
    )
    assert_same_rows(filtered_df, expected_df)


@pytest.mark.parametrize(
    "choice", [{"sensor_types": [4]}, {"levels": ["road"]}, {"periods": [0]}]
)
def test_rejects_invalid_options(spark, awkward_dir, choice):
    with pytest.raises(ValueError, match="must be"):
        sensor_statistics(spark, awkward_dir, **choice)


def test_earliest_and_latest_readings_overlap_for_small_input(spark, city):
    input_dir = city(
        reading("2-0", None), reading("1-0", 1.0), reading("0-0", 1.0, at(hours=1))
    )
    report_df = earliest_and_latest_readings(spark, input_dir, count=2)
    assert collect_rows(report_df, "side", "seq_no", "sensor_key") == [
        ("earliest", 1, "1-0"),
        ("earliest", 2, "2-0"),
        ("latest", 1, "2-0"),
        ("latest", 2, "0-0"),
    ]


def test_clipping_discards_values_whose_square_overflows(spark, data_dir):
    values = [20.0, 21.0] * 25 + [1e200, -1.7e308]
    input_dir = data_dir(
        readings=[reading("1-0", value) for value in values], sensors=[(1, 5, 0, 0)]
    )
    assert collect_rows(clipped_statistics(spark, input_dir)) == [
        (5, 0, 2, 50, 2, 20.0, 21.0, 20.5)
    ]


def test_heatmap_handles_large_coordinates_and_reports_out_of_bounds_sensors(
    spark, data_dir, out_dir
):
    sensors = [(1, 1, 0.0, 0.5), (2, 2, 1e16, 0.5), (3, 3, 1e19, 0.5)]
    input_dir = data_dir(
        readings=[reading(f"{n}-0", 20.0) for n in (1, 2, 3)], sensors=sensors
    )
    points = collect_rows(
        floor_heatmap(spark, input_dir, out_dir=out_dir), "space_id", "grid_x", "grid_y"
    )
    near_origin = [point for point in points if point[0] == 1]
    assert near_origin and points == near_origin + [
        (2, x + 10**16, y) for _, x, y in near_origin
    ]
    unplaced_df = read_output_table(spark, out_dir, "unplaced_sensors")
    assert collect_rows(unplaced_df, "sensor_id", "reason") == [(3, "beyond_grid")]
