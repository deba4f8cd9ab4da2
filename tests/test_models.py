"""Test models against brute-force solutions where exact ones exist, otherwise on held-out data."""

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtide.plans.models import failure
from roomtide.plans.models.calibration import (
    calibrate_sensor_offsets,
    fit_sensor_offsets,
)
from roomtide.plans.models.climate import (
    climate_anomaly_scores,
    humidity_from_temperature,
)
from roomtide.plans.models.forecast import forecast_space_temperature
from roomtide.plans.models.logistic import LogisticModel
from roomtide.plans.models.occupancy import build_occupancy_features, predict_occupancy
from roomtide.plans.models.profiles import cluster_daily_profiles
from roomtide.plans.models.regimes import cheapest_segments, detect_regime_changes
from roomtide.sources.tables import Tables
from tests.support.comparing import assert_same_rows, select
from tests.support.tables import at, reading, collect_rows, read_output_table

LAST_DAY = "ts >= date_trunc('hour', now) - INTERVAL 23 HOURS"


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    positives = [score for label, score in labeled_scores if label]
    negatives = [score for label, score in labeled_scores if not label]
    return np.mean([(a > b) + (a == b) / 2 for a, b in product(positives, negatives)])


def with_changed_measurements(
    data_dir, source_dir: str, condition: str, value_expr: str
) -> str:
    measurement_expr = f"if({condition}, {value_expr}, measurement) AS measurement"
    return data_dir(
        readings=select(
            source_dir,
            f"FROM readings, newest_reading SELECT readings.* REPLACE ({measurement_expr})",
        ),
        sensors=select(source_dir, "FROM sensors"),
    )


class TestCalibration:
    @staticmethod
    def least_squares_offsets(input_dir: str) -> list[tuple]:
        """Return the dense minimum-norm solution, whose offsets sum to zero in each group."""
        hourly_means = select(
            input_dir,
            """SELECT sensor_id, space_id, epoch(hour_start), avg(measurement)
            FROM plausible_temperatures JOIN sensors USING (sensor_id) GROUP BY ALL""",
        )
        sensor_ids, space_ids, hours, values = np.array(hourly_means).T
        same_space_hour = (space_ids[:, None] == space_ids) & (hours[:, None] == hours)
        centring_matrix = np.eye(
            len(hourly_means)
        ) - same_space_hour / same_space_hour.sum(axis=1)
        design_matrix = sensor_ids[:, None] == np.unique(sensor_ids)
        offsets = np.linalg.lstsq(
            centring_matrix @ design_matrix, centring_matrix @ values, rcond=1e-10
        )[0]
        return [
            (
                sensor_ids[mask][0],
                space_ids[mask][0],
                mask.sum(),
                offset,
                values[mask].mean() - offset,
            )
            for mask, offset in zip(design_matrix.T, offsets)
        ]

    @pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
    def test_matches_dense_least_squares(self, spark, request, folder):
        input_dir = request.getfixturevalue(folder)
        actual = collect_rows(calibrate_sensor_offsets(spark, input_dir))
        np.testing.assert_allclose(
            actual, self.least_squares_offsets(input_dir), atol=1e-7
        )

    def test_handles_chains_disconnected_groups_and_isolated_sensors(
        self, spark, data_dir
    ):
        rng = random.Random(1)
        hours_by_sensor = {1: [0], 2: [0, 1, 9], 3: [1, 2], 4: [2]}
        hours_by_sensor |= {5: [4, 5], 6: [4, 5], 7: [7], 8: [0], 9: [0]}
        input_dir = data_dir(
            readings=[
                reading(f"{sensor}-0", rng.uniform(15, 25), at(hours=hour))
                for sensor in hours_by_sensor
                for hour in hours_by_sensor[sensor]
            ],
            sensors=[
                (sensor, 1 if sensor < 8 else 2, None, None)
                for sensor in hours_by_sensor
            ],
        )
        actual = collect_rows(calibrate_sensor_offsets(spark, input_dir))
        np.testing.assert_allclose(
            actual, self.least_squares_offsets(input_dir), atol=1e-7
        )

    def test_recovers_offsets_for_long_chain_of_single_overlaps(self, spark, data_dir):
        true_offsets = np.random.default_rng(2).normal(size=1500)
        input_dir = data_dir(
            readings=[
                reading(f"{sensor}-0", 20 + hour % 5 + offset, at(hours=hour))
                for sensor, offset in enumerate(true_offsets)
                for hour in (sensor, sensor + 1)
            ],
            sensors=[(sensor, 1, None, None) for sensor in range(len(true_offsets))],
        )
        actual = [
            row[3] for row in collect_rows(calibrate_sensor_offsets(spark, input_dir))
        ]
        np.testing.assert_allclose(
            actual, true_offsets - true_offsets.mean(), atol=1e-5
        )

    def test_converges_quickly_with_uneven_hourly_coverage(self, event_log, data_dir):
        rng = random.Random(4)
        input_dir = data_dir(
            readings=[
                reading(f"{sensor}-0", rng.uniform(15, 25), at(hours=hour))
                for sensor in range(40)
                for hour in rng.sample(
                    range(3 * sensor, 3 * sensor + 60), rng.randint(1, 30)
                )
            ],
            sensors=[(sensor, 1, None, None) for sensor in range(40)],
        )
        spark, tag = event_log.new_session()
        actual = collect_rows(calibrate_sensor_offsets(spark, input_dir))
        np.testing.assert_allclose(
            actual, self.least_squares_offsets(input_dir), atol=1e-7
        )
        assert (
            sum(node.startswith("FlatMapGroups") for node in event_log.steps(tag)) <= 3
        )

    def test_iterations_do_not_reshuffle_hourly_means(self, event_log, data_dir):
        true_offsets = np.random.default_rng(6).normal(size=30)
        readings = [
            reading(f"{sensor}-0", 20 + hour % 5 + true_offsets[sensor], at(hours=hour))
            for hour in range(1000)
            for sensor in range(hour % 11, hour % 11 + 20)
        ]
        sensors = [(sensor, 1, None, None) for sensor in range(len(true_offsets))]
        input_dir = data_dir(readings=readings, sensors=sensors)
        spark, tag = event_log.new_session()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        actual = [
            row[3] for row in collect_rows(calibrate_sensor_offsets(spark, input_dir))
        ]
        np.testing.assert_allclose(
            actual, true_offsets - true_offsets.mean(), atol=1e-7
        )
        assert event_log.rows_shuffled(tag) < 3 * len(readings)

    def test_groups_exceeding_edge_limit_are_solved_exactly(self, spark, data_dir):
        rng = random.Random(5)
        sensors_by_hour = [
            range(200),
            range(0, 200, 2),
            range(200, 400),
            [199, 200],
            [400, 401],
            [402],
        ]
        input_dir = data_dir(
            readings=[
                reading(f"{sensor}-0", rng.uniform(15, 25), at(hours=hour))
                for hour, sensors in enumerate(sensors_by_hour)
                for sensor in sensors
            ],
            sensors=[(sensor, 1, None, None) for sensor in range(403)],
        )
        actual = collect_rows(calibrate_sensor_offsets(spark, input_dir))
        np.testing.assert_allclose(
            actual, self.least_squares_offsets(input_dir), atol=1e-7
        )

    def test_rounding_error_does_not_create_offsets_for_identical_sensors(self, spark):
        readings_df = spark.range(1_800_000).select(
            F.concat(F.col("id") % 6000, F.lit("-0")).alias("sensor_key"),
            F.timestamp_seconds(F.floor(F.col("id") / 6000) * 3600).alias("ts"),
            F.lit(59.9).alias("measurement"),
        )
        sensors_df = spark.range(6000).selectExpr("id AS sensor_id", "1 AS space_id")
        max_abs_offset = (
            fit_sensor_offsets(readings_df, sensors_df)
            .agg(F.max(F.abs("sensor_offset")))
            .first()[0]
        )
        assert max_abs_offset < 1e-9


class TestRegimes:
    @staticmethod
    def by_trying_every_division(values: np.ndarray) -> list[tuple[int, int]]:
        candidate_points = range(1, len(values))
        segmentations = [
            list(pairwise([0, *change_points, len(values)]))
            for count in range(len(values))
            for change_points in combinations(candidate_points, count)
        ]
        costs = [
            sum(2 + values[a:b].var() * (b - a) for a, b in segments)
            for segments in segmentations
        ]
        optimal = [
            segments
            for segments, cost in zip(segmentations, costs)
            if cost <= min(costs) + 1e-9
        ]
        return min(optimal, key=lambda segments: segments[::-1])

    def test_segmentation_minimizes_cost_and_breaks_ties_by_longest_last_segment(self):
        rng = np.random.default_rng(3)
        for _ in range(200):
            values = rng.choice([18.0, 19.0, 20.0, 22.0], size=rng.integers(1, 8))
            assert cheapest_segments(values, 2.0) == self.by_trying_every_division(
                values
            )

    def test_daily_means_exclude_invalid_readings_and_empty_days(self, spark, data_dir):
        values_by_day = {
            0: [18.0, 122.0],
            1: [17.0, 19.0, None],
            5: [18.6],
            6: [23.0],
            30: [23.4],
        }
        readings = [
            reading("1-0", value, at(days=day))
            for day in values_by_day
            for value in values_by_day[day]
        ]
        readings += [reading("2-0", 20.0), reading("3-0", 5.0), reading("1-1", 50.0)]
        input_dir = data_dir(
            readings=readings, sensors=[(1, 1, None, None), (2, 2, None, None)]
        )
        assert collect_rows(detect_regime_changes(spark, input_dir)) == [
            (1, at().date(), at(days=5).date(), 3, pytest.approx(18.2)),
            (1, at(days=6).date(), at(days=30).date(), 2, pytest.approx(23.2)),
            (2, at().date(), at().date(), 1, 20.0),
        ]


class TestProfiles:
    def test_clusters_are_compact_deterministic_and_saved(
        self, spark, training_dir, out_dir
    ):
        hourly_curves = select(
            training_dir,
            """SELECT sensor_id, list(mean ORDER BY hour) FROM (
                SELECT sensor_id, hour(ts) AS hour, avg(measurement) AS mean
                FROM plausible_temperatures GROUP BY ALL
            ) GROUP BY ALL HAVING count(*) = 24 ORDER BY ALL""",
        )
        hourly_means = np.array([curve for _, curve in hourly_curves])
        profiles = hourly_means - hourly_means.mean(axis=1, keepdims=True)
        result_df = cluster_daily_profiles(spark, training_dir, out_dir=out_dir)
        sensor_ids, levels, labels, distances = np.array(collect_rows(result_df)).T

        cluster_ids = np.unique(labels)
        centroids = np.array(
            [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert sensor_ids.tolist() == [sensor_id for sensor_id, _ in hourly_curves]
        assert len(cluster_ids) == 4
        assert cluster_ids.tolist() == [
            sensor_ids[labels == cluster_id].min() for cluster_id in cluster_ids
        ]
        np.testing.assert_allclose(levels, hourly_means.mean(axis=1))
        np.testing.assert_allclose(
            distances, centroid_distances[labels[:, None] == cluster_ids], atol=1e-9
        )
        np.testing.assert_allclose(distances, centroid_distances.min(axis=1), atol=1e-6)
        assert (distances**2).sum() <= 0.5 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()

        saved_centroids = collect_rows(
            read_output_table(spark, out_dir, "cluster_centres"), "cluster_id", "centre"
        )
        np.testing.assert_allclose(
            [centroid for _, centroid in saved_centroids], centroids, atol=1e-9
        )
        assert_same_rows(cluster_daily_profiles(spark, training_dir), result_df)

    def test_clusters_by_shape_regardless_of_mean_level(self, spark, data_dir):
        readings = [
            reading(
                f"{sensor}-0",
                sensor * 1.1 + (hour >= 12) * (sensor % 2),
                at(hours=hour),
            )
            for sensor in range(1, 7)
            for hour in range(23 if sensor == 6 else 24)
        ]
        result_df = cluster_daily_profiles(spark, data_dir(readings=readings))
        assert collect_rows(result_df, "sensor_id", "cluster_id") == [
            (1, 1),
            (2, 2),
            (3, 1),
            (4, 2),
            (5, 1),
        ]


class TestForecast:
    @pytest.mark.parametrize("folder", ["sample_dir", "training_dir"])
    def test_outperforms_baseline_on_held_out_day(
        self, spark, request, folder, out_dir
    ):
        result_df = forecast_space_temperature(
            spark, request.getfixturevalue(folder), out_dir=out_dir
        )
        actual, baseline, forecast = np.array(
            collect_rows(result_df, "actual", "baseline", "forecast")
        ).T
        mean_abs_errors = (
            np.abs(forecast - actual).mean(),
            np.abs(baseline - actual).mean(),
        )
        assert mean_abs_errors[0] <= 0.9 * mean_abs_errors[1]
        (metrics,) = collect_rows(read_output_table(spark, out_dir, "forecast_errors"))
        assert metrics == pytest.approx((len(actual), *mean_abs_errors))

    def test_returns_finite_forecast_per_test_hour_and_trained_space(
        self, spark, awkward_dir
    ):
        expected = select(
            awkward_dir,
            f"""SELECT space_id, hour_start, actual, avg(actual) FILTER (NOT is_test) OVER space
            FROM (
                SELECT space_id, hour_start, {LAST_DAY} AS is_test, avg(measurement) AS actual
                FROM plausible_temperatures JOIN sensors USING (sensor_id), newest_reading
                GROUP BY ALL
            ) WINDOW space AS (PARTITION BY space_id)
            QUALIFY is_test AND count(*) FILTER (NOT is_test) OVER space >= 24 ORDER BY ALL""",
        )
        actual = collect_rows(forecast_space_temperature(spark, awkward_dir))
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        np.testing.assert_allclose(
            [row[2:4] for row in actual], [row[2:] for row in expected]
        )
        assert np.isfinite([row[4] for row in actual]).all()

    def test_held_out_day_does_not_leak_into_forecast(
        self, spark, sample_dir, data_dir
    ):
        perturbed_dir = with_changed_measurements(
            data_dir, sample_dir, LAST_DAY, "measurement + 1"
        )
        assert_same_rows(
            forecast_space_temperature(spark, perturbed_dir).drop("actual"),
            forecast_space_temperature(spark, sample_dir).drop("actual"),
        )


class TestOccupancy:
    @pytest.mark.parametrize("folder", ["sample_dir", "training_dir"])
    def test_predicts_occupied_hours_on_held_out_day(
        self, spark, request, folder, out_dir
    ):
        input_dir = request.getfixturevalue(folder)
        predictions = collect_rows(predict_occupancy(spark, input_dir, out_dir=out_dir))
        assert [row[:3] for row in predictions] == select(
            input_dir,
            f"""SELECT space_id, hour_start, bool_or(sensor_type = 3 AND measurement > 0)
            FROM usable JOIN sensors USING (sensor_id), newest_reading WHERE {LAST_DAY}
            GROUP BY ALL HAVING bool_or(sensor_type = 2) AND bool_or(sensor_type = 3)
            ORDER BY ALL""",
        )
        auc = area_under_roc([row[2:] for row in predictions])
        assert auc >= 0.75
        reported_auc = collect_rows(
            read_output_table(spark, out_dir, "occupancy_quality"), "area_under_roc"
        )
        assert reported_auc == [(pytest.approx(auc),)]

    def test_held_out_movement_does_not_leak_into_predictions(
        self, spark, sample_dir, data_dir
    ):
        condition = f"sensor_type = 3 AND {LAST_DAY}"
        perturbed_dir = with_changed_measurements(
            data_dir, sample_dir, condition, "1 - measurement"
        )
        assert_same_rows(
            predict_occupancy(spark, perturbed_dir).drop("occupied"),
            predict_occupancy(spark, sample_dir).drop("occupied"),
        )

    def test_saved_model_scores_unlabeled_hours(self, spark, awkward_dir, out_dir):
        predict_occupancy(spark, awkward_dir, out_dir=out_dir)
        model = LogisticModel.from_table(
            read_output_table(spark, out_dir, "occupancy_model")
        )
        tables = Tables(spark, awkward_dir)
        unlabeled_df = build_occupancy_features(tables.readings, tables.sensors).filter(
            "occupied IS NULL"
        )
        probabilities = collect_rows(
            unlabeled_df.select(model.probability().alias("chance"))
        )
        assert probabilities and all(
            0 <= probability <= 1 for (probability,) in probabilities
        )


class TestFailure:
    def test_predicts_failures_in_held_out_week(self, spark, data_dir):
        """Simulate stable battery voltages that drop over twelve days, starting at random times."""
        rng = random.Random(4)
        failure_days = {sensor: rng.randint(20, 150) for sensor in range(1, 151)}
        readings = [
            reading(
                f"{sensor}-0",
                20.0,
                at(days=day),
                voltage=min(2.6, 2.1 + noisy_days_left / 24),
            )
            for sensor, failure_day in failure_days.items()
            for day in range(61)
            if rng.random() < 0.85
            and (noisy_days_left := failure_day - day + rng.gauss(0, 0.3)) > -3
        ]
        maintenance_log = [
            (n, n, at(days=day), "failure")
            for n, day in failure_days.items()
            if day <= 60
        ]
        input_dir = data_dir(readings=readings, maintenance_log=maintenance_log)
        ranking_df = failure.predict_sensor_failure(spark, input_dir)
        working_sensors = collect_rows(
            ranking_df.filter(~F.col("has_failed")), "sensor_id", "failure_risk"
        )
        labeled_scores = [
            (failure_days[sensor] <= 67, risk) for sensor, risk in working_sensors
        ]
        assert area_under_roc(labeled_scores) >= 0.95
        assert np.mean([(risk - label) ** 2 for label, risk in labeled_scores]) < 0.05

    def test_outperforms_voltage_baseline_on_last_week(
        self, spark, training_dir, out_dir
    ):
        failure.predict_sensor_failure(spark, training_dir, out_dir=out_dir)
        metrics_df = read_output_table(spark, out_dir, "failure_model_test")
        auc_by_ranking = dict(collect_rows(metrics_df, "ranking", "area_under_roc"))
        assert auc_by_ranking["model"] > max(auc_by_ranking["voltage"], 0.7)

    def test_missing_recent_health_checks_increase_failure_risk(self, spark, data_dir):
        """Simulate sensors that stop sending health checks four days before they fail."""
        failure_days = {sensor: 10 + 2 * sensor for sensor in range(40)}
        health_checks = [
            (0, sensor, at(days=day), 2.6, 0, 0.0)
            for sensor, failure_day in failure_days.items()
            for day in range(min(failure_day - 4, 50))
        ]
        maintenance_log = [
            (n, n, at(days=day), "failure")
            for n, day in failure_days.items()
            if day < 50
        ]
        input_dir = data_dir(
            health_checks=health_checks, maintenance_log=maintenance_log
        )
        top_ranked = (
            failure.predict_sensor_failure(spark, input_dir)
            .filter("risk_rank = 1")
            .first()
        )
        assert (
            failure_days[top_ranked.sensor_id] == 50 and top_ranked.failure_risk > 0.9
        )

    def test_ranks_working_sensors_and_leaves_failed_sensors_unranked(
        self, spark, data_dir
    ):
        voltages = {1: 2.9, 2: 2.3, 3: 2.0, 4: None}
        readings = [
            reading(f"{sensor}-0", 20.0, voltage=voltages[sensor])
            for sensor in voltages
        ]
        events = [
            (2, "failure"),
            (2, "repair"),
            (3, "failure"),
            (4, "Failure"),
            (5, "failure"),
        ]
        input_dir = data_dir(
            readings=[*readings, reading("junk", 1.0)],
            sensors=[(3, 9, None, None)],
            maintenance_log=[
                (n, sensor, at(), event_type)
                for n, (sensor, event_type) in enumerate(events)
            ],
        )
        ranking_df = failure.predict_sensor_failure(spark, input_dir)
        assert collect_rows(
            ranking_df, "risk_rank", "sensor_id", "space_id", "has_failed"
        ) == [
            (None, 3, 9, True),
            (None, 5, None, True),
            (1, 2, None, False),
            (2, 1, None, False),
            (3, 4, None, False),
        ]


def test_climate_models_are_saved(spark, data_dir, out_dir):
    readings = [
        reading(key, value, at(hours=hour))
        for hour in range(50)
        for key, value in [("1-0", 20.0 + hour % 2), ("1-1", 50.0 - 2 * (hour % 2))]
    ]
    input_dir = data_dir(readings=readings, sensors=[(1, 4, None, None)])
    humidity_from_temperature(spark, input_dir, out_dir=out_dir)
    climate_anomaly_scores(spark, input_dir, out_dir=out_dir)
    (regression,) = collect_rows(
        read_output_table(spark, out_dir, "humidity_lines"),
        "space_id",
        "slope",
        "intercept",
    )
    (baseline,) = collect_rows(read_output_table(spark, out_dir, "normal_climates"))
    assert regression == pytest.approx((4, -2, 90))
    assert baseline == pytest.approx((4, 26, 20.5, 49, 0.26, 1.01, -0.5))
