"""Test data skew handling by lowering thresholds to trigger the code paths for large groups."""

import os
from pathlib import Path

import pytest

from roomtide import session
from roomtide.catalog import JOBS
from roomtide.operators import joins, sequences
from roomtide.plans.series.rolling import with_rolling_hour_statistics
from roomtide.session import settings
from roomtide.streaming import job as stream_job
from roomtide.streaming import replay
from tests.support.comparing import assert_matches_reference_sql
from tests.support.tables import at, reading, write_rows


@pytest.fixture
def matches_twin(spark, awkward_dir):
    return lambda name: assert_matches_reference_sql(
        JOBS[name](spark, awkward_dir), JOBS[name], awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "humidity_at_temperature",
        "landed_file_audit",
        "replay_readings_to_topics",
        "reporting_gaps",
        "stuck_sensor_runs",
        "time_weighted_daily_mean",
    ],
)
def test_series_spanning_many_blocks_match_reference_sql(
    matches_twin, monkeypatch, name
):
    monkeypatch.setattr(sequences, "BLOCK_BITS", 2)
    monkeypatch.setattr(sequences, "TIME_BLOCK_BITS", 20)
    assert matches_twin(name)


@pytest.mark.parametrize(
    "name",
    [
        "humidity_at_temperature",
        "lights_on_while_vacant",
        "resample_to_quarter_hours",
        "time_weighted_daily_mean",
    ],
)
def test_hot_key_is_distributed_without_materialization_or_range_partitioning(
    event_log, data_dir, name
):
    readings = [reading(f"7-{i % 4}", 400.0, at(minutes=i // 4)) for i in range(40_000)]
    spark, tag = event_log.new_session()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert JOBS[name](
        spark, data_dir(readings=readings, sensors=[(7, 1, 0, 0)])
    ).collect()
    assert event_log.most_rows_in_a_task(tag) < len(readings) / 8
    assert not any(
        "WriteFiles" in node or "rangepart" in node for node in event_log.steps(tag)
    )


def test_prepare_log_sorts_once_and_handles_equal_timestamps_across_files(
    event_log, data_dir
):
    seconds = [30 if i % 3 else i % 60 for i in range(900)]
    input_dir = data_dir()
    os.remove(f"{input_dir}/raw_log.parquet")
    for file_index in range(6):
        lines = [
            f"2024-01-05 12:00:{second:02d}. 7-0 20 2.7"
            for second in seconds[file_index::6]
        ]
        write_rows(
            Path(input_dir, "raw_log.parquet", f"{file_index}.parquet"),
            "raw_log",
            enumerate(lines),
        )
    spark, tag = event_log.new_session()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    assert_matches_reference_sql(
        JOBS["prepare_log"](spark, input_dir), JOBS["prepare_log"], input_dir
    )
    assert sum("rangepartitioning" in node for node in event_log.steps(tag)) == 1


@pytest.mark.parametrize(
    "name",
    ["sensor_statistics", "stream_current_readings", "stream_municipality_statistics"],
)
def test_handles_registry_above_broadcast_limit(matches_twin, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert matches_twin(name)


@pytest.mark.parametrize(
    "name", ["stream_movement_light_pairs", "stream_occupancy_sessions"]
)
def test_replay_handles_many_shuffled_loads_with_disk_backed_state(
    matches_twin, monkeypatch, name
):
    monkeypatch.setattr(session, "BATCH_BYTES_PER_TASK", 10_000)
    monkeypatch.setattr(replay, "MAX_LOADS_PER_TASK", 2)
    monkeypatch.setattr(stream_job, "_LOCAL_DISK_SETTINGS", stream_job.STATE_ON_DISK)
    assert matches_twin(name)


def test_aqe_splits_join_partition_skewed_by_duplicates(spark, capsys):
    readings_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS reading_id",
        "'7-0' AS sensor_key",
        "timestamp_seconds(if(id % 3 = 0, 0, id)) AS ts",
        "20D AS measurement",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        result_df = with_rolling_hour_statistics(readings_df)
        assert result_df.toArrow().num_rows == 60_000
        result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_rolling_hour_statistics_shuffle_each_reading_about_once(event_log, data_dir):
    readings = [
        reading(f"7-{i % 2}", i * 37 % 101, at(minutes=i // 4)) for i in range(40_000)
    ]
    job = JOBS["rolling_hour_statistics"]
    input_dir = data_dir(readings=readings)
    spark, tag = event_log.new_session()
    assert assert_matches_reference_sql(job(spark, input_dir), job, input_dir) == len(
        readings
    )
    assert event_log.rows_shuffled(tag) < 1.2 * len(readings)


def test_rolling_hour_statistics_distribute_burst_and_span_its_boundaries(
    event_log, data_dir
):
    steady_times = [at(minutes=minute) for minute in range(-1500, 1500)]
    burst_times = [at(seconds=second) for second in range(8 * 3600)]
    readings = [
        reading("7-0", i * 37 % 10_007, ts)
        for i, ts in enumerate(steady_times + burst_times)
    ]
    job = JOBS["rolling_hour_statistics"]
    input_dir = data_dir(readings=readings)
    spark, tag = event_log.new_session()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert assert_matches_reference_sql(job(spark, input_dir), job, input_dir) == len(
        readings
    )
    assert event_log.most_rows_in_a_task(tag) < len(burst_times) / 2
