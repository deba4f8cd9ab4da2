"""End-to-end CLI tests, from raw text files to reports."""

import os

import pytest

from roomtide import session
from roomtide.catalog import JOBS
from roomtide.cli import main
from tests.support.tables import (
    at,
    reading,
    collect_rows,
    read_output_table,
    write_rows,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its saved result, if any."""

    def run_command(*args):
        result_path = tmp_path_factory.mktemp("result") / "rows"
        main([*map(str, args), "--save", str(result_path)], spark)
        return spark.read.parquet(str(result_path)) if result_path.exists() else None

    return run_command


@pytest.fixture
def store(run, tmp_path):
    """Create a data directory containing only the registry, with sensor 7 in space 1."""
    (tmp_path / "locations").mkdir()
    (tmp_path / "locations" / "hall.txt").write_text("7 3.5 12\n")
    run("load_location_files", tmp_path / "locations", tmp_path / "store")
    return tmp_path / "store"


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in JOBS)


def test_prints_result_to_stdout(spark, awkward_dir, capsys):
    options = (
        "--sensor-types 2 --levels city --as-of 2025-03-30T12:00 --rounded".split()
    )
    main(["sensor_statistics", awkward_dir, *options], spark)
    assert capsys.readouterr().out.count("Light") == 5


def test_window_option_is_parsed_as_seconds(run, data_dir):
    input_dir = data_dir(
        readings=[reading("1-0", 20.0, at(minutes=n)) for n in (0, 7, 12)]
    )
    totals_df = run("sliding_window_totals", input_dir, "--window", "600/300")
    expected = [(at(minutes=5), 1), (at(minutes=10), 2), (at(minutes=15), 2)]
    assert collect_rows(totals_df, "window_end", "reading_count") == expected


def test_follow_landing_runs_console_and_slot_label_jobs(run, store, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "first.tmp").write_text(
        "0 2024-01-05 08:10:02.5 7-0 20 2.6\n"
    )
    for job in ("console", "slot_labels"):
        run("follow_landing", tmp_path / "landing", store, "--job", job, "--once")
    assert "|7-0|20.0|2.6|" in capsys.readouterr().out.replace(" ", "")
    labels_df = run("read_versioned_table", store / "slot_labels")
    assert collect_rows(labels_df, "space_id", "slot", "label") == [(1, 32, "daytime")]


def test_log_file_to_statistics_end_to_end(run, store, tmp_path):
    log_path = tmp_path / "gateway.log"
    log_path.write_text(
        "2024-01-05 08:10:02.125 7-0 20.44 2.61\n2024-01-05 08:00:00. 7-0  2.61\n"
    )
    assert run("sort_log_files", log_path, tmp_path / "sorted").count() == 1
    run("load_log_files", log_path, store)
    report_df = run("sensor_statistics", store, "--levels", "space", "--periods", 1)
    assert collect_rows(report_df, "place_id", "reading_count", "mean_value") == [
        (1, 1, 20.4)
    ]


def test_landing_dir_to_all_reports_end_to_end(run, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [
        f"0 2024-01-05 08:10:02.5 7-0 {value} 2.6\n"
        for value in [20.04] * 40 + [*range(8)]
    ]
    (landing_dir / "first.tmp").write_text("".join(lines) + "None\n")
    run("follow_landing", landing_dir, store, "--once")

    statistics_df = run(
        "sensor_statistics", store, "--table", "statistics", "--levels", "city"
    )
    assert set(collect_rows(statistics_df, "reading_count", "max_value")) == {
        (48, 20.0)
    }
    slots_df = run("classify_timeslots", store, "--table", "timeslots")
    assert set(collect_rows(slots_df, "slot", "label")) == {(32, "nighttime")}
    frequent_df = run("stored_frequent_values", store)
    assert collect_rows(frequent_df, "measurement", "frequency") == [(20.0, 40 / 48)]


def test_ingested_readings_feed_alert_jobs(spark, run, store, tmp_path):
    landing_dir = tmp_path / "landing"
    alerts_dir = tmp_path / "alerts"
    landing_dir.mkdir()
    for index, time in enumerate(["08:10:00.", "08:05:00."]):
        (landing_dir / f"{index}.tmp").write_text(f"0 2024-01-05 {time} 7-0 20 2.6\n")
        run("follow_landing", landing_dir, store, "--job", "readings", "--once")
        run("follow_readings", store, alerts_dir, "late_readings", "--once")
    assert read_output_table(spark, alerts_dir, "late_readings").count() == 1

    run("follow_readings", store, tmp_path / "current", "current_readings", "--once")
    current_df = run("read_versioned_table", tmp_path / "current" / "current_readings")
    assert collect_rows(current_df, "sensor_id", "space_id", "reading_count") == [
        (7, 1, 2)
    ]


def test_backlog_is_processed_in_bounded_batches_before_closing(
    spark, run, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "BATCH_BYTES_PER_TASK", 1)
    for hour in range(3):
        file = store / "readings.parquet" / f"{hour}.parquet"
        write_rows(file, "readings", [reading("7-3", 1.0, at(hours=hour))])
        os.utime(file, (hour + 1, hour + 1))
    run("follow_readings", store, tmp_path / "out", "occupancy_sessions", "--close")
    assert read_output_table(spark, tmp_path / "out", "occupancy_sessions").count() == 3
    assert (tmp_path / "out" / "checkpoints" / "set_aside" / "commits" / "2").exists()
