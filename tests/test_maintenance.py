"""Tests that maintenance jobs are idempotent, recover from failures and avoid needless rewrites."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roomtide.plans.frequency.snapshots import frequent_values_event_time
from roomtide.plans.maintenance.backfill import backfill_log_merge, sync_merge_target
from roomtide.plans.maintenance.compaction import compact_readings
from roomtide.plans.maintenance.retention import RetainedReadings, expire_old_readings
from roomtide.plans.maintenance.rollup import DailyRollup, daily_rollup_upsert
from roomtide.plans.quality.lines import rejected_lines
from roomtide.sources.folders import Folder
from roomtide.sources.tables import Tables
from tests.support.comparing import assert_matches_reference_sql
from tests.support.failing import fail_once
from tests.support.tables import at, reading, collect_rows, read_output_table


def list_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (frequent_values_event_time, "snapshot_history"),
        (rejected_lines, "rejected_lines"),
    ],
)
def test_rebuild_overwrites_table(spark, awkward_dir, empty_dir, out_dir, job, table):
    job(spark, awkward_dir, out_dir=out_dir)
    assert_matches_reference_sql(
        read_output_table(spark, out_dir, table), job, awkward_dir
    )
    job(spark, empty_dir, out_dir=out_dir)
    assert read_output_table(spark, out_dir, table).isEmpty()


class TestCompaction:
    def test_is_idempotent_and_loses_no_rows(self, spark, awkward_dir, out_dir):
        compact_readings(spark, awkward_dir, out_dir=out_dir)
        compacted_df = compact_readings(spark, awkward_dir, out_dir=out_dir)
        assert_matches_reference_sql(compacted_df, compact_readings, awkward_dir)
        copy_count = compacted_df.agg(F.sum("copy_count")).first()[0]
        unmeasured_count = read_output_table(
            spark, out_dir, "unmeasured_readings"
        ).count()
        assert (
            copy_count + unmeasured_count == Tables(spark, awkward_dir).readings.count()
        )

    def test_refuses_to_overwrite_input(self, spark, data_dir):
        input_dir = data_dir(readings=[reading("1-0", 20.0)])
        with pytest.raises(ValueError, match="own input"):
            compact_readings(spark, input_dir, out_dir=f"{input_dir}/.")


class TestBackfill:
    def test_merge_is_atomic_and_idempotent(
        self, spark, awkward_dir, out_dir, monkeypatch
    ):
        readings_df = Tables(spark, awkward_dir).readings
        target_path = f"{out_dir}/merged_readings"
        rows_before = collect_rows(sync_merge_target(readings_df, target_path).read())
        fail_once(monkeypatch, Folder, "write_note")
        with pytest.raises(InterruptedError):
            backfill_log_merge(spark, awkward_dir, out_dir=out_dir)
        assert (
            collect_rows(sync_merge_target(readings_df, target_path).read())
            == rows_before
        )

        backfill_log_merge(spark, awkward_dir, out_dir=out_dir)
        files_before = list_files(target_path)
        merged_df = backfill_log_merge(spark, awkward_dir, out_dir=out_dir)
        assert list_files(target_path) == files_before
        assert_matches_reference_sql(merged_df, backfill_log_merge, awkward_dir)

    def test_unchanged_month_partitions_are_not_rewritten(
        self, spark, data_dir, out_dir
    ):
        input_dir = data_dir(
            readings=[reading("1-0", None), reading("1-0", 21.0, at(days=60))],
            raw_log=[
                (1, "2024-01-05 12:00:00. 1-0 19 2.5"),
                (2, "2024-03-05 12:00:00. 1-0 5 2.5"),
            ],
        )
        target = sync_merge_target(
            Tables(spark, input_dir).readings, f"{out_dir}/merged_readings"
        )
        merged_df = backfill_log_merge(spark, input_dir, out_dir=out_dir)
        assert collect_rows(merged_df, "measurement", "outcome") == [
            (19.0, "repaired"),
            (21.0, "kept"),
        ]
        assert set(target.read([202403]).inputFiles()) < set(merged_df.inputFiles())

    def test_rerun_includes_newly_stored_readings(self, spark, data_dir, out_dir):
        readings = [reading("1-0", 20.0)]
        log = [(1, "2024-01-05 12:00:00. 2-0 19 2.5")]
        backfill_log_merge(
            spark, data_dir(readings=readings, raw_log=log), out_dir=out_dir
        )
        readings += [reading("2-0", 21.0), reading("3-0", 22.0, at(days=-70))]
        updated_dir = data_dir(readings=readings, raw_log=log)
        merged_df = backfill_log_merge(spark, updated_dir, out_dir=out_dir)
        assert (
            assert_matches_reference_sql(merged_df, backfill_log_merge, updated_dir)
            == 3
        )


class TestDailyRollup:
    def test_readings_are_not_rescanned_per_load(self, event_log, data_dir):
        readings = [reading("1-0", 20.0, at(seconds=second)) for second in range(5000)]
        session, tag = event_log.new_session()
        daily_rollup_upsert(
            session, data_dir(readings=readings, sensors=[(1, 4, 0, 0)]), loads=6
        )
        assert event_log.rows_read(tag) < 2.1 * len(readings)

    def test_resumes_after_mid_load_failure(
        self, spark, awkward_dir, out_dir, monkeypatch
    ):
        fail_once(monkeypatch, Folder, "write_note", on_call=3)
        with pytest.raises(InterruptedError):
            daily_rollup_upsert(spark, awkward_dir, out_dir=out_dir, loads=5)
        summary_df = daily_rollup_upsert(spark, awkward_dir, out_dir=out_dir)
        assert_matches_reference_sql(summary_df, daily_rollup_upsert, awkward_dir)

    def test_late_reading_updates_daily_aggregate_incrementally(
        self, spark, data_dir, out_dir
    ):
        sensors = [(1, 4, None, None)]
        initial_dir = data_dir(readings=[reading("1-0", 10.0)], sensors=sensors)
        late_dir = data_dir(
            readings=[reading("1-0", 30.0, arrived_at=at(days=90))], sensors=sensors
        )
        daily_rollup_upsert(spark, initial_dir, out_dir=out_dir)
        expected = [(4, 0, at().date(), 2, 10.0, 30.0, 20.0, at(days=90))]
        assert (
            collect_rows(daily_rollup_upsert(spark, late_dir, out_dir=out_dir))
            == expected
        )

        rollup = DailyRollup(spark, f"{out_dir}/daily_summary")
        tables = Tables(spark, late_dir)
        rollup.apply_loads(tables.readings, tables.sensors, [rollup.applied_until])
        assert collect_rows(rollup.report()) == expected


def test_interrupted_incremental_expiry_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, out_dir, monkeypatch
):
    expire_old_readings(spark, awkward_dir, out_dir=out_dir, keep_days=366)
    fail_once(monkeypatch, Folder, "write_note")
    with pytest.raises(InterruptedError):
        expire_old_readings(spark, awkward_dir, out_dir=out_dir)

    def count_live_and_archived_rows() -> int:
        retained = RetainedReadings(spark, out_dir)
        return (
            retained.live.read().count()
            + retained.archive().agg(F.sum("row_count")).first()[0]
        )

    input_count = Tables(spark, awkward_dir).readings.count()
    assert count_live_and_archived_rows() == input_count
    for _ in range(2):
        archive_df = expire_old_readings(spark, awkward_dir, out_dir=out_dir)
        assert_matches_reference_sql(archive_df, expire_old_readings, awkward_dir)
    assert count_live_and_archived_rows() == input_count


def test_new_readings_advance_retention_cutoff_and_purge_expired_files(
    spark, data_dir, out_dir
):
    def run_expiry(*readings: dict) -> list[tuple]:
        archive_df = expire_old_readings(
            spark, data_dir(readings=readings), out_dir=out_dir
        )
        return collect_rows(archive_df, "hour_start", "row_count")

    old_reading = reading("1-0", 20.0)
    new_reading = reading("1-0", 21.0, at(days=400))
    assert run_expiry(old_reading) == run_expiry(old_reading, old_reading) == []
    assert run_expiry(old_reading, old_reading, new_reading) == [(at(), 2)]
    on_disk_df = spark.read.parquet(
        f"{out_dir}/live_readings/data", recursiveFileLookup=True
    )
    assert collect_rows(on_disk_df, "ts") == [(at(days=400),)]
    with pytest.raises(ValueError, match="earlier arrived_at"):
        run_expiry(old_reading, old_reading, new_reading, old_reading)
