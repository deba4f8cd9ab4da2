"""Tests for the outputs and rerun behavior of the ingestion and registry jobs."""

from collections import Counter
from pathlib import Path

import pytest

from roomtide.domain import POSTCODES
from roomtide.plans.ingestion import chain
from roomtide.plans.ingestion.log import prepare_log
from roomtide.plans.ingestion.topics import publish_log_to_topics
from roomtide.plans.registry.dimensions import build_dimensions, export_sensor_locations
from roomtide.plans.registry.relocation import merge_location_survey
from roomtide.session import settings
from roomtide.sources.tables import Tables
from tests.support.awkward import make_edge_case_tables
from tests.support.comparing import assert_matches_reference_sql
from tests.support.failing import fail_once
from tests.support.tables import collect_rows, read_output_table


def read_text_lines(folder: str) -> list[str]:
    files = sorted(Path(folder).glob("part-*"))
    return [line for file in files for line in file.read_text("utf-8").split("\n")[:-1]]


def make_log(*seconds_and_keys: tuple[int, str]) -> list[tuple]:
    lines = [
        f"2024-01-05 12:00:{second:02d}. {key} 20.5 2.7"
        for second, key in seconds_and_keys
    ]
    return list(enumerate(lines))


class TestPreparedLog:
    def test_output_is_sorted_by_time_without_data_loss(
        self, spark, awkward_dir, out_dir
    ):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            ts_by_line = dict(
                collect_rows(
                    prepare_log(spark, awkward_dir, out_dir=out_dir), "line", "ts"
                )
            )
        timestamps = [
            ts_by_line[line] for line in read_text_lines(f"{out_dir}/prepared_log")
        ]
        assert len(list(Path(out_dir).glob("prepared_log/part-*"))) > 1
        assert timestamps == sorted(timestamps)
        quarantine_df = read_output_table(spark, out_dir, "log_quarantine")
        assert (
            len(timestamps) + quarantine_df.count()
            == Tables(spark, awkward_dir).raw_log.count()
        )
        reasons = {reason for (reason,) in collect_rows(quarantine_df, "reason")}
        assert reasons == {"token_count", "empty_measurement", "bad_time"}

    def test_reprocessing_output_drops_no_lines(
        self, spark, awkward_dir, data_dir, out_dir
    ):
        expected = collect_rows(prepare_log(spark, awkward_dir, out_dir=out_dir))
        prepared_dir = data_dir(
            raw_log=enumerate(read_text_lines(f"{out_dir}/prepared_log"))
        )
        assert (
            collect_rows(prepare_log(spark, prepared_dir, out_dir=out_dir)) == expected
        )
        assert read_output_table(spark, out_dir, "log_quarantine").isEmpty()


def test_publish_appends_only_new_records(spark, data_dir, out_dir):
    def publish(*records: tuple[int, str]) -> list[tuple]:
        messages_df = publish_log_to_topics(
            spark, data_dir(raw_log=make_log(*records)), out_dir=out_dir
        )
        return [
            (topic, offset, int(line[17:19]))
            for topic, offset, line in collect_rows(messages_df)
        ]

    log = [(9, "1-0"), (5, "1-0"), (5, "1-0"), (7, "1-8"), (1, "junk")]
    expected = [("0", 0, 5), ("0", 1, 5), ("0", 2, 9), ("8", 0, 7)]
    assert publish(*log) == expected
    assert publish(*log) == expected
    assert publish(*log, (5, "1-0"), (2, "1-0")) == sorted(
        [*expected, ("0", 3, 2), ("0", 4, 5)]
    )
    unroutable_df = read_output_table(spark, out_dir, "unroutable_lines")
    assert collect_rows(unroutable_df, "line_no", "reason") == [(4, "malformed_key")]


def test_pipeline_resumes_after_each_stage_and_accounts_for_every_line(
    spark, awkward_dir, out_dir, monkeypatch
):
    for next_stage in [
        "publish_lines",
        "start_landing",
        "start_readings",
        "place_statistics",
    ]:
        fail_once(monkeypatch, chain, next_stage)
        with pytest.raises(InterruptedError):
            chain.raw_log_to_statistics(spark, awkward_dir, out_dir=out_dir)
    report_df = chain.raw_log_to_statistics(spark, awkward_dir, out_dir=out_dir)
    assert_matches_reference_sql(report_df, chain.raw_log_to_statistics, awkward_dir)

    sink_tables = ["log_quarantine", "unroutable_lines", "unsubscribed_messages"]
    sink_tables += ["line_quarantine", "readings"]
    counts = [read_output_table(spark, out_dir, name).count() for name in sink_tables]
    assert all(counts) and sum(counts) == Tables(spark, awkward_dir).raw_log.count()


class TestDimensions:
    def test_rerun_overwrites_all_outputs(self, spark, awkward_dir, data_dir, out_dir):
        build_dimensions(spark, awkward_dir, out_dir=out_dir)
        lines = [
            ("b", 1, "7 1 2"),
            ("a", 1, "7 3.5 ?"),
            ("a", 2, "0 1 1"),
            ("c", 1, "# none"),
        ]
        result_df = build_dimensions(
            spark, data_dir(location_lines=lines), out_dir=out_dir
        )
        ((municipality, privacy),) = collect_rows(result_df, "municipality", "privacy")

        registry = Tables(spark, out_dir)
        assert collect_rows(registry.sensors) == [(7, 1, 3.5, None)]
        assert collect_rows(registry.spaces, "space_id") == [(1,), (2,), (3,)]
        assert read_text_lines(f"{out_dir}/sensor_locations") == [
            f"1 7 3.5  {municipality} {privacy}"
        ]
        assert collect_rows(
            read_output_table(spark, out_dir, "location_quarantine"),
            "file_name",
            "reason",
        ) == [
            ("a", "id_out_of_range"),
            ("b", "repeated_id"),
            ("c", "malformed_line"),
        ]

    def test_random_assignments_are_uniform_and_deterministic_per_seed(
        self, spark, data_dir
    ):
        input_dir = data_dir(
            location_lines=[(f"{n}.txt", 1, f"{n} 0 0") for n in range(1, 7601)]
        )
        baseline, same_seed, other_seed = (
            collect_rows(build_dimensions(spark, input_dir, seed=n)) for n in (1, 1, 2)
        )
        assert baseline == same_seed != other_seed
        counts = Counter(row[-2:] for row in baseline)
        assert len(counts) == 2 * len(POSTCODES)
        assert all(count == pytest.approx(200, abs=60) for count in counts.values())


def test_location_export_overwrites_plain_text_output(
    spark, awkward_dir, data_dir, out_dir
):
    export_sensor_locations(spark, awkward_dir, out_dir=out_dir)
    input_dir = data_dir(
        sensors=[(7, 2, float("nan"), 12.0)], spaces=[(2, 1050, "privé")]
    )
    export_sensor_locations(spark, input_dir, out_dir=out_dir)
    assert read_text_lines(f"{out_dir}/sensor_locations") == ["2 7  12.0 1050 privé"]


def test_location_merge_is_idempotent(spark, awkward_dir, data_dir, out_dir):
    lines = make_edge_case_tables()["location_lines"]
    merged_dir = data_dir(location_lines=lines)
    merged_df = merge_location_survey(spark, awkward_dir, out_dir=merged_dir)
    outcomes = Counter(collect_rows(merged_df, "outcome"))
    sensor_rows = collect_rows(Tables(spark, merged_dir).sensors)
    not_in_survey_count = outcomes["removed",] + outcomes["unsurveyed",]
    assert len(outcomes) == 6
    assert len(sensor_rows) == outcomes.total() - outcomes["removed",]
    in_survey_count = outcomes.total() - not_in_survey_count
    assert (
        read_output_table(spark, merged_dir, "location_quarantine").count()
        == len(lines) - in_survey_count
    )
    assert not read_output_table(spark, merged_dir, "sensor_changes").isEmpty()

    merge_location_survey(spark, merged_dir, out_dir=out_dir)
    assert collect_rows(Tables(spark, out_dir).sensors) == sensor_rows
    assert read_output_table(spark, out_dir, "sensor_changes").isEmpty()
