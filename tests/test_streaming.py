"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roomtide.sources import schemas
from roomtide.sources.tables import Tables
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming import (
    dashboards,
    deduplication,
    frequency,
    landing,
    lateness,
    live_dashboard,
    movement,
    preview,
    reception,
    silence,
    spikes,
    switches,
    trailing,
)
from roomtide.streaming.job import StreamJob
from tests.support.awkward import make_edge_case_tables
from tests.support.comparing import assert_matches_reference_sql, select
from tests.support.failing import fail_once
from tests.support.tables import (
    COLUMNS,
    at,
    reading,
    collect_rows,
    read_output_table,
    write_rows,
)

ARRIVAL = {
    "readings": "arrived_at",
    "landed_lines": "landed_at",
    "topic_messages": "sent_at",
}


class ManualFeed:
    """Test harness that feeds a streaming job one batch at a time, restarting it for each."""

    def __init__(self, spark, folder: Path, table: str, start):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.start = start
        self.out_dir = str(folder / "out")
        self.batches = 0

    def send(self, rows, closing: bool = False) -> StreamJob:
        write_rows(self.folder / "feed" / f"{self.batches}.parquet", self.table, rows)
        self.batches += 1
        return self.run(closing)

    def run(self, closing: bool = False) -> StreamJob:
        job = StreamJob(self.spark, self.out_dir, every=None)
        if closing:
            job.close()
        reader = self.spark.readStream.schema(getattr(schemas, self.table.upper()))
        self.start(job, reader.parquet(str(self.folder / "feed")))
        job.wait()
        return job

    def forget_last_commits(self) -> None:
        """Simulate a crash between writing the last batch and committing it to the checkpoint."""
        for commits_dir in Path(self.out_dir).glob("checkpoints/*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def hand_fed(spark, tmp_path):
    return partial(ManualFeed, spark, tmp_path)


@pytest.fixture
def one_space(spark, data_dir):
    return Tables(
        spark, data_dir(sensors=[(1, 5, None, None), (2, 5, None, None)])
    ).sensors


def split_batches_within_ties(table: str) -> list[list[tuple]]:
    """Split the edge-case rows into three batches, with tied arrival times across each boundary."""
    arrival_idx = list(COLUMNS[table]).index(ARRIVAL[table])
    rows = sorted(make_edge_case_tables()[table], key=lambda row: row[arrival_idx])
    tie_indices = [
        n
        for n in range(8, len(rows) - 8)
        if rows[n - 8][arrival_idx] == rows[n + 8][arrival_idx]
    ]
    bounds = [
        0,
        tie_indices[len(tie_indices) // 2],
        tie_indices[len(tie_indices) * 9 // 10],
        len(rows),
    ]
    return [rows[start:end] for start, end in pairwise(bounds)]


def run_with_disruptions(feed: ManualFeed) -> StreamJob:
    first_batch, second_batch, last_batch = split_batches_within_ties(feed.table)
    feed.send(first_batch)
    feed.send(second_batch)
    feed.forget_last_commits()
    feed.run()
    return feed.send(last_batch, closing=True)


@pytest.mark.parametrize(
    ("module", "output", "table", "registry"),
    [
        (dashboards, "current_readings", "readings", ["sensors"]),
        (dashboards, "slot_labels", "landed_lines", ["sensors"]),
        (dashboards, "municipality_statistics", "readings", ["sensors", "spaces"]),
        (frequency, "frequent_values", "topic_messages", []),
        (lateness, "late_readings", "readings", []),
        (movement, "movement_light_pairs", "readings", []),
        (movement, "occupancy_sessions", "readings", ["sensors"]),
        (silence, "silent_space_alerts", "readings", ["sensors"]),
        (switches, "day_night_switches", "readings", []),
        (trailing, "trailing_statistics", "readings", ["sensors"]),
    ],
)
def test_output_is_unaffected_by_split_timestamps_and_batch_retry(
    spark, awkward_dir, hand_fed, module, output, table, registry
):
    lookups = {name: getattr(Tables(spark, awkward_dir), name) for name in registry}
    job = run_with_disruptions(
        hand_fed(table, partial(getattr(module, f"start_{output}"), **lookups))
    )
    assert_matches_reference_sql(
        job.read(output), getattr(module, f"stream_{output}"), awkward_dir
    )


@pytest.mark.parametrize(
    ("start", "output", "table", "query"),
    [
        (preview.start_preview, "preview", "landed_lines", preview.batch_preview),
        (
            landing.start_landing,
            "landing",
            "topic_messages",
            landing.land_topic_messages,
        ),
        (
            reception.start_timeslots,
            "timeslots",
            "landed_lines",
            reception.ingest_timeslots,
        ),
        (
            frequency.start_snapshot_history,
            "snapshots",
            "landed_lines",
            frequency.frequent_temperature_snapshots,
        ),
    ],
)
def test_ingestion_handles_split_timestamps_and_batch_retry(
    awkward_dir, hand_fed, start, output, table, query
):
    assert_matches_reference_sql(
        run_with_disruptions(hand_fed(table, start)).read(output), query, awkward_dir
    )


def test_deduplication_handles_split_timestamps_and_batch_retry(awkward_dir, hand_fed):
    job = run_with_disruptions(
        hand_fed("topic_messages", deduplication.start_deduplication)
    )
    payload_bytes = F.length("payload").alias("payload_bytes")
    deduped_df = job.read("unique_messages").select(
        "topic", "msg_offset", "sent_at", payload_bytes
    )
    assert_matches_reference_sql(
        deduped_df, deduplication.stream_deduplicate_messages, awkward_dir
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (dashboards.stream_current_readings, "readings"),
        (reception.receive_into_three_tables, "landed_lines"),
        (live_dashboard.topics_to_live_dashboard, "topic_messages"),
    ],
)
def test_second_replay_ingests_new_rows(
    spark, awkward_dir, data_dir, out_dir, query, table
):
    initial_dir = data_dir(
        **make_edge_case_tables() | {table: split_batches_within_ties(table)[0]}
    )
    query(spark, initial_dir, out_dir=out_dir)
    assert_matches_reference_sql(
        query(spark, awkward_dir, out_dir=out_dir), query, awkward_dir
    )


class TestClosing:
    def test_closed_job_rejects_new_input(self, hand_fed, one_space):
        feed = hand_fed(
            "readings", partial(movement.start_occupancy_sessions, sensors=one_space)
        )
        feed.send([reading("1-3", 1.0)], closing=True)
        assert feed.run().read("occupancy_sessions").count() == 1
        with pytest.raises(StreamingQueryException, match="was closed"):
            feed.send([reading("1-3", 1.0, at(hours=5))])

    def test_raises_on_rows_behind_watermark(self, hand_fed, one_space):
        feed = hand_fed(
            "readings", partial(movement.start_occupancy_sessions, sensors=one_space)
        )
        feed.send([reading("1-3", 1.0)])
        with pytest.raises(RuntimeError, match="out of arrival order"):
            feed.send([reading("1-3", 1.0, at(hours=-5))])

    def test_closed_replay_rejects_new_source_rows(self, spark, data_dir, out_dir):
        readings = [reading("1-0", 20.0)]
        for _ in range(2):
            spikes.stream_spike_alerts(
                spark, data_dir(readings=readings), out_dir=out_dir
            )
        with pytest.raises(RuntimeError, match="was closed"):
            spikes.stream_spike_alerts(
                spark, data_dir(readings=readings * 2), out_dir=out_dir
            )


@pytest.mark.parametrize(
    "query",
    [
        dashboards.stream_municipality_statistics,
        frequency.frequent_temperature_snapshots,
        frequency.stream_frequent_values,
        movement.stream_movement_light_pairs,
        movement.stream_occupancy_sessions,
        reception.receive_into_three_tables,
    ],
)
def test_handles_pre_epoch_timestamps(spark, data_dir, query):
    ts = datetime(1969, 7, 20, 20, 17)
    values = [("1-0", value) for value in [20.0] * 40 + [*range(8)]] + [
        ("1-2", 5.0),
        ("1-3", 1.0),
    ]
    records = [(key[-1], f"{ts}. {key} {value} 2.7") for key, value in values]
    input_dir = data_dir(
        readings=[reading(key, value, ts) for key, value in values],
        landed_lines=[("a", 1, ts, " ".join(record)) for record in records],
        topic_messages=[
            (n, topic, ts, text.encode()) for n, (topic, text) in enumerate(records)
        ],
        sensors=[(1, 5, None, None)],
        spaces=[(5, 1000, "public")],
    )
    assert assert_matches_reference_sql(query(spark, input_dir), query, input_dir)


def test_reception_reads_source_once_and_assigns_unique_ids(event_log, tmp_path):
    lines = [("a", 1, at(), "0 2024-01-05 12:00:00. 1-0 20 2.7")] * 5000
    spark, tag = event_log.new_session()
    feed = ManualFeed(spark, tmp_path, "landed_lines", reception.start_reception)
    feed.send(lines)
    job = feed.send(lines)
    assert 2 * len(lines) <= event_log.rows_read(tag) < 2.1 * len(lines)
    assert job.read("statistics").select("reading_id").distinct().count() == 2 * len(
        lines
    )


class TestSpikes:
    @staticmethod
    def assert_equals_walking_each_series(result_df, input_dir):
        ewma_by_sensor, expected = {}, []
        for reading_id, sensor_id, ts, value in select(
            input_dir,
            """SELECT reading_id, sensor_id, ts, measurement FROM temperatures
            ORDER BY arrived_at, ts, reading_id""",
        ):
            ewma = ewma_by_sensor.setdefault(sensor_id, value)
            if abs(value - ewma) > 8.000001:
                expected.append(
                    (reading_id, sensor_id, ts, value, pytest.approx(ewma, abs=1e-9))
                )
            ewma_by_sensor[sensor_id] = 0.875 * ewma + 0.125 * value
        assert expected and collect_rows(result_df) == sorted(expected)

    @pytest.mark.parametrize("folder", ["awkward_dir", "training_dir"])
    def test_replay_matches_sequential_ewma(self, spark, request, folder):
        input_dir = request.getfixturevalue(folder)
        self.assert_equals_walking_each_series(
            spikes.stream_spike_alerts(spark, input_dir), input_dir
        )

    def test_handles_split_timestamps_and_batch_retry(self, awkward_dir, hand_fed):
        job = run_with_disruptions(hand_fed("readings", spikes.start_spike_alerts))
        self.assert_equals_walking_each_series(job.read("spike_alerts"), awkward_dir)


@pytest.mark.parametrize(
    ("query", "on_call"),
    [
        (lateness.stream_late_readings, 2),
        (reception.receive_into_three_tables, 3),
        (live_dashboard.topics_to_live_dashboard, 2),
        (silence.stream_silent_space_alerts, 2),
        (trailing.stream_trailing_statistics, 5),
    ],
)
def test_replay_recovers_from_failure_between_writes(
    spark, awkward_dir, out_dir, monkeypatch, query, on_call
):
    fail_once(monkeypatch, VersionedTable, "replace", on_call)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        query(spark, awkward_dir, out_dir=out_dir)
    assert not spark.streams.active
    assert_matches_reference_sql(
        query(spark, awkward_dir, out_dir=out_dir), query, awkward_dir
    )


def test_ingestion_is_idempotent_and_row_counts_reconcile(spark, awkward_dir, out_dir):
    reception.ingest_readings(spark, awkward_dir, out_dir=out_dir)
    valid_df = reception.ingest_readings(spark, awkward_dir, out_dir=out_dir)
    quarantined_df = read_output_table(spark, out_dir, "line_quarantine")
    assert (
        valid_df.count() + quarantined_df.count()
        == Tables(spark, awkward_dir).landed_lines.count()
    )
    assert {reason for (reason,) in collect_rows(quarantined_df, "reason")} == {
        "token_count",
        "bad_type",
        "bad_time",
        "bad_measurement",
        "bad_voltage",
    }
    assert len(list(Path(out_dir).glob("checkpoints/readings/commits/[0-9]*"))) == 3


class TestLanding:
    def test_files_are_single_topic_and_immutable(self, hand_fed):
        feed = hand_fed("topic_messages", landing.start_landing)

        def read_landed_files():
            return {
                path: path.read_text()
                for path in Path(feed.out_dir).glob("landing/*/*/*.txt")
            }

        feed.send([(0, "0", at(), b"a b c d e f"), (0, "1", at(), b"a  c d ")])
        files_before = read_landed_files()
        feed.send([(1, "0", at(), b"1 2 3 4 5")])
        assert files_before.items() < read_landed_files().items()
        assert sorted(read_landed_files().values()) == [
            "0 1 2 3 4 5\n",
            "0 a b c d e\n",
            "1 a  c d \n",
        ]

    def test_invalid_messages_are_quarantined_with_reason(self, hand_fed):
        # These corrupted payloads are synthetic test data.
        payloads = [None, b"\xed\xa0\x80 2 3 4 5", b"1 2 3 4 5 \r", b"1 2 3 4"]
        messages = [
            (offset, "2", at(), payload) for offset, payload in enumerate(payloads)
        ]
        messages.append((0, "9", at(), None))
        job = hand_fed("topic_messages", landing.start_landing).send(messages)
        expected_reasons = ["null_payload", "invalid_utf8", "line_break", "token_count"]
        quarantined_df = job.read("message_quarantine")
        assert collect_rows(quarantined_df, "msg_offset", "reason") == [
            *enumerate(expected_reasons)
        ]

    def test_consumers_of_different_sensor_types_share_landing_dir(
        self, spark, tmp_path
    ):
        messages = [(0, topic, at(), b"1 2 3 4 5") for topic in "012"]
        for sensor_type in (0, 2):
            start = partial(
                landing.start_landing,
                sensor_types=[sensor_type],
                folder=f"{tmp_path}/shared",
            )
            job = ManualFeed(
                spark, tmp_path / str(sensor_type), "topic_messages", start
            ).send(messages)
        assert collect_rows(job.read("landing"), "line") == [
            ("0 1 2 3 4 5",),
            ("2 1 2 3 4 5",),
        ]

    def test_lands_only_selected_sensor_types(self, spark, awkward_dir):
        landed_df = landing.land_topic_messages(spark, awkward_dir, sensor_types=[1, 3])
        assert set(collect_rows(landed_df, "topic")) == {("1",), ("3",)}

    @pytest.mark.parametrize("sensor_types", [[4], [0, -1], []])
    def test_rejects_invalid_sensor_types(self, spark, awkward_dir, sensor_types):
        with pytest.raises(ValueError, match="sensor types"):
            landing.land_topic_messages(spark, awkward_dir, sensor_types=sensor_types)


def test_removes_duplicates_after_restart_and_batch_retry(hand_fed):
    feed = hand_fed("topic_messages", deduplication.start_deduplication)
    feed.send([(7, "0", at(), b"a")])
    feed.send([(5, "0", at(seconds=1), b"a"), (6, "0", at(), b"a")])
    feed.forget_last_commits()
    feed.run()
    expected = [
        (6, "0", at(), b"a"),
        (8, "1", at(days=900), b"a"),
        (9, "0", at(days=-1), b"0"),
    ]
    job = feed.send([(8, "0", at(days=900), b"a"), *expected[1:]], closing=True)
    assert collect_rows(job.read("unique_messages")) == expected


def test_silence_alert_is_stored_while_open_and_closes_when_readings_resume(
    hand_fed, one_space
):
    feed = hand_fed(
        "readings", partial(silence.start_silent_space_alerts, sensors=one_space)
    )

    def send_and_get_alerts(key: str, **since_noon: float) -> list[tuple]:
        job = feed.send([reading(key, None, at(**since_noon))])
        return collect_rows(job.read("silent_space_alerts"))

    assert send_and_get_alerts("1-0") == []
    assert send_and_get_alerts("junk", hours=1) == []
    assert send_and_get_alerts("junk", hours=1, seconds=1) == [
        (5, at(), at(hours=1), None)
    ]
    assert send_and_get_alerts("2-3", days=40) == [(5, at(), at(hours=1), at(days=40))]


def test_session_stays_open_across_restart_at_exact_gap_duration(hand_fed, one_space):
    feed = hand_fed(
        "readings", partial(movement.start_occupancy_sessions, sensors=one_space)
    )
    assert feed.send([reading("1-3", 1.0)]).read("occupancy_sessions").isEmpty()
    after_gap = at(hours=1, microseconds=1)
    late_reading = reading(
        "1-3", 1.0, at(minutes=45), arrived_at=at(minutes=55, seconds=1)
    )
    second_batch = [
        reading("2-3", 1.0, at(minutes=30)),
        late_reading,
        reading("2-3", 1.0, after_gap),
    ]
    job = feed.send(second_batch, closing=True)
    assert collect_rows(job.read("occupancy_sessions")) == [
        (5, at(), at(minutes=30), 2, 2),
        (5, after_gap, after_gap, 1, 1),
    ]
    assert collect_rows(job.read("set_aside"), "ts") == [(at(minutes=45),)]


def test_trailing_statistics_update_per_batch_and_evict_expired_readings(
    hand_fed, one_space
):
    feed = hand_fed(
        "readings", partial(trailing.start_trailing_statistics, sensors=one_space)
    )

    def send_and_get_stats(*readings: dict) -> list[tuple]:
        stats_df = feed.send(readings).read("trailing_statistics")
        return collect_rows(stats_df, "as_of", "reading_count", "min_value")

    now = at(hours=24, minutes=10)
    first_batch = reading("1-0", 5.0, at(minutes=10)), reading("1-0", 9.0, at(hours=3))
    assert send_and_get_stats(*first_batch) == [(at(hours=3), 2, 5.0)]
    assert send_and_get_stats(reading("junk", None, now)) == [(now, 1, 9.0)]
    assert send_and_get_stats(reading("2-0", 7.0, at(minutes=11), arrived_at=now)) == [
        (now, 2, 7.0)
    ]
    assert send_and_get_stats(reading("junk", None, at(days=3))) == []
    state = trailing.TrailingStatistics(feed.run(), one_space, timedelta(days=1))
    assert state.readings.read().isEmpty()


def test_bursts_are_checked_per_batch_and_snapshots_skip_batches_without_temperatures(
    spark, data_dir
):
    batches = {0: [20.0] * 8 + [21.0, 22.0], 30: [20.0] * 7 + [23.0, 24.0]}
    lines = [
        (
            "a",
            1,
            at(seconds=second),
            f"0 2024-01-05 11:00:{second:02d}. 1-0 {value} 2.7",
        )
        for second, values in batches.items()
        for value in values
    ]
    lines.append(("b", 1, at(seconds=60), "1 2024-01-05 11:01:00. 1-1 50 2.7"))
    history_df = frequency.frequent_temperature_snapshots(
        spark, data_dir(landed_lines=lines)
    )
    snapshots = defaultdict(list)
    for batch_start, *entry in collect_rows(
        history_df, "batch_start", "frequency_rank", "frequency"
    ):
        snapshots[batch_start].append(tuple(entry))
    assert snapshots == {
        at(): [(1, 8 / 10)],
        at(seconds=30): [(1, 8 / 19), (2, 7 / 19)],
    }


def test_query_failure_stops_all_queries_in_job(spark, out_dir):
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", 10).load()
    job = StreamJob(spark, out_dir, every=timedelta(milliseconds=100))
    job.append("sound", rate_df)
    job.append("broken", rate_df.filter(F.assert_true(F.col("value") < 0).isNull()))
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not spark.streams.active
