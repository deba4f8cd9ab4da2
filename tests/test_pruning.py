"""Test that last-day reports prune older date partitions from tables written by jobs."""

import pytest

from roomtide.catalog import JOBS
from tests.support.comparing import assert_same_rows
from tests.support.tables import at, reading, write_rows, write_tables

DAYS, PER_DAY = 40, 240
REGISTRY = {
    "sensors": [(1, 5, 0.0, 0.0), (2, 5, 1.0, 1.0)],
    "spaces": [(5, 1000, "public")],
}


@pytest.fixture(scope="module")
def flat_dir(tmp_path_factory) -> str:
    """Write a long, unpartitioned history whose latest day has only a humidity reading."""
    timestamps = [at(days=i / PER_DAY) for i in range(DAYS * PER_DAY)]
    readings = [reading("1-0", 15.0 + i % 9, ts) for i, ts in enumerate(timestamps)]
    readings.append(reading("1-1", 50.0, at(days=DAYS, hours=13)))
    line_template = (
        "{sensor_type} {ts:%Y-%m-%d %H:%M:%S.%f} {sensor_key} {measurement} {voltage}"
    )
    lines = [("a", 1, row["ts"], line_template.format(**row)) for row in readings]
    input_dir = tmp_path_factory.mktemp("flat")
    return write_tables(input_dir, readings=readings, landed_lines=lines, **REGISTRY)


@pytest.fixture(scope="module", params=["compact_readings", "ingest_readings"])
def written_dir(request, spark, flat_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("written")
    JOBS[request.param](spark, flat_dir, out_dir=str(output_dir))
    for table_name, rows in REGISTRY.items():
        write_rows(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("sensor_statistics", {"periods": [1]}),
        ("classify_timeslots", {"periods": [1]}),
        ("warmest_and_coldest_spaces", {"days": 1}),
        ("floor_heatmap", {}),
    ],
)
def test_single_day_report_prunes_older_partitions(
    spark, event_log, flat_dir, written_dir, name, options
):
    session, tag = event_log.new_session()
    report_df = JOBS[name](session, written_dir, **options)
    assert assert_same_rows(report_df, JOBS[name](spark, flat_dir, **options))
    assert 0 < event_log.rows_read(tag) < 5 * PER_DAY
