"""Tests for invariants that every job in the catalog must satisfy."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from roomtide.catalog import JOBS
from roomtide.sql_twins import get_reference_sql
from tests.support.comparing import assert_same_rows, run_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def started(request, event_log):
    """Run the selected cases concurrently, since a job on small tables uses only one core."""

    def run_job(name: str, input_dir: str) -> tuple[pa.Table, str]:
        session, tag = event_log.new_session()
        return JOBS[name](session, input_dir).toArrow(), tag

    selected = [
        item for item in request.session.items if "started" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
            for name, tables in dict.fromkeys(cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql(request, started, name, tables):
    rows, _ = started[name, tables].result()
    assert_same_rows(
        rows, run_sql(get_reference_sql(JOBS[name]), request.getfixturevalue(tables))
    )


@pytest.mark.parametrize("tables", ["awkward_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_returns_rows_without_unscalable_operators(started, event_log, name, tables):
    rows, tag = started[name, tables].result()
    plan_nodes = event_log.steps(tag)
    assert rows.num_rows > 0
    assert any(
        node.startswith("FileScan") and "/awkward" in node for node in plan_nodes
    )
    assert list(filter(UNSCALABLE_OPERATORS.match, plan_nodes)) == []


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_runs_on_empty_tables(started, name, tables):
    rows, _ = started[name, tables].result()
    assert rows.num_rows == (100_000 if name == "unassigned_sensor_ids" else 0)


def test_every_job_is_documented():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in job_docs] == []
