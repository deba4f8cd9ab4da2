"""Helpers for writing small test tables with the same schemas as the stored tables."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TIME = pa.timestamp("us")
COLUMNS = {
    "readings": {
        "reading_id": pa.int64(),
        "sensor_type": pa.int32(),
        "ts": _TIME,
        "sensor_key": pa.string(),
        "measurement": pa.float64(),
        "voltage": pa.float64(),
        "arrived_at": _TIME,
    },
    "raw_log": {"line_no": pa.int64(), "line": pa.string()},
    "topic_messages": {
        "msg_offset": pa.int64(),
        "topic": pa.string(),
        "sent_at": _TIME,
        "payload": pa.binary(),
    },
    "landed_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "landed_at": _TIME,
        "line": pa.string(),
    },
    "location_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
    },
    "sensors": {
        "sensor_id": pa.int64(),
        "space_id": pa.int64(),
        "x": pa.float64(),
        "y": pa.float64(),
    },
    "spaces": {
        "space_id": pa.int64(),
        "municipality": pa.int32(),
        "privacy": pa.string(),
    },
    "health_checks": {
        "check_id": pa.int64(),
        "sensor_id": pa.int64(),
        "checked_at": _TIME,
        "load_voltage": pa.float64(),
        "retries": pa.int32(),
        "test_error": pa.float64(),
    },
    "maintenance_log": {
        "entry_id": pa.int64(),
        "sensor_id": pa.int64(),
        "happened_at": _TIME,
        "kind": pa.string(),
    },
}

NOON = datetime(2024, 1, 5, 12)


def at(**offset: float) -> datetime:
    """Return ``NOON`` (Friday 2024-01-05 12:00) shifted by the given ``timedelta`` arguments."""
    return NOON + timedelta(**offset)


def reading(
    key: str, value: float | None, ts: datetime = NOON, **overrides: object
) -> dict:
    """Build a reading. By default it arrives at ``ts`` and takes its sensor type from ``key``."""
    sensor_type = int(key[-1]) if key[-1:].isdigit() else 0
    defaults = {"sensor_type": sensor_type, "voltage": 2.7, "arrived_at": ts}
    return {"sensor_key": key, "measurement": value, "ts": ts} | defaults | overrides


def write_rows(path: Path, table_name: str, rows: Iterable[tuple | dict]) -> None:
    """Write tuples or dicts as one Parquet file. Readings without an id are numbered from 1."""
    columns = COLUMNS[table_name]
    records = [
        {"reading_id": row_number}
        | (row if isinstance(row, dict) else dict(zip(columns, row)))
        for row_number, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are empty."""
    for table_name in COLUMNS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def read_output_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a job's output table directly from Parquet, bypassing the library's readers."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns (all by default) as sorted tuples, nulls first, with naive UTC timestamps."""

    def strip_timezone(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    records = df.select(*columns or df.columns).toArrow().to_pylist()
    rows = [tuple(map(strip_timezone, record.values())) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
