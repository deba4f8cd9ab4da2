"""Entry points for streaming jobs on live sources. Each function returns the running job.

With ``once``, a job processes the available input and terminates, which suits scheduled runs.
``close`` does the same and then signals the permanent end of the stream, flushing open windows and
sessions. A job that had any rejects all further input.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from roomtide.arguments import validate_choices
from roomtide.domain import BATCH_INTERVAL, SENSOR_TYPES
from roomtide.session import max_batch_bytes
from roomtide.sources import kafka, schemas
from roomtide.sources.tables import Tables, conform_to_schema, table_path
from roomtide.sources.text_files import read_landing_stream
from roomtide.streaming.dashboards import (
    start_current_readings,
    start_municipality_statistics,
    start_slot_labels,
)
from roomtide.streaming.deduplication import start_deduplication
from roomtide.streaming.frequency import start_frequent_values, start_snapshot_history
from roomtide.streaming.job import StreamJob
from roomtide.streaming.landing import start_landing
from roomtide.streaming.lateness import start_late_readings
from roomtide.streaming.movement import (
    start_movement_light_pairs,
    start_occupancy_sessions,
)
from roomtide.streaming.preview import start_console_preview, start_preview
from roomtide.streaming.reception import (
    start_readings,
    start_reception,
    start_timeslots,
)
from roomtide.streaming.silence import start_silent_space_alerts
from roomtide.streaming.spikes import start_spike_alerts
from roomtide.streaming.switches import start_day_night_switches
from roomtide.streaming.trailing import start_trailing_statistics


def _start_job(
    start_fns: Mapping[str, Callable[[StreamJob, DataFrame], None]],
    job_name: str,
    stream: DataFrame,
    out_dir: str,
    once: bool,
    close: bool,
) -> StreamJob:
    validate_choices("job", [job_name], list(start_fns))
    job = StreamJob(
        stream.sparkSession, out_dir, every=None if once or close else BATCH_INTERVAL
    )
    if close:
        start_fns[job_name](job, stream)
        job.wait()
        job.close()
    start_fns[job_name](job, stream)
    return job


def follow_topics(
    spark: SparkSession,
    servers: str,
    out_dir: str,
    *,
    job: str = "landing",
    sensor_types: Sequence[int] = SENSOR_TYPES,
    landing_dir: str | None = None,
    once: bool = False,
    close: bool = False,
) -> StreamJob:
    """Run a job on the Kafka topics.

    The jobs are landing, deduplication and frequent_values. Consumers of different sensor types
    each need their own ``out_dir`` but can share a ``landing_dir``.
    """
    start_fns = {
        "landing": lambda *args: start_landing(*args, sensor_types, landing_dir),
        "deduplication": start_deduplication,
        "frequent_values": start_frequent_values,
    }
    messages = kafka.subscribe(spark, servers, sensor_types)
    return _start_job(start_fns, job, messages, out_dir, once, close)


def follow_landing(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    *,
    job: str = "reception",
    registry_dir: str | None = None,
    once: bool = False,
    close: bool = False,
) -> StreamJob:
    """Run a job on the text files arriving in a landing directory.

    The jobs are reception, readings, timeslots, snapshots, preview, console and slot_labels. The
    last one requires the sensors table in ``registry_dir``, which defaults to ``out_dir``.
    """
    registry = Tables(spark, registry_dir or out_dir)
    start_fns = {
        "reception": start_reception,
        "readings": start_readings,
        "timeslots": start_timeslots,
        "snapshots": start_snapshot_history,
        "preview": start_preview,
        "console": start_console_preview,
        "slot_labels": lambda *args: start_slot_labels(*args, registry.sensors),
    }
    return _start_job(
        start_fns, job, read_landing_stream(spark, folder), out_dir, once, close
    )


def follow_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    job: str,
    *,
    once: bool = False,
    close: bool = False,
) -> StreamJob:
    """Run a job on the rows appended to the readings table in ``data_dir``.

    The jobs are current_readings, trailing_statistics, municipality_statistics,
    occupancy_sessions, movement_light_pairs, late_readings, day_night_switches, spike_alerts and
    silent_space_alerts. Files are read oldest first, so a backlog that spans several batches must
    have been written in arrival order. Otherwise, use the corresponding replay job.
    """
    tables = Tables(spark, data_dir)
    start_fns = {
        "current_readings": lambda *args: start_current_readings(*args, tables.sensors),
        "trailing_statistics": lambda *args: start_trailing_statistics(
            *args, tables.sensors
        ),
        "municipality_statistics": lambda *args: start_municipality_statistics(
            *args, tables.sensors, tables.spaces
        ),
        "occupancy_sessions": lambda *args: start_occupancy_sessions(
            *args, tables.sensors
        ),
        "movement_light_pairs": start_movement_light_pairs,
        "late_readings": start_late_readings,
        "day_night_switches": start_day_night_switches,
        "spike_alerts": start_spike_alerts,
        "silent_space_alerts": lambda *args: start_silent_space_alerts(
            *args, tables.sensors
        ),
    }
    partitioned_schema = f"{schemas.READINGS}, batch INT, {schemas.DATE_FOLDER} DATE"
    reader = spark.readStream.schema(partitioned_schema).option(
        "maxBytesPerTrigger", max_batch_bytes(spark)
    )
    readings = conform_to_schema(
        reader.parquet(table_path(data_dir, "readings")), schemas.READINGS
    )
    return _start_job(start_fns, job, readings, out_dir, once, close)
