"""Spark session setup and temporary configuration overrides."""

import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Approximate input limit per task for one streaming micro-batch.
BATCH_BYTES_PER_TASK = 64 * 1024 * 1024


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("roomtide")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(overrides or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode, as in tests."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot choose it.

    A cluster may still be scaling up, so there the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cores if is_local(spark) else max(cores, shuffle_partitions)


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit for one micro-batch. A larger backlog takes several batches."""
    return task_count(spark) * BATCH_BYTES_PER_TASK


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def runs_in_tasks[Function: Callable](function: Function) -> Function:
    """Register the function's module to pickle by value, so executors do not need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
