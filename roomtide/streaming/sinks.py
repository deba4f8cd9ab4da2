"""Idempotent streaming sinks: processing a batch twice produces the same table."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame

from roomtide.functions.clock import utc_date
from roomtide.operators.parsing import filter_rejected
from roomtide.sources.folders import Folder
from roomtide.sources.schemas import DATE_FOLDER
from roomtide.sources.scratch import cached
from roomtide.sources.tables import (
    append_batch,
    conform_to_schema,
    read_batches,
    table_path,
    write_table,
)
from roomtide.sources.versioned import VersionedTable
from roomtide.streaming.job import StreamJob

type BatchWriter = Callable[[DataFrame, int], None]


def has_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed, based on the table's ``batch_id`` property."""
    return table.properties.get("batch_id", -1) >= batch_id


def _drain_batch(batch_df: DataFrame) -> None:
    """Read and discard a retried batch. Stateful operators only commit state if it is read."""
    batch_df.write.format("noop").mode("append").save()


def make_append_writer(job: StreamJob, name: str, schema: str) -> BatchWriter:
    """Return a writer that appends each batch to the job's table ``name`` exactly once."""
    path = table_path(job.out_dir, name)
    job.expose(name, lambda: read_batches(job.spark, path, schema))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not append_batch(conform_to_schema(batch_df, schema), path, batch_id):
            _drain_batch(batch_df)

    return write_batch


def make_date_partitioned_writer(
    job: StreamJob,
    name: str,
    schema: str,
    transform: Callable[[DataFrame, int], DataFrame],
) -> BatchWriter:
    """Return a writer that transforms and appends each batch, partitioned by UTC date of ``ts``."""
    path = table_path(job.out_dir, name)
    job.expose(name, lambda: read_batches(job.spark, path, schema))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = conform_to_schema(transform(batch_df, batch_id), schema).withColumn(
            DATE_FOLDER, utc_date("ts")
        )
        append_batch(output_df, path, batch_id, DATE_FOLDER)

    return write_batch


def make_quarantine_writer(
    job: StreamJob, name: str, source_df: DataFrame
) -> BatchWriter:
    """Return a writer that appends rejected rows with their source columns and rejection reason."""
    append = make_append_writer(
        job, name, f"{source_df.schema.toNullable().toDDL()}, reason STRING"
    )
    return lambda validated_df, batch_id: append(
        filter_rejected(validated_df, *source_df.columns), batch_id
    )


def make_provisional_writer(job: StreamJob, name: str, schema: str) -> BatchWriter:
    """Return a writer that publishes results immediately, though the next batch may revise some.

    Rows marked ``is_open`` overwrite the previously open rows. All other rows are appended.
    """
    table_dir = Folder(job.spark, table_path(job.out_dir, name))
    job.expose(name, lambda: read_batches(job.spark, table_dir.path, schema))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = table_dir.new_draft()
        batch_dir = table_dir / f"batch={batch_id}"
        write_table(
            conform_to_schema(batch_df, f"{schema}, is_open BOOLEAN"),
            staging_dir.path,
            "is_open",
        )
        if not batch_dir.exists():
            (staging_dir / "is_open=false").create().move_to(batch_dir)
        (staging_dir / "is_open=true").create().swap_for(table_dir / "batch=open")
        staging_dir.remove()

    return write_batch


def fan_out(
    job: StreamJob, name: str, stream_df: DataFrame, *writers: BatchWriter
) -> None:
    """Start a query that computes each batch once and passes it to all writers concurrently."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        inherit_query_context = inheritable_thread_target(batch_df.sparkSession)
        with cached(batch_df), ThreadPoolExecutor(len(writers)) as pool:
            calls = [
                (copy_context().run, inherit_query_context(writer))
                for writer in writers
            ]
            for future in [pool.submit(*call, batch_df, batch_id) for call in calls]:
                future.result()

    job.for_each_batch(name, stream_df, process_batch)


def start_upsert(
    job: StreamJob,
    name: str,
    agg_df: DataFrame,
    keys: list[str],
    partition: Column | None = None,
) -> None:
    """Start upserting the changed rows of a streaming aggregate into the table ``name``."""
    table = VersionedTable(job.spark, f"{job.out_dir}/{name}", agg_df.schema, partition)
    job.expose(name, table.read)
    job.for_each_batch(
        name,
        agg_df,
        lambda updates_df, _: table.upsert(updates_df, keys),
        mode="update",
    )


def start_stateful_batches(
    job: StreamJob,
    name: str,
    stream_df: DataFrame,
    step: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    write: BatchWriter,
    mode: str = "append",
    tuning: Mapping[str, str] | None = None,
) -> None:
    """Start running a batch computation over a stream, backed by a small state table.

    ``step`` receives the union of a batch and the previous state rows, and returns its results and
    the new state rows. Unlike per-key state, this lets a hot key be split across many tasks.
    The state is committed with the batch id after the results are written, so a restart never
    reprocesses a batch with the wrong state.
    """
    path = f"{job.out_dir}/checkpoints/{name}-memory"
    state_table = VersionedTable(job.spark, path, stream_df.schema, versions_kept=1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(state_table, batch_id):
            _drain_batch(batch_df)
            return
        results_df, state_df = step(batch_df.unionByName(state_table.read()))
        write(results_df, batch_id)
        state_table.replace(state_df, batch_id=batch_id)

    job.for_each_batch(name, stream_df, process_batch, mode, tuning)
