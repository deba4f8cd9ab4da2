"""Helpers for processing Arrow batches with NumPy in Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Process text in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(*pair) for pair in zip(columns, schema.types, strict=True)]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition and convert the columns it yields to the schema's types."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    text: Column, func: Callable[[Iterator[list[str]]], Iterable[Columns]], schema: str
) -> Column:
    """Compute a struct from a non-null text column without sending other columns to Python.

    ``func`` receives batches of strings and yields the struct's field arrays for each batch.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_structs(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = slice_text_batches(
            pa.record_batch({"text": column}) for column in columns
        )
        for fields in func(to_strings(batch["text"]) for batch in slices):
            yield _to_record_batch(fields, arrow_schema).to_struct_array()

    return F.arrow_udf(compute_structs, spark_schema)(text)


class _CodeShippingWrapper:
    """Serialize a value and its class definition with cloudpickle. Unpickles as that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. A Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def chunk_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into chunks and return their ``(start, end)`` index ranges.

    A chunk may exceed ``limit``, but only by less than the length of its last segment.
    """
    starts = np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary column, and its value offsets."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with one value per array segment, without copying the data."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Encode a matrix as a binary column with one value per row."""
    return binary_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode a non-empty binary column into a matrix. Inverse of ``from_matrix``."""
    return raw_bytes(column)[0].view(dtype).reshape(len(column), -1)


def to_strings(column: pa.Array) -> list[str]:
    """Decode a non-null text column to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in column.cast(pa.large_binary()).to_pylist()
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``limit`` bytes of ``text``."""
    for batch in filter(len, batches):
        for start, end in chunk_ranges(raw_bytes(batch["text"])[1], limit):
            yield batch.slice(start, end - start)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets that delimit groups of consecutive rows with equal integer keys."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch sorted rows so that no group spans batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(combined, keys)[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
