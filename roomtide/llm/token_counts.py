"""Per-document token counts for flat token files that have separators but no index.

Files are split into blocks, which tasks scan for separators independently. A prefix scan over one
summary row per block then gives each block the number of preceding documents and the last one's end
offset. This resolves documents that cross block boundaries, however many blocks they span.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.batches import Batches, Columns, map_batches
from roomtide.llm.task_files import open_file
from roomtide.operators.sequences import (
    greatest,
    sequence_by_keys,
    with_preceding_aggregates,
    total,
)
from roomtide.session import task_count
from roomtide.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22

_SCAN_SCHEMA = "file STRING, first_token BIGINT, ends ARRAY<BIGINT>, cut_off_at BIGINT"


def _list_blocks(
    spark: SparkSession, path: str, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return one row per block of each file, reading only file paths and sizes."""
    files = spark.read.format("binaryFile").load(path).filter(F.col("length") > 0)
    is_aligned = F.col("length") % token_bytes == 0
    truncation_error = F.raise_error(
        F.concat("path", F.lit(" ends in the middle of a token"))
    )
    n_tokens = F.when(is_aligned, F.expr(f"length DIV {token_bytes}")).otherwise(
        truncation_error
    )
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    file_sizes = files.select(
        F.col("path").alias("file"), n_tokens.alias("file_tokens")
    )
    return file_sizes.withColumn("first_token", F.explode(block_starts))


def _scan_document_ends(
    blocks: Batches, separator: int, dtype: np.dtype, block_tokens: int
) -> Iterator[Columns]:
    """Yield each block's document end offsets. EOF ends a document even without a separator."""
    for batch in blocks:
        for file, file_tokens, block_start in zip(*batch.to_pydict().values()):
            count = min(block_tokens, file_tokens - block_start)
            with open_file(file) as stream:
                stream.seek(block_start * dtype.itemsize)
                ids = np.frombuffer(
                    stream.read_buffer(count * dtype.itemsize), dtype, count
                )
            ends = block_start + np.flatnonzero(ids == separator) + 1
            unterminated_end = None
            if block_start + count == file_tokens and ids[-1] != separator:
                ends = np.append(ends, file_tokens)
                unterminated_end = file_tokens
            yield [file], [block_start], [ends], [unterminated_end]


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Index the documents in a file or folder of raw token ids with NumPy type ``dtype``.

    Each row has ``file``, the document's zero-based ``doc_index`` and ``start`` offset in that file,
    and ``n_tokens`` including the separator. Consecutive separators produce an empty document.
    Tokens after a file's last separator form a document with ``terminated`` set to false. Empty
    files and folders produce no rows, and a file that ends mid-token raises an error.
    """
    token_dtype = np.dtype(dtype)
    blocks = _list_blocks(spark, path, token_dtype.itemsize, block_tokens).repartition(
        task_count(spark)
    )
    scan = partial(
        _scan_document_ends,
        separator=separator,
        dtype=token_dtype,
        block_tokens=block_tokens,
    )
    scanned = materialize(map_batches(blocks, scan, _SCAN_SCHEMA))

    summaries = scanned.select(
        "file",
        "first_token",
        F.size("ends").alias("ended"),
        F.array_max("ends").alias("last_end"),
    )
    prefix_aggregates = with_preceding_aggregates(
        sequence_by_keys(summaries, ["file"], ["first_token"]),
        ["file"],
        docs_before=total("ended"),
        end_before=greatest("last_end"),
    )
    # Zip each end offset with the previous one so exploded rows don't carry the block's whole array.
    previous_ends = F.array_prepend("ends", F.zeroifnull("end_before"))
    starts = F.slice(previous_ends, 1, F.col("ended")).alias("start")
    documents = scanned.join(prefix_aggregates, ["file", "first_token"]).select(
        "file", "docs_before", "cut_off_at", F.posexplode(F.arrays_zip(starts, "ends"))
    )
    return documents.select(
        "file",
        (F.col("docs_before") + F.col("pos")).alias("doc_index"),
        "col.start",
        (F.col("col.ends") - F.col("col.start")).alias("n_tokens"),
        (~F.col("col.ends").eqNullSafe(F.col("cut_off_at"))).alias("terminated"),
    )
