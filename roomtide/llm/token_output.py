"""Token ids packed into fixed-length sequences, in Arrow files that trainers can memory-map.

A dataset is a folder of shards and a manifest. Each shard is an Arrow IPC file (a stream of record
batches followed by an index) and holds a range of documents sorted by id. Documents are packed
without padding, and only the last sequence of a shard is padded. Each row has:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids for larger vocabularies;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``doc_ids`` and ``doc_ends``: the documents ending in this sequence and their exclusive end offsets.

The EOS id can also occur as an ordinary token, so only ``doc_ends`` defines document boundaries.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.llm import batches as arrow
from roomtide.llm.batches import Batches, Columns, map_batches, share
from roomtide.llm.corpus import select_id_and_text, read_table
from roomtide.llm.task_files import new_file, open_file
from roomtide.llm.tokens import ENCODING_SLICE_BYTES, WORD_BPE, Encoder, tokenizer_path
from roomtide.session import task_count
from roomtide.sources.folders import Folder
from roomtide.sources.scratch import output_folder
from roomtide.sources.tables import table_path

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = (
    "shard INT, file STRING, n_documents BIGINT, n_sequences BIGINT, n_tokens BIGINT"
)


def _to_record_batch(
    ids: np.ndarray, doc_ids: np.ndarray, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    offsets = np.searchsorted(ends, np.arange(0, len(padded) + 1, length), "right")
    attention_mask = np.pad(np.ones(len(ids), bool), (0, len(padded) - len(ids)))
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(attention_mask, length),
        "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
        "doc_ends": pa.ListArray.from_arrays(
            offsets, ((ends - 1) % length + 1).astype(np.int32)
        ),
    }
    return pa.record_batch(columns)


def _sequence_batches(texts: Batches, encoder: Encoder, length: int) -> Batches:
    """Tokenize and pack texts into equal-size batches of sequences. The last may be smaller."""
    batch_tokens = length * SEQUENCES_PER_BATCH
    ids = np.empty(0, encoder.dtype)
    doc_ids = np.empty(0, np.int64)
    ends = np.empty(0, np.int64)
    for batch in arrow.slice_text_batches(texts, ENCODING_SLICE_BYTES):
        new_ids, offsets = encoder.encode(batch["text"])
        doc_ids = np.append(doc_ids, batch["doc_id"])
        ends = np.append(ends, len(ids) + offsets[1:])
        ids = np.append(ids, new_ids)
        while len(ids) >= batch_tokens:
            n_docs = np.searchsorted(ends, batch_tokens, "right")
            yield _to_record_batch(
                ids[:batch_tokens], doc_ids[:n_docs], ends[:n_docs], length
            )
            ids = ids[batch_tokens:]
            doc_ids = doc_ids[n_docs:]
            ends = ends[n_docs:] - batch_tokens
    if len(ids):
        yield _to_record_batch(ids, doc_ids, ends, length)


def _write_shard(
    texts: Batches, encoder: Broadcast, length: int, folder: str
) -> Iterator[Columns]:
    batches = _sequence_batches(texts, encoder.value, length)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    filename = f"shard-{shard_id:06}.arrow"
    n_documents = 0
    n_sequences = 0
    n_tokens = 0
    with new_file(folder, filename) as stream, pa.ipc.new_file(
        stream, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].values)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].values.true_count
    yield [shard_id], [filename], [n_documents], [n_sequences], [n_tokens]


def write_sequences(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write a dataset to an empty or nonexistent folder and return its manifest.

    A retried task replaces its shard atomically, and the manifest is published last. Null and empty
    texts encode to just the EOS id. Rows with a null id are skipped. Rows with the same id are all
    written, ordered by text hash.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = select_id_and_text(docs).repartitionByRange(task_count(spark), *sort_keys)
    write = partial(
        _write_shard,
        encoder=share(spark, encoder),
        length=sequence_length,
        folder=target.uri,
    )
    manifest = map_batches(
        texts.sortWithinPartitions(*sort_keys), write, _MANIFEST_SCHEMA
    )
    target.publish_once("manifest.parquet", manifest.write.parquet)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with ``start`` set to the token count of all preceding shards."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(table_path(folder, "manifest"))
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", running_total - F.col("n_tokens"))


class Shard:
    """Shard reader. On a mounted disk, sequences are zero-copy views of the memory-mapped file."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(open_file(path))
        self._rows_per_batch = len(self._reader.get_batch(0))

    def __len__(self) -> int:
        last_idx = self._reader.num_record_batches - 1
        return last_idx * self._rows_per_batch + len(self._reader.get_batch(last_idx))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence in constant time."""
        batch_idx, row = divmod(range(len(self))[index], self._rows_per_batch)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Batches:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def _read_shard_documents(path: str, start: int) -> Iterator[Columns]:
    remainder = np.empty(0, "<u4")
    for batch in Shard(path).batches():
        row_starts = batch["doc_ends"].value_parent_indices().to_numpy()
        row_starts = row_starts * batch["input_ids"].type.list_size + len(remainder)
        offsets = np.append(0, row_starts + batch["doc_ends"].flatten().to_numpy())
        unpadded = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.append(remainder, unpadded)
        doc_ids = batch["doc_ids"].flatten()
        yield doc_ids, start + offsets[:-1], np.diff(offsets), arrow.binary_column(
            ids, offsets
        )
        remainder = ids[offsets[-1] :]
        start = start + offsets[-1]


def _read_shards(manifest: Batches, folder: str) -> Iterator[Columns]:
    for batch in manifest:
        for shard in batch.to_pylist():
            yield from _read_shard_documents(
                f"{folder}/{shard['file']}", shard["start"]
            )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as one row per document, with ``doc_id, start, n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian 32-bit integers.
    """
    shards = read_manifest(spark, folder).repartition(task_count(spark))
    read = partial(_read_shards, folder=Folder(spark, folder).uri)
    return map_batches(
        shards, read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Export documents as Arrow sequences and return each one's offset, length and checksum."""
    folder = output_folder(spark, out_dir)
    encoder = Encoder(tokenizer_file or tokenizer_path(WORD_BPE), end_id)
    write_sequences(read_table(spark, data_dir, "documents"), encoder, folder)
    return (
        read_documents(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
