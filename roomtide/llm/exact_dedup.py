"""Exact deduplication, using Patricia tries keyed on full text to select canonical documents."""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm.batches import Batches, Columns, map_batches, slice_text_batches
from roomtide.llm.corpus import select_docs_by_id, select_id_and_text, read_table
from roomtide.llm.radix_trie import RadixTrie, SpillingTrie, Terminal
from roomtide.session import task_count
from roomtide.sources.folders import Folder
from roomtide.sources.scratch import materialize, output_folder

TRIE_BYTES = 32 * 1024 * 1024

# Rows with a count represent trie terminals; rows with a null count represent single documents.
_ROW_SCHEMA = "id BIGINT, digest BINARY, origin INT, count BIGINT, text BINARY"
_ROWS_PER_BATCH = 4096
_BYTES_PER_BATCH = 4 * 1024 * 1024


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Columns]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[-1])
        if len(buffer) == _ROWS_PER_BATCH or buffer_bytes > _BYTES_PER_BATCH:
            yield list(zip(*buffer))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield list(zip(*buffer))


def _deduplicate_partition(
    batches: Batches, fold_case: bool, trie_bytes: int
) -> Iterator[tuple]:
    """Emit each document's text digest, and combine duplicates map-side as memory allows."""
    trie = RadixTrie()

    def evict_rows(target_bytes: int) -> Iterator[tuple]:
        for terminal in trie.evict(target_bytes):
            yield terminal.owner, sha256(
                terminal.key
            ).digest(), *terminal.origins, terminal.count, terminal.key

    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for rank, partition_id, text in zip(
            batch["id"].to_pylist(), batch["origin"].to_pylist(), texts
        ):
            key = text.lower() if fold_case else text
            trie.insert(Terminal(key, rank, 1, {partition_id}))
            yield rank, sha256(key).digest(), partition_id, None, b""
        if trie.size_bytes > trie_bytes:
            yield from evict_rows(trie_bytes // 2)
    yield from evict_rows(0)


def _resolve_canonical_ids(
    batches: Batches, trie_bytes: int, spill_folder: str
) -> Iterator[tuple]:
    """Pass document rows through, and emit each text's canonical id once per source partition."""
    trie = SpillingTrie(trie_bytes, spill_folder)
    for batch in slice_text_batches(batches):
        for rank, digest, partition_id, count, text in zip(*batch.to_pydict().values()):
            if count is None:
                yield rank, digest, partition_id, None, b""
            else:
                trie.insert(Terminal(text, rank, count, {partition_id}))
    for terminal in trie.drain():
        digest = sha256(terminal.key).digest()
        for partition_id in terminal.origins:
            yield terminal.owner, digest, partition_id, terminal.count, b""


def exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte for byte, after ASCII lowercasing if ``fold_case`` is set. Each group of
    duplicates keeps its smallest id, or its largest if ``keep_largest`` is set.

    Texts are partitioned by length and content hash and inserted whole into tries, whose terminals
    keep the smallest id. A trie that exceeds ``trie_bytes`` spills its largest subtrees to the
    shared scratch folder. To avoid skew on heavily duplicated texts, each input partition first
    combines its own duplicates, and results are joined back on digest and source partition id.

    Null and empty texts form one group. Rows with a null id are dropped. Rows with duplicate ids
    are each counted and each produce an output row.
    """
    spark = docs.sparkSession
    spill_folder = Folder(spark, output_folder(spark, None)).uri
    # Bitwise NOT reverses the order of ids without overflow, and is its own inverse.
    sort_key = F.bitwise_not if keep_largest else F.col
    is_document = F.col("count").isNull()

    texts = select_id_and_text(docs).select(
        sort_key("doc_id").alias("id"), F.spark_partition_id().alias("origin"), "text"
    )
    combine = partial(
        _deduplicate_partition, fold_case=fold_case, trie_bytes=trie_bytes
    )
    combined = map_batches(
        texts, lambda batches: _batch_rows(combine(batches)), _ROW_SCHEMA
    )

    length_or_id = F.when(is_document, F.col("id")).otherwise(F.length("text"))
    repartitioned = combined.repartition(task_count(spark), length_or_id, "digest")
    resolve = partial(
        _resolve_canonical_ids, trie_bytes=trie_bytes, spill_folder=spill_folder
    )
    resolved = map_batches(
        repartitioned, lambda batches: _batch_rows(resolve(batches)), _ROW_SCHEMA
    )
    resolved = materialize(resolved.drop("text"))

    members = resolved.filter(is_document).select(
        sort_key("id").alias("doc_id"), "digest", "origin"
    )
    canonical_ids = resolved.filter(~is_document).select(
        sort_key("id").alias("keep_id"),
        F.col("count").alias("group_size"),
        "digest",
        "origin",
    )
    return members.join(canonical_ids, ["digest", "origin"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, fold_case: bool = False, keep_largest: bool = False
) -> DataFrame:
    """Return the documents that ``exact_duplicates`` keeps, preserving all columns.

    Rows that share an id are kept or dropped together, then deduplicated by id and text.
    """
    return select_docs_by_id(
        docs, exact_duplicates(docs, fold_case, keep_largest).filter("kept")
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case. The largest (newest) id is kept."""
    docs = read_table(spark, data_dir, "documents")
    return exact_duplicates(docs, fold_case=True, keep_largest=True)
