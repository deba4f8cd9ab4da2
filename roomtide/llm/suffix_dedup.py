"""Exact substring deduplication across documents, using a sparse suffix array.

A *window* is a word n-gram of the minimum passage length. Its *anchor* is its minimiser: the
shorter n-gram inside it with the smallest hash. Equal windows have the same anchor at the same
offset, so indexing only suffixes that start at anchors (about 1 in 18) finds every duplicate.

1. Bucket suffixes by anchor. Keep only anchors that occur in multiple documents, or at multiple
   positions when also deduplicating within documents.
2. Attach the left and right context covered by each suffix's windows, and sort each bucket by
   right context in Spark.
3. Compute the longest common prefix (LCP) of adjacent right contexts, then do the same for left
   contexts. Suffixes that match on both sides of a window share that window.

Skewed buckets are salted into parts. The first occurrences from each part are then reconciled by
window hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtide.llm import batches as arrow
from roomtide.llm.batches import Batches, Columns, map_batches
from roomtide.llm.corpus import select_id_and_text, read_table
from roomtide.llm.words import (
    WordSplitter,
    Words,
    combine,
    ngram_hashes,
    is_visible,
    mix64,
)
from roomtide.session import task_count
from roomtide.sources.scratch import materialize

MIN_WORDS = 50
SUFFIXES_PER_PART = 1024

_BUCKET_KEYS = ["anchor", "part"]
_SUFFIXES_SCHEMA = (
    "anchor BIGINT, part BIGINT, parts BIGINT, doc_id BIGINT, text_hash INT, "
    "position INT, first_window INT, windows INT, leftwards BINARY, rightwards BINARY"
)
# A non-null digest marks an unresolved window: a first occurrence in one part of a salted bucket.
_MATCHES_SCHEMA = (
    "doc_id BIGINT, text_hash INT, start_word INT, end_word INT, "
    "kept BOOLEAN, digest BIGINT, recurs BOOLEAN"
)


@dataclass(frozen=True)
class _WindowShape:
    """Lengths in words of a window, its anchor and the remaining context (``reach``)."""

    window: int

    @property
    def anchor(self) -> int:
        return max(self.window // 3, 1)

    @property
    def reach(self) -> int:
        return self.window - self.anchor


def _minimisers(words: Words, shape: _WindowShape) -> np.ndarray:
    """Return four rows holding each anchor's hash, position, first window and window count."""
    hashes = mix64(ngram_hashes(words.hashes, shape.anchor))
    # Pack the position into the low bits: the sliding minimum preserves it and breaks ties leftmost.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, shape.reach + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    windows = np.flatnonzero(words.room() >= shape.window)
    argmins = (minima[windows] & 0xFFFFFFFF).view(np.int64)
    run_starts = np.flatnonzero(np.diff(argmins, prepend=-1))
    positions = argmins[run_starts]
    counts = np.diff(run_starts, append=len(argmins))
    return np.stack(
        [hashes[positions].view(np.int64), positions, windows[run_starts], counts]
    )


def _extract_anchors(batches: Batches, shape: _WindowShape) -> Iterator[Columns]:
    splitter = WordSplitter(is_visible)
    for batch in arrow.slice_text_batches(batches):
        words = splitter.words(arrow.to_strings(batch["text"]))
        anchors, positions, _, _ = _minimisers(words, shape)
        yield anchors, batch["doc_id"].take(words.owners()[positions])


def _find_shared_anchors(
    texts: DataFrame,
    shape: _WindowShape,
    suffixes_per_part: int,
    within_documents: bool,
) -> DataFrame:
    """Return each document's repeated ``anchors`` and the number of ``parts`` in their buckets."""
    extract = partial(_extract_anchors, shape=shape)
    suffixes = materialize(map_batches(texts, extract, "anchor BIGINT, doc_id BIGINT"))
    is_shared = (
        F.count("*") > 1 if within_documents else F.min("doc_id") < F.max("doc_id")
    )
    buckets = suffixes.groupBy("anchor").agg(
        F.ceil(F.count("*") / suffixes_per_part).alias("parts"),
        is_shared.alias("is_shared"),
    )
    return materialize(
        suffixes.join(materialize(buckets.where("is_shared")), "anchor")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("anchor", "parts")).alias("shared"))
        .select("doc_id", F.col("shared.anchor").alias("anchors"), "shared.parts")
    )


def _extract_suffixes(batches: Batches, shape: _WindowShape) -> Iterator[Columns]:
    """Yield the suffixes at shared anchors, with a 32-bit hash of each context word."""
    splitter = WordSplitter(is_visible)
    distances = np.arange(shape.reach)
    for batch in arrow.slice_text_batches(batches):
        words = splitter.words(arrow.to_strings(batch["text"]))
        shared, first_idx = np.unique(
            batch["anchors"].flatten().to_numpy(), return_index=True
        )
        minimisers = _minimisers(words, shape)
        anchors, positions, first_window, n_windows = minimisers[
            :, np.isin(minimisers[0], shared)
        ]

        contexts = sliding_window_view(
            np.pad(words.hashes.astype(np.uint32), shape.reach), shape.reach
        )
        left_len = positions - first_window
        right_len = shape.reach - left_len + n_windows - 1
        left_context = contexts[positions, ::-1] * (distances < left_len[:, None])
        right_context = contexts[positions + shape.window] * (
            distances < right_len[:, None]
        )

        text_idx = words.owners()[positions]
        doc_ids = batch["doc_id"].to_numpy()[text_idx]
        doc_starts = words.bounds[text_idx]
        n_parts = (
            batch["parts"]
            .flatten()
            .to_numpy()[first_idx[np.searchsorted(shared, anchors)]]
        )
        salt = mix64(combine([doc_ids, (positions - doc_starts).view(np.uint64)])).view(
            np.int64
        )
        yield (
            *(
                anchors,
                salt % n_parts,
                n_parts,
                doc_ids,
                batch["text_hash"].take(text_idx),
            ),
            *(positions - doc_starts, first_window - doc_starts, n_windows),
            *(arrow.from_matrix(left_context), arrow.from_matrix(right_context)),
        )


def _prefix_group_ids(sorted_rows: np.ndarray, bucket_starts: np.ndarray) -> np.ndarray:
    """Return group ids, where column n groups each bucket's sorted rows by their first n words."""
    lcp = np.zeros(len(sorted_rows), np.int64)
    lcp[1:] = np.logical_and.accumulate(
        sorted_rows[1:] == sorted_rows[:-1], axis=1
    ).sum(axis=1)
    lcp[bucket_starts] = -1
    return np.cumsum(lcp[:, None] < np.arange(sorted_rows.shape[1] + 1), axis=0)


def _prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Return prefix hashes, where column n hashes the first n words of each row."""
    weights = mix64(np.arange(1, words.shape[1] + 1, dtype=np.uint64))
    return np.pad(np.cumsum(words * weights, axis=1), ((0, 0), (1, 0)))


def _window_sort_keys(
    suffixes: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return integer keys that order windows by document id, text hash and start position."""
    doc_keys = suffixes.select(["doc_id", "text_hash"]).to_pandas()
    return (
        doc_keys.groupby(["doc_id", "text_hash"]).ngroup().to_numpy()[rows] << 32
        | starts
    )


def _match_buckets(
    suffixes: pa.RecordBatch, shape: _WindowShape, within_documents: bool
) -> Iterator[Columns]:
    offsets = arrow.group_offsets(suffixes, _BUCKET_KEYS)
    left_context = arrow.to_matrix(suffixes["leftwards"], np.uint32)
    right_context = arrow.to_matrix(suffixes["rightwards"], np.uint32)
    bucket_ids = np.repeat(offsets[:-1], np.diff(offsets))
    left_order = np.lexsort(
        [left_context.view(f"S{4 * shape.reach}").ravel(), bucket_ids]
    )

    n_windows = suffixes["windows"].to_numpy()
    rows = np.repeat(np.arange(len(suffixes)), n_windows)
    starts = arrow.concat_ranges(suffixes["first_window"].to_numpy(), n_windows)
    left_len = suffixes["position"].to_numpy()[rows] - starts
    right_len = shape.reach - left_len
    right_group = _prefix_group_ids(right_context, offsets[:-1])[rows, right_len]
    left_group = _prefix_group_ids(left_context[left_order], offsets[:-1])[
        np.argsort(left_order)[rows], left_len
    ]
    window_keys = (right_group * (len(suffixes) + 1) + left_group) * (
        shape.reach + 1
    ) + left_len
    doc_ids = suffixes["doc_id"].to_numpy()[rows]
    sort_keys = (
        _window_sort_keys(suffixes, rows, starts) if within_documents else doc_ids
    )
    window_groups = pd.Series(sort_keys).groupby(window_keys, sort=False)
    min_key, max_key = (
        window_groups.transform(agg).to_numpy() for agg in ("min", "max")
    )
    is_first = sort_keys == min_key
    has_duplicates = min_key < max_key

    def build_matches(
        first_idx: np.ndarray, last_idx: np.ndarray, digests: pa.Array | np.ndarray
    ) -> Columns:
        doc_keys = (
            suffixes.select(["doc_id", "text_hash"]).take(rows[first_idx]).columns
        )
        spans = starts[first_idx], starts[last_idx] + shape.window
        return (
            *doc_keys,
            *spans,
            is_first[first_idx],
            digests,
            has_duplicates[first_idx],
        )

    is_unresolved = is_first & (suffixes["parts"].to_numpy()[rows] > 1)
    is_repeated = ~is_unresolved & has_duplicates
    run_offsets = np.flatnonzero(
        np.diff(4 * rows + 2 * is_repeated + is_first, prepend=-1, append=-1)
    )
    is_match = is_repeated[run_offsets[:-1]]
    yield build_matches(
        run_offsets[:-1][is_match],
        run_offsets[1:][is_match] - 1,
        pa.nulls(is_match.sum()),
    )

    if len(unresolved := np.flatnonzero(is_unresolved)):
        anchors = suffixes["anchor"].to_numpy()[rows]
        context_hashes = (
            _prefix_hashes(left_context)[rows, left_len],
            _prefix_hashes(right_context)[rows, right_len],
        )
        yield build_matches(
            unresolved,
            unresolved,
            combine([anchors, *context_hashes])[unresolved].view(np.int64),
        )


def _match_suffixes(
    batches: Batches, shape: _WindowShape, within_documents: bool
) -> Iterator[Columns]:
    for suffixes in arrow.rebatch_by_group(batches, _BUCKET_KEYS):
        yield from _match_buckets(suffixes, shape, within_documents)


def _resolve_split_buckets(matches: DataFrame, within_documents: bool) -> DataFrame:
    """Reconcile windows across the parts of salted buckets and union them with resolved matches."""
    unresolved = matches.where(F.col("digest").isNotNull())
    sort_key = (
        F.struct("doc_id", "text_hash", "start_word")
        if within_documents
        else F.col("doc_id")
    )
    is_repeated = F.bool_or("recurs") | (F.min(sort_key) < F.max(sort_key))
    windows = unresolved.groupBy("digest").agg(
        F.min(sort_key).alias("first"), is_repeated.alias("is_repeated")
    )
    repeated = materialize(windows.where("is_repeated"))
    is_first = sort_key == F.col("first")
    resolved = unresolved.join(repeated, "digest").withColumn("kept", is_first)
    return matches.where(F.col("digest").isNull()).union(
        resolved.select(*matches.columns)
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    keys = ["doc_id", "text_hash", "kept"]
    window_spec = Window.partitionBy(*keys).orderBy("start_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        F.col("start_word") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start_word")
    )
    return (
        spans.withColumn("opens", span_start)
        .withColumn("start_word", F.max("opens").over(window_spec))
        .groupBy(*keys, "start_word")
        .agg(F.max("end_word").alias("end_word"))
    )


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_part: int = SUFFIXES_PER_PART,
    within_documents: bool = False,
) -> DataFrame:
    """Return the spans covered by n-grams of ``min_words`` words that occur in multiple documents.

    Words are split on whitespace, compared case-insensitively and indexed from 0. A span covers
    ``n_words`` words from ``start_word`` to ``end_word`` (exclusive). It is ``kept`` in the document
    with the smallest ``doc_id`` containing those n-grams. Spans with the same ``kept`` value never
    overlap or touch, but a kept span can overlap one that is not kept.

    Null, empty and short texts produce no spans, and rows with a null id are skipped. Rows with the
    same id are not duplicates of each other, and ``text_hash`` distinguishes their texts.

    Repeats confined to one document are ignored unless ``within_documents`` is set. In that case
    every later occurrence is a duplicate, even if it overlaps the first, and only the first by
    ``doc_id``, ``text_hash`` and position is kept. Rows with the same id and text still count once.
    """
    if min_words < 2:
        raise ValueError(f"min_words must be at least 2, got {min_words}")
    shape = _WindowShape(min_words)
    texts = select_id_and_text(docs)
    candidates = texts.join(
        _find_shared_anchors(texts, shape, suffixes_per_part, within_documents),
        "doc_id",
    )
    candidates = candidates.withColumn("text_hash", F.hash("text"))
    suffix_array = (
        map_batches(
            candidates, partial(_extract_suffixes, shape=shape), _SUFFIXES_SCHEMA
        )
        .repartition(task_count(docs.sparkSession), *_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS, "rightwards")
    )
    match = partial(_match_suffixes, shape=shape, within_documents=within_documents)
    matches = materialize(map_batches(suffix_array, match, _MATCHES_SCHEMA))
    n_words = (F.col("end_word") - F.col("start_word")).alias("n_words")
    passages = _merge_overlaps(_resolve_split_buckets(matches, within_documents))
    return passages.select(
        "doc_id", "start_word", "end_word", n_words, "kept", "text_hash"
    )


def _remove_spans(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    splitter = WordSplitter(is_visible)

    def strip_spans(text: str, spans: list[list[int]]) -> str:
        words = splitter.words([text])
        offsets = [
            0,
            *(offset for span in spans for offset in words.characters(0, *span)),
            len(text),
        ]
        return "".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    for texts, spans in columns:
        rows = zip(arrow.to_strings(texts), spans.to_pylist())
        yield pa.array(
            [
                strip_spans(text, row_spans) if row_spans else None
                for text, row_spans in rows
            ],
            pa.string(),
        )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, within_documents: bool = False
) -> DataFrame:
    """Remove spans not marked ``kept`` from ``text``, preserving all rows and columns.

    Whitespace around a removed span is preserved. Texts with nothing to remove, including nulls,
    are unchanged.
    """
    spans = F.array_sort(F.collect_list(F.array("start_word", "end_word"))).alias(
        "spans"
    )
    passages = find_repeated_spans(docs, min_words, within_documents=within_documents)
    duplicate_spans = (
        passages.where(~F.col("kept")).groupBy("doc_id", "text_hash").agg(spans)
    )
    text = F.col("row.text")
    join_condition = (F.col("row.doc_id") == F.col("doc_id")) & (
        F.hash(text) == F.col("text_hash")
    )
    joined = docs.select(F.struct("*").alias("row")).join(
        duplicate_spans, join_condition, "left"
    )
    udf_input = F.when(F.col("spans").isNotNull(), text).otherwise("")
    deduped_text = F.arrow_udf(_remove_spans, "string")(udf_input, "spans")
    row = F.col("row").withField("text", F.coalesce(deduped_text, text))
    return joined.select(row.alias("row")).select("row.*")


def find_repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_words: int = MIN_WORDS,
    within_documents: bool = False,
) -> DataFrame:
    """Find long passages duplicated across documents and flag the occurrence to keep."""
    docs = read_table(spark, data_dir, "documents")
    return find_repeated_spans(docs, min_words, within_documents=within_documents).drop(
        "text_hash"
    )
