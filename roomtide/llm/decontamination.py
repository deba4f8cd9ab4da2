"""Detect benchmark items in training documents, including edited or reworded copies.

The search is seed-and-extend, with the items' rare n-grams as seeds. At each word of an item, the
seed is the shortest n-gram that is unlikely to occur by chance, based on corpus-wide unigram
frequencies. An item therefore keeps its seeds however often it has leaked. When a document matches
a seed, the surrounding passage is aligned with the item. An item too short to contain a rare n-gram
is used whole as its seed. Items in scripts without spaces are also matched as substrings of longer
runs of letters.

The corpus is scanned but never shuffled. Items are broadcast in size-limited blocks, one at a time,
so only a single block is in memory regardless of the size of the benchmark.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm import batches as arrow
from roomtide.llm.alignment import MATCH, align
from roomtide.llm.batches import Batches, Columns, map_batches, share
from roomtide.llm.corpus import select_id_and_text, read_table
from roomtide.llm.unspaced import UnspacedItems
from roomtide.llm.words import (
    SortedHashes,
    WordSplitter,
    Words,
    combine,
    is_letter_or_digit,
)
from roomtide.operators.joins import union_all
from roomtide.sources.scratch import materialize

BLOCK_CHARACTERS = 4_000_000

_SEED_SIZES = range(2, 6)
# Smoothing term added to the corpus word count, so that a tiny corpus does not make words common.
_PRIOR_WORDS = 1 << 16
_LEAKS_SCHEMA = (
    "doc_id BIGINT, item_id BIGINT, score INT, similarity DOUBLE, "
    "item_coverage DOUBLE, start_char BIGINT, end_char BIGINT"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying an alignment as a leak.

    An alignment must score at least as high as a verbatim copy of the fraction ``share`` of the
    item. That length is clamped between ``least_words`` and ``enough_words``, and capped at the
    item's length. A seed is rare if its unigram-model probability is at most ``2 ** -rare_bits``.
    """

    share: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    rare_bits: float = 24.0

    def least_score(self, item_length: int) -> float:
        required_words = max(self.share * item_length, self.least_words)
        return MATCH * min(required_words, self.enough_words, item_length)


def _ngram_hashes_by_size(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    ngrams = words.hashes
    yield 1, ngrams
    for size in _SEED_SIZES:
        ngrams = combine([ngrams[:-1], words.hashes[size - 1 :]])
        yield size, ngrams


class _SeedIndex:
    """Index of seed n-grams for a block of items. ``surprisal`` is given per word, in bits."""

    def __init__(
        self,
        item_ids: np.ndarray,
        words: Words,
        surprisal: np.ndarray,
        unspaced: UnspacedItems,
        rule: LeakRule,
    ):
        self._ids = item_ids
        self._words = words
        self._unspaced = unspaced
        self._rule = rule
        item_indices = words.owners()
        lengths = np.diff(words.bounds)
        remaining_words = words.room()
        cum_bits = np.concatenate([[0], np.cumsum(surprisal)])
        seeds = np.zeros(len(remaining_words), np.uint64)
        is_seeded = np.zeros(len(remaining_words), bool)
        for size, ngrams in _ngram_hashes_by_size(words):
            positions = np.flatnonzero(~is_seeded & (remaining_words >= size))
            if size < _SEED_SIZES[-1]:
                is_rare = (
                    cum_bits[positions + size] - cum_bits[positions] >= rule.rare_bits
                )
                use_whole_item = lengths == size
                use_whole_item[item_indices[is_seeded]] = False
                positions = positions[
                    use_whole_item[item_indices[positions]]
                    | (is_rare & (size in _SEED_SIZES))
                ]
            seeds[positions], is_seeded[positions] = ngrams[positions], True
        positions = np.flatnonzero(is_seeded)[np.argsort(seeds[is_seeded])]
        self._seeds = SortedHashes(seeds[positions])
        self._seed_items = item_indices[positions]
        self._seed_offsets = positions - words.bounds[self._seed_items]

    def _hits(self, words: Words) -> np.ndarray:
        """Return sorted seed hits as (text index, item index, word offset of the item's start)."""
        hits = []
        for size, ngrams in _ngram_hashes_by_size(words):
            positions, seed_indices = self._seeds.join(ngrams)
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            starts = (
                positions
                - words.bounds[text_indices]
                - self._seed_offsets[seed_indices]
            )
            rows = np.column_stack(
                [text_indices, self._seed_items[seed_indices], starts]
            )
            hits.append(rows[positions + size <= words.bounds[text_indices + 1]])
        return np.unique(np.concatenate(hits), axis=0)

    def _passages(self, words: Words) -> list[list[int]]:
        """Merge hits into word ranges per text and item, padded by the item length on each side."""
        passages = []
        for text_idx, item_idx, hit_start in self._hits(words).tolist():
            length = len(self._words.of(item_idx))
            start = max(hit_start - length, 0)
            end = hit_start + 2 * length
            if (
                passages
                and passages[-1][:2] == [text_idx, item_idx]
                and start <= passages[-1][3]
            ):
                passages[-1][3] = end
            else:
                passages.append([text_idx, item_idx, start, end])
        return passages

    def leaks(
        self, doc_ids: list[int], texts: list[str], splitter: WordSplitter
    ) -> list[tuple]:
        """Return the best alignment per text and leaked item. Ties go to the earliest passage."""
        best, words = {}, splitter.words(texts)
        for text_idx, item_idx, word_start, end in self._passages(words):
            item_words = self._words.of(item_idx)
            min_score = self._rule.least_score(len(item_words))
            if previous := best.get((text_idx, item_idx)):
                min_score = previous[0] + 1
            if alignment := align(
                item_words, words.of(text_idx)[word_start:end], min_score
            ):
                best[text_idx, item_idx] = (
                    alignment.score,
                    alignment.score / (MATCH * len(item_words)),
                    (alignment.item_end - alignment.item_start) / len(item_words),
                    *words.characters(
                        text_idx,
                        word_start + alignment.passage_start,
                        word_start + alignment.passage_end,
                    ),
                )
        for text_idx, text in enumerate(texts):
            for item_idx, start, end in self._unspaced.copies(splitter, text):
                best[text_idx, item_idx] = (
                    MATCH * len(self._words.of(item_idx)),
                    1.0,
                    1.0,
                    start,
                    end,
                )
        return [
            (doc_ids[text_idx], self._ids[item_idx], *leak)
            for (text_idx, item_idx), leak in best.items()
        ]


@contextmanager
def _temporary_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    broadcast = share(spark, value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _count_words(batches: Batches, vocabulary: Broadcast) -> Iterator[Columns]:
    """Count words by vocabulary index, and emit the total word count under index -1."""
    splitter = WordSplitter(is_letter_or_digit)
    vocab = vocabulary.value
    counts = np.zeros(len(vocab.hashes), np.int64)
    total = 0
    for batch in arrow.slice_text_batches(batches):
        hashes = splitter.words(arrow.to_strings(batch["text"])).hashes
        unique_hashes, batch_counts = np.unique(hashes, return_counts=True)
        matched_indices, vocab_indices = vocab.join(unique_hashes)
        counts[vocab_indices] += batch_counts[matched_indices]
        total += len(hashes)
    vocab_indices = np.flatnonzero(counts)
    yield np.append(vocab_indices, -1), np.append(counts[vocab_indices], total)


def _compute_surprisal(texts: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return each word's surprisal: -log2 of its smoothed relative frequency in the corpus."""
    unique_hashes, vocab_indices = np.unique(hashes, return_inverse=True)
    with _temporary_broadcast(
        texts.sparkSession, SortedHashes(unique_hashes)
    ) as vocabulary:
        count_words = partial(_count_words, vocabulary=vocabulary)
        partial_counts = map_batches(
            texts.select("text"), count_words, "place BIGINT, n BIGINT"
        )
        totals = partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(unique_hashes) + 1)
    counts[totals["place"].to_numpy()] = totals["n"].to_numpy()
    return np.log2((counts[-1] + _PRIOR_WORDS) / (counts[vocab_indices] + 1))


def _search_for_leaks(batches: Batches, items: Broadcast) -> Iterator[Columns]:
    splitter = WordSplitter(is_letter_or_digit)
    for batch in arrow.slice_text_batches(batches):
        texts = arrow.to_strings(batch["text"])
        if leaks := items.value.leaks(batch["doc_id"].to_pylist(), texts, splitter):
            yield list(zip(*leaks))


def _find_block_leaks(texts: DataFrame, block: pa.Table, rule: LeakRule) -> DataFrame:
    splitter = WordSplitter(is_letter_or_digit)
    item_texts = arrow.to_strings(block["text"])
    words = splitter.words(item_texts)
    unspaced = UnspacedItems(splitter, item_texts)
    surprisal = _compute_surprisal(texts, words.hashes)
    seed_index = _SeedIndex(
        block["item_id"].to_numpy(), words, surprisal, unspaced, rule
    )
    with _temporary_broadcast(texts.sparkSession, seed_index) as broadcast:
        return materialize(
            map_batches(
                texts, partial(_search_for_leaks, items=broadcast), _LEAKS_SCHEMA
            )
        )


def detect_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``score`` is the best alignment's score, ``similarity`` is that score relative to a verbatim
    copy, and ``item_coverage`` is the fraction of the item the alignment spans. ``start_char`` and
    ``end_char`` (exclusive) are its zero-based offsets. Case, punctuation and spacing are ignored.

    Verbatim copies are detected however short or common the item is, even if it is a single word.
    Texts without words never match. Rows with a null id are dropped. Duplicate items are
    deduplicated, but duplicate documents are each reported.
    """
    texts = select_id_and_text(docs)
    items = select_id_and_text(benchmark, "item_id").distinct()
    total_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_characters)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return union_all(
        *(
            _find_block_leaks(texts, items.filter(block_id == i).toArrow(), rule)
            for i in range(num_blocks)
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows that share an id are dropped together. Rows with a null id are not checked, so they are
    also dropped.
    """
    contaminated_ids = detect_benchmark_leaks(docs, benchmark, rule).select("doc_id")
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.join(contaminated_ids, "doc_id", "left_anti").to(docs.schema)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document passages that are verbatim or edited copies of a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    return detect_benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
