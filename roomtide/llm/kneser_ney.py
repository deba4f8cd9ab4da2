"""Interpolated Kneser-Ney character language models, stored as sorted arrays of hashes."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from roomtide.llm.words import GAP, WordSplitter, combine

DISCOUNT = 0.75
# All models back off to the same uniform distribution so that their scores are comparable.
ALPHABET_SIZE = 1 << 16


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the distinct rows in ``columns`` and each input row's index into it."""
    inverse, unique_hashes = pd.factorize(combine(columns))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return np.column_stack([column[unique_indices] for column in columns]), inverse


def character_ngrams(
    splitter: WordSplitter, texts: Sequence[str], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each symbol, as ``order`` columns, and each text's offsets.

    Separators between words collapse to a single ``GAP``. Texts are also left-padded with ``GAP``.
    """
    symbols, offsets = splitter.symbols(texts)
    in_word = symbols != GAP
    kept_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
    columns = [symbols[kept_indices]]
    offsets = np.searchsorted(kept_indices, offsets)
    for _ in range(order - 1):
        prev_symbols = np.roll(columns[0], 1)
        prev_symbols[offsets[offsets < len(kept_indices)]] = GAP
        columns.insert(0, prev_symbols)
    return columns, offsets


def _row_hashes(ngrams: np.ndarray) -> np.ndarray:
    return combine([np.zeros(len(ngrams), np.uint64), *ngrams.T])


class _HashLookup:
    """A hash-to-value lookup table that uses binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order].astype(np.float32)
        self._missing = default

    def get(self, keys: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self._hashes[:-1], keys)
        return np.where(self._hashes[idx] == keys, self._values[idx], self._missing)[
            inverse
        ]


class NgramLookupKeys:
    """Model-independent lookup hashes for n-grams and their contexts, lowest order first."""

    def __init__(self, ngrams: np.ndarray):
        suffixes = [ngrams[:, -size:] for size in range(1, ngrams.shape[1] + 1)]
        self.levels = [
            [
                np.unique(_row_hashes(part), return_inverse=True)
                for part in (suffix, suffix[:, :-1])
            ]
            for suffix in suffixes
        ]


class KneserNey:
    """A model of one language, built from its distinct n-grams (one per row) and their counts.

    Lower-order n-grams use continuation counts: the number of distinct preceding symbols.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._levels = []
        while ngrams.shape[1]:
            contexts, inverse = np.unique(
                _row_hashes(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(inverse, counts)
            discounted = _HashLookup(
                _row_hashes(ngrams), (counts - DISCOUNT) / totals[inverse], 0
            )
            backoff = _HashLookup(contexts, DISCOUNT * np.bincount(inverse) / totals, 1)
            self._levels.insert(0, (discounted, backoff))
            lower_order = np.unique_all(_row_hashes(ngrams[:, 1:]))
            ngrams = ngrams[lower_order.indices, 1:]
            counts = lower_order.counts

    def probabilities(self, keys: NgramLookupKeys) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probability = np.float64(1 / ALPHABET_SIZE)
        for (discounted, backoff), (ngrams, contexts) in zip(self._levels, keys.levels):
            probability = discounted.get(*ngrams) + backoff.get(*contexts) * probability
        return probability


def cross_entropies(
    models: Sequence[KneserNey], columns: list[np.ndarray], offsets: np.ndarray
) -> np.ndarray:
    """Return bits per symbol for each text (row) and model (column), or 0 if it has no symbols."""
    ngrams, inverse = distinct_rows(columns)
    keys = NgramLookupKeys(ngrams)
    lengths = np.diff(offsets)
    non_empty = lengths > 0
    entropies = np.zeros((len(lengths), len(models)))
    for model_index, model in enumerate(models):
        bits = -np.log2(model.probabilities(keys))
        totals = np.add.reduceat(bits.take(inverse), offsets[:-1][non_empty])
        entropies[non_empty, model_index] = totals / lengths[non_empty]
    return entropies
