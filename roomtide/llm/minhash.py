"""Shingle sets, MinHash signatures and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from roomtide.llm.batches import counts_to_offsets
from roomtide.llm.words import Words, ngram_hashes, mix64

# A signature keeps 16 bits of each minimum, so that a band fits in one 64-bit integer.
HASHES_PER_BAND = 4
BYTES_PER_BAND = 8
HASHES_PER_STEP = 32


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Under ``size`` words form one shingle."""
    shingle_hashes = mix64(ngram_hashes(words.hashes, size))
    sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= size:
            hashes = np.sort(shingle_hashes[start : end - size + 1])
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        else:
            sets.append(ngram_hashes(words.hashes[start:end], max(end - start, 1)))
    return sets


def similarity_posterior(matches: int, num_hashes: int, threshold: float) -> float:
    """Return P(similarity >= threshold), given that ``matches`` of ``num_hashes`` hashes agree.

    Under a uniform prior the similarity follows Beta(matches + 1, mismatches + 1), whose upper
    tail equals this binomial sum.
    """
    trials = num_hashes + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and false-negative tolerance for near-duplicate matching.

    ``tolerance`` bounds the probability that a pair exactly at the threshold shares no LSH band.
    It is also the posterior probability below which a candidate pair is pruned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.5 <= self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                f"need words >= 1, threshold 0.5 to 1, tolerance 0 to 1, got {self}"
            )

    @cached_property
    def bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**HASHES_PER_BAND, self.tolerance)
        return math.ceil(math.log(self.tolerance) / math.log(band_miss_prob))

    @cached_property
    def _least_matches(self) -> dict[int, int]:
        """Map each step's cumulative hash count to the minimum matches needed to avoid pruning."""
        total_hashes = self.bands * HASHES_PER_BAND
        return {
            n: next(m for m in range(n + 1) if m == n or self._is_plausible(m, n))
            for n in [
                *range(HASHES_PER_STEP, total_hashes, HASHES_PER_STEP),
                total_hashes,
            ]
        }

    def _is_plausible(self, matches: int, num_hashes: int) -> bool:
        return (
            similarity_posterior(matches, num_hashes, self.threshold) >= self.tolerance
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of 16-bit MinHash values per set. Empty sets get all zeros."""
        offsets = counts_to_offsets([len(shingles) for shingles in sets])
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        values = np.concatenate(sets).astype(np.uint32)
        seeds = np.arange(1, self.bands * HASHES_PER_BAND + 1, dtype=np.uint64)
        odd_factors = mix64(seeds).astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(values * factor, starts) for factor in odd_factors
        ]
        signatures = np.zeros((len(sets), len(seeds)), np.uint16)
        signatures[non_empty] = np.transpose(min_hashes)
        return signatures

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Filter a (2, n) array of row index pairs to those that may still reach the threshold.

        Hashes are compared incrementally, so most dissimilar pairs are pruned after the first step.
        """
        matches = np.zeros(pairs.shape[1], np.int64)
        start = 0
        for end, min_matches in self._least_matches.items():
            chunk = signatures[:, start:end]
            matches += np.count_nonzero(chunk[pairs[0]] == chunk[pairs[1]], axis=1)
            is_candidate = matches >= min_matches
            pairs = pairs[:, is_candidate]
            matches = matches[is_candidate]
            start = end
        return pairs


class ExactJaccard:
    """Exact Jaccard similarity among a few sets, using bitsets with one bit per shared shingle."""

    _WORDS_AT_ONCE = 1 << 20

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        shared_mask = is_shared[shingle_ids]
        rows = np.repeat(np.arange(len(sets)), self._sizes)[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
        self._bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
        flat_idx = rows * self._bits.shape[1] + columns // 64
        np.add.at(
            self._bits.ravel(),
            flat_idx,
            np.uint64(1) << (columns % 64).astype(np.uint64),
        )

    def of(self, pairs: np.ndarray) -> np.ndarray:
        intersection = np.empty(pairs.shape[1], np.int64)
        batch_size = self._WORDS_AT_ONCE // self._bits.shape[1] + 1
        for start in range(0, len(intersection), batch_size):
            left, right = self._bits[pairs[:, start : start + batch_size]]
            intersection[start : start + batch_size] = np.bitwise_count(
                left & right
            ).sum(axis=1)
        return intersection / (self._sizes[pairs].sum(axis=0) - intersection)
