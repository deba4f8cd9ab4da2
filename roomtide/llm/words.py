"""Vectorized tokenization of text batches into case-folded, hashed words."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from roomtide.llm.batches import counts_to_offsets, concat_ranges

GAP = 0

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def is_visible(character: str) -> bool:
    """Match any non-whitespace character, for whitespace tokenization."""
    return not character.isspace()


def is_letter(character: str) -> bool:
    """Match Unicode letters and the combining marks that some scripts attach to them."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    """Match Unicode letters, combining marks and numbers, excluding punctuation."""
    return unicodedata.category(character)[0] in "LMN"


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Compute an element-wise, order-sensitive hash of equal-length arrays."""
    hashes = arrays[0].astype(np.uint64)
    for array in arrays[1:]:
        hashes *= np.uint64(_HASH_BASE)
        hashes += array
    return hashes


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete n-gram of ``size`` consecutive values."""
    count = max(len(values) - size + 1, 0)
    return combine([values[offset : offset + count] for offset in range(size)])


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as flat arrays. Text ``i`` starts at word ``bounds[i]``.

    ``stems`` holds, for each requested length, the hashes of the words truncated to that length.
    """

    hashes: np.ndarray
    stems: list[np.ndarray]
    bounds: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )

    def characters(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the character span of a text's words in the range ``[start, end)``."""
        first_word = self.bounds[text_index]
        offset = self.text_starts[text_index]
        return (
            self.edges[first_word + start, 0] - offset,
            self.edges[first_word + end - 1, 1] - offset,
        )


class WordSplitter:
    """Tokenizer that splits on characters failing ``is_word_char``. Lookup tables grow on demand."""

    def __init__(self, is_word_char: Callable[[str], bool]):
        self._in_word = is_word_char
        self._folded = np.zeros(1, np.uint32)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def _fold(self, character: str) -> int:
        if not self._in_word(character):
            return GAP
        folded = character.casefold()
        return ord(folded if len(folded) == 1 else character.lower()[0])

    def symbols(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, case-folded code points of the texts and the text offsets.

        Each text is terminated by ``GAP``, which also replaces non-word characters.
        """
        code_points = np.frombuffer(
            "\0".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        if uncached := range(len(self._folded), int(code_points.max(initial=0)) + 1):
            new_entries = np.array(
                [self._fold(chr(code_point)) for code_point in uncached], np.uint32
            )
            self._folded = np.concatenate([self._folded, new_entries])
        return self._folded.take(code_points), counts_to_offsets(
            [len(text) + 1 for text in texts]
        )

    def words(self, texts: Sequence[str], stem_lengths: Sequence[int] = ()) -> Words:
        symbols, text_offsets = self.symbols(texts)
        if len(symbols) > len(self._powers):
            self._powers = np.full(len(symbols), _HASH_BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                len(symbols), _INVERSE_HASH_BASE, np.uint64
            ).cumprod()
        spans = np.flatnonzero(np.diff(symbols != GAP, prepend=False)).reshape(-1, 2)
        starts = spans[:, 0].copy()
        # Polynomial hash: separators contribute zero, and the inverse power cancels the word's offset.
        terms = symbols * self._powers[: len(symbols)]
        inverse_powers = self._inverse_powers[starts]
        hashes = mix64(np.add.reduceat(terms, starts) * inverse_powers)
        stem_spans = (
            np.minimum(spans, spans[:, :1] + length).ravel() for length in stem_lengths
        )
        stems = [
            mix64(np.add.reduceat(terms, indices)[::2] * inverse_powers)
            for indices in stem_spans
        ]
        return Words(
            hashes,
            stems,
            np.searchsorted(starts, text_offsets),
            spans,
            text_offsets[:-1],
        )


class SortedHashes:
    """Sorted hash index with a lookup table on the leading bits to reject most misses early."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._shift = 64 - min(len(hashes).bit_length() + 6, 24)
        self._is_present = np.zeros(1 << (64 - self._shift), bool)
        self._is_present[hashes >> self._shift] = True

    def join(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``probes`` and ``self.hashes`` of all matching pairs."""
        probe_indices = np.flatnonzero(
            self._is_present.take((probes >> self._shift).view(np.int64))
        )
        starts = np.searchsorted(self.hashes, probes[probe_indices])
        counts = np.searchsorted(self.hashes, probes[probe_indices], "right") - starts
        return np.repeat(probe_indices, counts), concat_ranges(starts, counts)
