"""Exact matching for scripts written without spaces, where a match can fall inside a longer word."""

import re
from collections.abc import Iterator, Sequence

import numpy as np

from roomtide.llm.words import GAP, SortedHashes, WordSplitter, ngram_hashes, mix64

_UNSPACED_SCRIPT_PATTERN = re.compile(
    "["
    "\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf"  # Thai to Myanmar, Khmer, Tai
    "\u1b00-\u1b7f\ua000-\ua48f\ua980-\ua9df"  # Balinese, Yi, Javanese
    "\u3005-\u312f\u31a0-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"  # Han, kana
    "]"
)
_PREFIX_SYMBOLS = 8


def _normalise_text(splitter: WordSplitter, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded symbols with one separator around each word, and their character offsets."""
    symbols, _ = splitter.symbols([f" {text}"])
    in_word = symbols != GAP
    keep_idx = np.flatnonzero(in_word | np.append(True, in_word[:-1]))
    return symbols[keep_idx], keep_idx - 1


class UnspacedItems:
    """Index of items that start or end in an unspaced script and need no word boundary on that side."""

    def __init__(self, splitter: WordSplitter, texts: Sequence[str]):
        patterns = {}
        for item_idx, text in enumerate(texts):
            if (
                _UNSPACED_SCRIPT_PATTERN.search(text)
                and len(symbols := _normalise_text(splitter, text)[0]) > 1
            ):
                trim_left, trim_right = (
                    bool(_UNSPACED_SCRIPT_PATTERN.match(chr(symbol)))
                    for symbol in symbols[[1, -2]]
                )
                if trim_left or trim_right:
                    patterns[item_idx] = symbols[trim_left : len(symbols) - trim_right]
        prefixes = [pattern[:_PREFIX_SYMBOLS] for pattern in patterns.values()]
        hashes = mix64(
            np.array([ngram_hashes(p, len(p))[0] for p in prefixes], np.uint64)
        )
        self._order = np.argsort(hashes)
        self._patterns = list(patterns.items())
        self._openings = SortedHashes(hashes[self._order])
        self._sizes = set(map(len, prefixes))

    def copies(
        self, splitter: WordSplitter, text: str
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the index of each item found in the text and the character span of its first match."""
        if not self._patterns or not _UNSPACED_SCRIPT_PATTERN.search(text):
            return
        symbols, char_offsets = _normalise_text(splitter, text)
        matched_items = set()
        for prefix_len in self._sizes:
            starts, prefix_idx = self._openings.join(
                mix64(ngram_hashes(symbols, prefix_len))
            )
            for start, pattern_idx in zip(starts, self._order[prefix_idx]):
                item_idx, pattern = self._patterns[pattern_idx]
                span = slice(start, start + len(pattern))
                if item_idx not in matched_items and np.array_equal(
                    symbols[span], pattern
                ):
                    matched_items.add(item_idx)
                    match_offsets = char_offsets[span][pattern != GAP]
                    yield item_idx, match_offsets[0], match_offsets[-1] + 1
