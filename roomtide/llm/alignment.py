"""Linear-space Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np

MATCH = 2
MISMATCH = -1
GAP = -1


class Alignment(NamedTuple):
    """Score and end-exclusive word ranges of the best local alignment."""

    score: int
    item_start: int
    item_end: int
    passage_start: int
    passage_end: int


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best score and the exclusive end offsets at which it is first reached."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # The gap penalty is linear, so one cumulative maximum handles all horizontal gaps.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[passage_end := row.argmax()] > best[0]:
            best = (int(row[passage_end]), item_end, int(passage_end))
    return best


def align(
    item: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment, or None if below ``min_score``, which must be positive."""
    score, item_end, passage_end = _find_best_alignment_end(item, passage)
    if score < min_score:
        return None
    _, item_span, passage_span = _find_best_alignment_end(
        item[:item_end][::-1], passage[:passage_end][::-1]
    )
    return Alignment(
        score, item_end - item_span, item_end, passage_end - passage_span, passage_end
    )
