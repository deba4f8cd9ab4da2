"""Tests for passage deduplication against a brute-force index of all sliding windows."""

import random
from collections import defaultdict

import pytest

from roomtide.llm.corpus import read_table
from roomtide.llm.suffix_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
    find_repeated_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_text,
    collect_rows,
    with_conflicting_columns,
    words,
)

SPAN_COLUMNS = ["doc_id", "kept", "start_word", "end_word"]


def brute_force(texts: dict[int, str | None], window_size: int) -> list[tuple]:
    occurrences = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = (text or "").lower().split()
        for start in range(len(tokens) - window_size + 1):
            occurrences[tuple(tokens[start : start + window_size])].append(
                (doc_id, start)
            )
    shared = (
        matches for matches in occurrences.values() if matches[0][0] != matches[-1][0]
    )
    spans = []
    for doc_id, is_kept, start in sorted(
        (d, d == matches[0][0], s) for matches in shared for d, s in matches
    ):
        if spans and spans[-1][:2] == (doc_id, is_kept) and start <= spans[-1][3]:
            spans[-1] = (*spans[-1][:3], start + window_size)
        else:
            spans.append((doc_id, is_kept, start, start + window_size))
    return spans


def test_find_repeated_passages_matches_brute_force(spark, sample_dir):
    texts = dict(
        collect_rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert collect_rows(
        find_repeated_passages(spark, sample_dir), *SPAN_COLUMNS
    ) == brute_force(texts, 50)


@pytest.mark.parametrize(
    "size, part_suffixes", [(2, 1024), (12, 1024), (12, 3), (50, 7)]
)
def test_overlapping_repeats_match_brute_force_with_and_without_bucket_splits(
    spark, size, part_suffixes
):
    rng = random.Random(size)
    source = words(300, 1, vocabulary=3)

    def sample_excerpt() -> list[str]:
        return source[rng.randrange(300) :][: rng.randrange(2 * size)]

    texts = [
        " ".join(word for _ in range(4) for word in sample_excerpt()) for _ in range(80)
    ]
    texts += [
        "la " * 200,
        "LA " * size,
        "la " * (size - 1),
        make_text(20_000, 2) * 2,
        *EDGE_CASE_TEXTS,
    ]
    spans_df = find_repeated_spans(
        with_conflicting_columns(make_corpus(spark, texts)), size, part_suffixes
    )
    assert collect_rows(spans_df, *SPAN_COLUMNS) == brute_force(
        dict(enumerate(texts)), size
    )


def test_removes_only_later_occurrences(spark):
    passage = make_text(50, 1)
    unchanged_rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, "another text"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*unchanged_rows, (2, f"Été 🙂\n{passage}  end {passage}")])
    )
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_rows(cleaned_df, "doc_id", "text") == [
        *unchanged_rows[:4],
        (2, "Été 🙂\n  end "),
        (3, None),
    ]


@pytest.mark.parametrize("part_suffixes", [1024, 2])
def test_within_document_repeats_match_brute_force_when_enabled(spark, part_suffixes):
    texts = [" ".join(words(150, n, vocabulary=2)) for n in range(10)]
    texts += [
        f"{make_text(30, 1)} and {make_text(30, 1)}",
        "la " * 40,
        make_text(40, 2),
    ]
    occurrences = defaultdict(list)
    for doc_id, tokens in enumerate(map(str.split, texts)):
        for start in range(len(tokens) - 11):
            occurrences[tuple(tokens[start : start + 12])].append((doc_id, start))
    expected = {
        (doc_id, (doc_id, start) == matches[0], position)
        for matches in occurrences.values()
        if len(matches) > 1
        for doc_id, start in matches
        for position in range(start, start + 12)
    }
    docs_df = make_corpus(spark, texts + EDGE_CASE_TEXTS)
    spans = collect_rows(
        find_repeated_spans(docs_df, 12, part_suffixes, within_documents=True),
        *SPAN_COLUMNS,
    )
    covered = [
        (doc_id, is_kept, position)
        for doc_id, is_kept, start, end in spans
        for position in range(start, end)
    ]
    assert covered == sorted(expected)


def test_within_document_removal_keeps_first_occurrence(spark):
    passage = make_text(50, 1)
    docs_df = make_corpus(spark, [(1, f"{passage} again {passage} end")] * 2)
    cleaned_df = remove_repeated_passages(docs_df, within_documents=True)
    assert collect_rows(cleaned_df, "text") == [(f"{passage} again  end",)] * 2


def test_empty_table_produces_empty_output(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
