"""Decontamination tests using a reference alignment and injected copies of benchmark items."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roomtide.llm.alignment import align
from roomtide.llm.batches import share
from roomtide.llm.corpus import read_table
from roomtide.llm.decontamination import (
    detect_benchmark_leaks,
    drop_contaminated,
    find_benchmark_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_text,
    collect_rows,
    with_conflicting_columns,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def reference_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (alignment.score if alignment else 0) == reference_score(item, passage)
    if alignment:
        passage_span = passage[alignment.passage_start : alignment.passage_end]
        assert (
            reference_score(
                item[alignment.item_start : alignment.item_end], passage_span
            )
            == alignment.score
        )


def test_job_finds_exactly_the_documents_containing_benchmark_items(
    spark, training_dir
):
    def load_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        rows = collect_rows(read_table(spark, training_dir, table), id_column, "text")
        return {
            row_id: f" {' '.join(re.findall(r'\w+', text.lower()))} "
            for row_id, text in rows
        }

    docs = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    ]
    assert expected
    assert (
        collect_rows(find_benchmark_leaks(spark, training_dir), "doc_id", "item_id")
        == expected
    )


def test_detects_edited_copies_in_any_block_and_ignores_scattered_words(spark):
    item = words(40, 1)
    reworded = ["other" if n % 5 == 4 else word for n, word in enumerate(item)]
    copies = [
        item,
        reworded,
        item[:10] + ["in", "short"] + item[13:],
        item[20:] + item[:20],
    ]
    non_matches = [sorted(item), item[:6]]
    docs = [
        f"{make_text(3000, n)} {' '.join(part)}"
        for n, part in enumerate(copies + non_matches, 10)
    ]
    docs.append(f"Été: {'!! '.join(item).upper()}?")
    items_df = make_corpus(
        spark,
        [" ".join(item), make_text(30, 2), make_text(30, 3), None, "w1"],
        "item_id",
    )
    leaks_df = detect_benchmark_leaks(
        make_corpus(spark, docs + EDGE_CASE_TEXTS), items_df, block_characters=200
    )
    actual = collect_rows(
        leaks_df, "doc_id", "item_id", "score", "start_char", "end_char"
    )
    expected = [(n, 0, reference_score(item, copy)) for n, copy in enumerate(copies)]
    expected += [(n, 4, 2) for n, doc in enumerate(docs) if "w1" in doc.split()]
    assert [row[:3] for row in actual[:-1]] == sorted(expected)
    assert actual[-1] == (6, 0, 80, 5, len(docs[6]) - 1)


def test_items_without_rare_seed_are_matched_on_full_text(spark):
    docs = [
        "to be or not " * 3000,
        "In PARIS!",
        "a comparison to",
        "be not or",
        "To, be",
    ]
    items_df = make_corpus(spark, ["Paris", "to be", "to be or not", "?"], "item_id")
    leaks_df = detect_benchmark_leaks(
        make_corpus(spark, docs + EDGE_CASE_TEXTS), items_df
    )
    assert collect_rows(
        leaks_df, "doc_id", "item_id", "similarity", "start_char", "end_char"
    ) == [
        *[(0, 1, 1.0, 0, 5), (0, 2, 1.0, 0, 12)],
        *[(1, 0, 1.0, 3, 8), (4, 1, 1.0, 0, 6)],
    ]


def test_detects_items_inside_unsegmented_cjk_text(spark):
    docs = [
        "他问地球为什么是圆的呢",
        "地球为什么是圆的。",
        "地球为什么是平的",
        "A DNA, 是什么呢",
        "cDNA 是什么",
    ]
    items_df = make_corpus(
        spark, ["地球为什么是圆的？", "dna 是什么", "「」"], "item_id"
    )
    leaks_df = detect_benchmark_leaks(
        make_corpus(spark, docs + EDGE_CASE_TEXTS), items_df
    )
    actual = collect_rows(leaks_df, "doc_id", "item_id", "start_char", "end_char")
    assert actual == [(0, 0, 2, 10), (1, 0, 0, 8), (3, 1, 2, 10)]


def test_detects_item_leaked_into_every_document(spark):
    item = make_text(20, 1)
    docs_df = make_corpus(
        spark, [f"{item} {make_text(5, n)} {item}" for n in range(3000)]
    )
    leaks_df = detect_benchmark_leaks(
        docs_df, make_corpus(spark, [(7, item), (7, item)], "item_id")
    )
    assert collect_rows(leaks_df, "doc_id", "start_char") == [
        (n, 0) for n in range(3000)
    ]


def test_releases_each_block_before_broadcasting_the_next(spark, monkeypatch):
    broadcasts, active_counts = [], []

    def record_broadcast(session, value):
        broadcasts.append(share(session, value))
        active_counts.append(
            sum(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        )
        return broadcasts[-1]

    monkeypatch.setattr("roomtide.llm.decontamination.share", record_broadcast)
    texts = [make_text(20, n) for n in range(3)]
    items_df = make_corpus(spark, texts, "item_id")
    leaks_df = detect_benchmark_leaks(
        make_corpus(spark, texts), items_df, block_characters=200
    )
    assert collect_rows(leaks_df, "doc_id", "item_id") == [(0, 0), (1, 1), (2, 2)]
    assert active_counts == [1, 1, 1, 1]


def test_drop_contaminated_preserves_schema_and_clean_rows(spark):
    item = make_text(20, 1)
    docs_df = with_conflicting_columns(
        make_corpus(spark, [(1, item), (1, item), (2, None), (2, None), (None, "a")])
    )
    clean_df = drop_contaminated(docs_df, make_corpus(spark, [item], "item_id"))
    assert clean_df.schema == docs_df.schema
    assert collect_rows(clean_df, "doc_id", "text") == [(2, None), (2, None)]


def test_empty_inputs_have_no_leaks(spark):
    for docs, items in [([], [make_text(20, 1)]), ([make_text(20, 1)], [])]:
        assert (
            detect_benchmark_leaks(
                make_corpus(spark, docs), make_corpus(spark, items, "item_id")
            ).collect()
            == []
        )
