"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomtide.llm import jaccard_join
from roomtide.llm.cliques import assured_similarity
from roomtide.llm.corpus import read_table
from roomtide.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    jaccard_clusters,
)
from roomtide.llm.minhash import SimilarityConfig, similarity_posterior
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_text,
    collect_rows,
    with_conflicting_columns,
    words,
)


def brute_force(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        if tokens := (text or "").lower().split():
            shingles[doc_id] = {
                tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))
            }
    clusters, degrees = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b in combinations(shingles, 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return sorted((doc_id, clusters[doc_id], degrees[doc_id]) for doc_id in texts)


def apply_edits(original: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(original)), num_edits)
    return " ".join(
        f"e{seed}" if n in positions else word for n, word in enumerate(original)
    )


def test_posterior_matches_beta_upper_tail():
    similarities = np.linspace(0, 1, 200_001)
    density = similarities**24 * (1 - similarities) ** 8
    expected = density[similarities >= 0.8].sum() / density.sum()
    assert similarity_posterior(24, 32, 0.8) == pytest.approx(expected, rel=1e-3)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    shingles = np.random.default_rng(0).integers(
        2**63, size=(500, 200), dtype=np.uint64
    )
    config = SimilarityConfig()
    pairs = np.arange(1000).reshape(2, -1)

    def count_retained_pairs(shift: int) -> int:
        shingle_sets = [*shingles[:, :90], *shingles[:, shift : shift + 90]]
        return config.prune(config.signatures(shingle_sets), pairs).shape[1]

    assert (count_retained_pairs(10), count_retained_pairs(45)) == (500, 0)


def test_find_near_duplicates_matches_brute_force(spark, sample_dir):
    texts = dict(
        collect_rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert collect_rows(find_near_duplicates(spark, sample_dir)) == brute_force(texts)


def test_large_tiled_group_counts_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    group = [apply_edits(words(120, 1), 1 + n % 3, n % 110) for n in range(150)]
    chain = [" ".join(words(400, 2)[n : n + 94]) for n in range(0, 300, 10)]
    below_threshold = [" ".join(words(200, 3)[n : n + 94]) for n in (0, 11)]
    long_pair = [apply_edits(words(30_000, 4), 20, seed) for seed in (1, 2)]
    texts = [
        *group,
        *chain,
        *below_threshold,
        *long_pair,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a B",
    ]
    clusters_df = jaccard_clusters(with_conflicting_columns(make_corpus(spark, texts)))
    assert collect_rows(clusters_df) == brute_force(dict(enumerate(texts)))


@given(*[st.sets(st.integers(0, 9), min_size=min_size) for min_size in (1, 1, 0)])
def test_assured_similarity_is_lower_bound_for_any_core(left, right, core):
    bounds = [
        assured_similarity(np.array([*shingles]), np.array([*core]))
        for shingles in (left, right)
    ]
    assert min(bounds) <= len(left & right) / len(left | right)


def test_edges_into_and_between_cliques_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    monkeypatch.setattr(jaccard_join, "_BLOCKS_PER_REQUEST", 2)
    originals = [words(400, 1)[start : start + 200] for start in (0, 14, 60)]
    texts = [
        apply_edits(originals[n % 3], (0, 1, 1, 1, 4)[n % 5], n % 170)
        for n in range(200)
    ]
    rows = list(enumerate(texts, -100))
    assert collect_rows(
        jaccard_clusters(make_corpus(spark, rows + rows[:20]))
    ) == brute_force(dict(rows))


def test_skewed_near_duplicate_group_avoids_pairwise_comparison(event_log, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    (spark, tag), original, num_docs = event_log.new_session(), words(120, 1), 3000
    clusters_df = jaccard_clusters(
        make_corpus(spark, [apply_edits(original, 1, n) for n in range(num_docs)])
    )
    assert collect_rows(clusters_df) == [
        (doc_id, 0, num_docs - 1) for doc_id in range(num_docs)
    ]
    assert event_log.most_rows_in_a_task(tag) < 2 * num_docs * SimilarityConfig().bands


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = make_text(100, 1)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (4, "b"),
        (4, "c"),
        (None, text),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (1, text),
        (3, None),
        (4, "b"),
        (4, "c"),
    ]


def test_empty_table_has_no_clusters(spark):
    assert jaccard_clusters(make_corpus(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_lsh_banding():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.1)
