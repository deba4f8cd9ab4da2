"""Detect cliques of near-duplicates without pairwise comparison.

Near-duplicates of a text are grouped into a *family*, whose *core* is the shingles present in a
majority of them. Two sets that each contain most of the core must overlap within it. Comparing each
set with the core therefore gives a lower bound on Jaccard similarity for all pairs, and the sets
whose bound meets the threshold form a *clique*.

The bound holds for any core. A poor choice of family or core only leaves more sets outside the
clique, where they fall back to pairwise comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm import batches as arrow
from roomtide.llm.batches import Batches, Columns, map_batches
from roomtide.llm.minhash import SimilarityConfig, shingle_sets
from roomtide.llm.words import WordSplitter, is_visible
from roomtide.operators.joins import broadcast_if_small, lookup_join
from roomtide.sources.scratch import materialize
from roomtide.sources.tables import empty_dataframe

# Maximum number of sets sampled per family for the majority vote on its core.
_MAX_VOTERS = 15
_CLIQUES_SCHEMA = "set_id BIGINT, clique BIGINT, n_links BIGINT"


def assured_similarity(shingles: np.ndarray, core: np.ndarray) -> float:
    """Return a bound such that Jaccard(a, b) >= min(bound(a), bound(b)) for the same core."""
    core_overlap = np.count_nonzero(np.isin(shingles, core, assume_unique=True))
    min_intersection = 2 * core_overlap - len(core)
    return min_intersection / (2 * len(shingles) - min_intersection)


def _assign_families(members: DataFrame) -> DataFrame:
    """Assign each set to a leader: the set in its buckets with the largest total bucket size."""
    total_bucket_size = F.sum("bucket_sets").over(Window.partitionBy("set_id"))
    leaders = (
        members.select("bucket", F.struct(total_bucket_size, "set_id").alias("claim"))
        .groupBy("bucket")
        .agg(F.max("claim").alias("leader"))
    )
    return (
        lookup_join(members, materialize(leaders), ["bucket"])
        .groupBy(F.col("set_id").alias("doc_id"), "text_hash", "copies")
        .agg(F.max("leader")["set_id"].alias("family"))
    )


def _vote_on_core_shingles(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    splitter = WordSplitter(is_visible)
    for batch in batches:
        for family, texts in zip(batch["family"].to_pylist(), batch["texts"]):
            tokenized = (
                splitter.words([text]) for text in arrow.to_strings(texts.values)
            )
            sets = [
                shingle_sets(words, similarity.shingle_words)[0] for words in tokenized
            ]
            shingles, votes = np.unique(np.concatenate(sets), return_counts=True)
            yield [family], [shingles[2 * votes > len(sets)].tobytes()]


def _compute_family_cores(
    family_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    samples = (
        family_texts.groupBy("family", F.pmod(F.xxhash64("doc_id"), F.lit(_MAX_VOTERS)))
        .agg(F.min_by("text", "doc_id").alias("text"))
        .groupBy("family")
        .agg(F.collect_list("text").alias("texts"))
    )
    return map_batches(
        samples,
        partial(_vote_on_core_shingles, similarity=similarity),
        "family BIGINT, core BINARY",
    )


def _filter_by_core_similarity(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Keep the sets whose similarity bound against their family's core meets the threshold."""
    splitter = WordSplitter(is_visible)
    for batch in arrow.slice_text_batches(batches):
        sets = shingle_sets(
            splitter.words(arrow.to_strings(batch["text"])), similarity.shingle_words
        )
        cores = (np.frombuffer(core, np.uint64) for core in batch["core"].to_pylist())
        is_similar = (
            np.array(list(map(assured_similarity, sets, cores))) >= similarity.threshold
        )
        yield batch.select(["doc_id", "family", "copies"]).filter(is_similar).columns


def find_cliques(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``set_id``, ``clique`` and ``n_links`` for each set that belongs to a clique.

    ``clique`` is the smallest set id in the clique, and ``n_links`` counts links within it.

    ``members`` has one row per ``bucket`` and set, with the set's ``copies`` and the bucket size
    ``bucket_sets``. ``texts`` is joined on id and ``text_hash`` to look up each set's text.
    """
    if members.isEmpty():
        return empty_dataframe(members.sparkSession, _CLIQUES_SCHEMA)
    families = broadcast_if_small(materialize(_assign_families(members)))
    family_texts = materialize(texts.join(families, ["doc_id", "text_hash"]))
    with_core = lookup_join(
        family_texts,
        materialize(_compute_family_cores(family_texts, similarity)),
        ["family"],
    )
    filter_by_core = partial(_filter_by_core_similarity, similarity=similarity)
    clique_members = map_batches(
        with_core, filter_by_core, "set_id BIGINT, family BIGINT, copies BIGINT"
    )
    clique_members = materialize(clique_members.distinct())
    cliques = clique_members.groupBy("family").agg(
        F.min("set_id").alias("clique"), F.sum("copies").alias("documents")
    )
    return lookup_join(clique_members, materialize(cliques), ["family"]).select(
        "set_id", "clique", (F.col("documents") - F.col("copies")).alias("n_links")
    )
