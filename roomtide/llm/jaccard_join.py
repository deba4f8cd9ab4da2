"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012):

1. Documents with identical shingle sets are merged into one weighted set.
2. Sets that match in a band of their MinHash signatures share a bucket. To avoid skew, a large
   bucket is split into blocks, and each pair of blocks is processed as a separate *tile*.
   Near-duplicates proven to be mutually similar (see ``cliques``) skip pairwise comparison.
3. Each tile's candidate pairs are pruned using signatures alone. Text is joined in only for sets
   that remain in a pair.
4. The remaining candidates are verified exactly, and reduced to link counts and a spanning forest.

Pairs exist only inside tasks. Each is assigned to its first matching band, so it is counted once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from roomtide.llm import batches as arrow
from roomtide.llm.batches import Batches, Columns, map_batches
from roomtide.llm.cliques import find_cliques
from roomtide.llm.corpus import select_docs_by_id, select_id_and_text, read_table
from roomtide.llm.minhash import (
    BYTES_PER_BAND,
    ExactJaccard,
    SimilarityConfig,
    shingle_sets,
)
from roomtide.llm.words import WordSplitter, is_visible
from roomtide.operators.components import connected_components, smallest_connected
from roomtide.operators.joins import lookup_join
from roomtide.session import task_count
from roomtide.sources.scratch import materialize

# Approximate block size limits, in sets or shingles, whichever is reached first.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000

_PAIRS_AT_ONCE = 1 << 16
_BLOCKS_PER_REQUEST = 1024
_TILE = ["bucket", "band", "low_block", "high_block"]


def _sketch_batches(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    splitter = WordSplitter(is_visible)
    for batch in arrow.slice_text_batches(batches):
        sets = shingle_sets(
            splitter.words(arrow.to_strings(batch["text"])), similarity.shingle_words
        )
        yield (
            batch["doc_id"],
            batch["text_hash"],
            [xxh3_128_digest(shingles) for shingles in sets],
            [len(shingles) for shingles in sets],
            arrow.from_matrix(similarity.signatures(sets)),
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute one sketch per id. If an id has several texts, use the one with the smallest hash."""
    schema = "doc_id BIGINT, text_hash BIGINT, fingerprint BINARY, size BIGINT, signature BINARY"
    sketches = map_batches(
        texts, partial(_sketch_batches, similarity=similarity), schema
    )
    min_sketch = F.min(F.struct(*sketches.columns[1:]))
    return (
        sketches.groupBy("doc_id")
        .agg(min_sketch.alias("chosen"))
        .select("doc_id", "chosen.*")
    )


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size", "signature")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
            F.count("*").alias("copies"),
        )
    )


def _block_count(num_sets: Column, num_shingles: Column) -> Column:
    return F.least(
        F.ceil(F.greatest(num_sets / BLOCK_SETS, num_shingles / BLOCK_SHINGLES)),
        num_sets,
    )


def _bucket_members(sets: DataFrame, num_bands: int) -> tuple[DataFrame, DataFrame]:
    """Return the members of single-block and multi-block buckets, dropping singleton buckets."""
    band = F.col("band")
    band_values = F.substring(
        "signature", band * BYTES_PER_BAND + 1, F.lit(BYTES_PER_BAND)
    )
    members = sets.withColumn("band", F.explode(F.lit(list(range(num_bands))))).select(
        F.xxhash64("band", band_values).alias("bucket"),
        "band",
        "set_id",
        "text_hash",
        "size",
        "copies",
    )
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias("bucket_sets"), F.sum("size").alias("shingles"))
        .filter(F.col("bucket_sets") > 1)
    )
    is_large = _block_count(F.col("bucket_sets"), F.col("shingles")) > 1
    large_buckets = materialize(shared_buckets.filter(is_large).drop("shingles"))
    small_members = lookup_join(members, large_buckets, ["bucket"], "left_anti").join(
        shared_buckets, "bucket", "left_semi"
    )
    return small_members, materialize(lookup_join(members, large_buckets, ["bucket"]))


def _small_bucket_tiles(members: DataFrame) -> DataFrame:
    single_block_cols = dict.fromkeys(["low_block", "high_block", "side"], F.lit(0))
    return members.withColumns(single_block_cols).select(*_TILE, "side", "set_id")


def _large_bucket_tiles(members: DataFrame) -> DataFrame:
    """Replicate each set in a large bucket to every tile it belongs to.

    The bucket's largest clique is split into *inner* blocks and the remaining sets into *outer*
    blocks. Inner blocks are paired only with outer blocks.
    """
    inner_sets = F.col("inner.sets")
    inner_shingles = F.col("inner.shingles")
    layouts = (
        members.groupBy("bucket", "clique")
        .agg(F.count("*").alias("sets"), F.sum("size").alias("shingles"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("sets", "shingles", "clique")).alias("inner"),
            *(F.sum(name).alias(name) for name in ("sets", "shingles")),
        )
        .select(
            "bucket",
            F.col("inner.clique").alias("inner_clique"),
            _block_count(inner_sets, inner_shingles).alias("inner_blocks"),
            _block_count(
                F.col("sets") - inner_sets, F.col("shingles") - inner_shingles
            ).alias("outer_blocks"),
        )
    )
    is_inner = F.col("clique") == F.col("inner_clique")
    num_inner = F.col("inner_blocks")
    num_outer = F.col("outer_blocks")
    salt = F.xxhash64("set_id")
    block = F.when(is_inner, num_outer + F.pmod(salt, num_inner)).otherwise(
        F.pmod(salt, num_outer)
    )
    num_tiles = F.when(is_inner, num_outer).otherwise(num_outer + num_inner)
    other_block = F.col("other_block")
    return (
        lookup_join(members, materialize(layouts), ["bucket"])
        .filter(num_tiles > 0)
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
            }
        )
        .select(*_TILE, (block > other_block).cast("int").alias("side"), "set_id")
    )


def _build_tiles(
    sets: DataFrame,
    small_members: DataFrame,
    large_members: DataFrame,
    cliques: DataFrame,
) -> DataFrame:
    """Return each tile's sets with their signatures. Sets in no clique become singleton cliques."""

    def with_clique(df: DataFrame) -> DataFrame:
        joined = df.join(cliques.select("set_id", "clique"), "set_id", "left")
        return joined.withColumn("clique", F.coalesce("clique", "set_id"))

    tile_assignments = _small_bucket_tiles(small_members).union(
        _large_bucket_tiles(with_clique(large_members))
    )
    return tile_assignments.join(
        with_clique(sets.drop("fingerprint", "size")), "set_id"
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    repartitioned = df.repartition(task_count(df.sparkSession), *_TILE)
    return repartitioned.sortWithinPartitions(*_TILE, "side", "set_id")


def _candidate_pairs(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield chunks of candidate row pairs that pass pruning. The batch must hold complete tiles."""
    offsets = arrow.group_offsets(tiles, _TILE)
    sizes = np.diff(offsets)
    side = tiles["side"].to_numpy()
    ends = np.repeat(offsets[1:], sizes)
    cross_block_starts = ends - np.repeat(
        np.add.reduceat(side, offsets[:-1]), sizes
    ) * (1 - side)
    is_diagonal = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    right_starts = np.where(is_diagonal, np.arange(len(tiles)) + 1, cross_block_starts)
    pair_counts = ends - right_starts

    signatures = arrow.to_matrix(tiles["signature"], np.uint16)
    band = tiles["band"].to_numpy()
    band_values = signatures.view(np.uint64)
    clique = tiles["clique"].to_numpy()
    for start, end in arrow.chunk_ranges(
        arrow.counts_to_offsets(pair_counts), _PAIRS_AT_ONCE
    ):
        left = np.repeat(np.arange(start, end), pair_counts[start:end])
        right = arrow.concat_ranges(right_starts[start:end], pair_counts[start:end])
        left, right = np.stack([left, right])[:, clique[left] != clique[right]]
        first_shared_band = np.argmax(band_values[left] == band_values[right], axis=1)
        band_pairs = np.stack([left, right])[:, first_shared_band == band[left]]
        yield similarity.prune(signatures, band_pairs)


def _prune_candidates(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Keep the rows that appear in at least one candidate pair after pruning."""
    for tiles in arrow.rebatch_by_group(batches, _TILE):
        is_candidate = np.zeros(len(tiles), bool)
        for pairs in _candidate_pairs(tiles, similarity):
            is_candidate[pairs] = True
        yield tiles.filter(is_candidate).columns


def _verify_tile(
    tile: pa.RecordBatch, splitter: WordSplitter, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a 3 x n array of linked set ids, their linked document counts and component roots."""
    tokenized = (
        splitter.words(arrow.to_strings(batch["text"]))
        for batch in arrow.slice_text_batches([tile])
    )
    sets = [
        shingles
        for words in tokenized
        for shingles in shingle_sets(words, similarity.shingle_words)
    ]
    jaccard = ExactJaccard(sets)
    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    row_indices = roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for pairs in _candidate_pairs(tile, similarity):
        edges = pairs[:, jaccard.of(pairs) >= similarity.threshold]
        np.add.at(link_counts, edges.ravel(), copies[edges[::-1].ravel()])
        roots = smallest_connected(len(tile), *np.hstack([edges, [row_indices, roots]]))
    return np.stack([ids, link_counts, ids[roots]])[:, link_counts > 0]


def _verify_candidates(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    splitter = WordSplitter(is_visible)
    for tiles in arrow.rebatch_by_group(batches, _TILE):
        offsets = arrow.group_offsets(tiles, _TILE)
        results = [
            _verify_tile(tiles[start:end], splitter, similarity)
            for start, end in pairwise(offsets)
        ]
        yield list(np.hstack(results))


def _find_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the linked document count ``n`` and component root ``a`` per tile and set ``b``."""
    candidates = map_batches(
        _partition_by_tile(tiles),
        partial(_prune_candidates, similarity=similarity),
        tiles.schema,
    )
    # Look up a set's text once for all its tiles, unless there are too many to fit in one row.
    request_id = F.floor(
        (F.col("low_block") + F.col("high_block")) / _BLOCKS_PER_REQUEST
    )
    set_cols = ["text_hash", "signature", "copies", "clique"]
    text_requests = materialize(
        candidates.groupBy("set_id", request_id.alias("request"), *set_cols)
        .agg(F.collect_list(F.struct(*_TILE, "side")).alias("tiles"))
        .withColumnRenamed("set_id", "doc_id")
    )
    with_text = (
        texts.join(text_requests, ["doc_id", "text_hash"])
        .dropDuplicates(["doc_id", "text_hash", "request"])
        .select(F.inline("tiles"), F.col("doc_id").alias("set_id"), *set_cols, "text")
    )
    verify = partial(_verify_candidates, similarity=similarity)
    return map_batches(
        _partition_by_tile(with_text), verify, "b BIGINT, n BIGINT, a BIGINT"
    )


def jaccard_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the cluster (``class_id``) and link count (``n_links``) for each ``doc_id``.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    Words are split on whitespace and compared case-insensitively. A cluster is a connected
    component, identified by its smallest id. Exact duplicates are linked like any other pair.

    A text shorter than the shingle size forms a single shingle. Null, empty and blank texts have no
    links. Rows with a null id are dropped. Rows that share an id are treated as one document,
    represented by one of their texts, chosen deterministically.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, similarity))
    sets = materialize(_distinct_sets(sketches))

    small_members, large_members = _bucket_members(sets, similarity.bands)
    cliques = find_cliques(large_members, texts, similarity)
    tile_links = _find_links(
        _build_tiles(sets, small_members, large_members, cliques), texts, similarity
    )
    links = materialize(tile_links.union(cliques.select("set_id", "n_links", "clique")))

    link_counts = links.groupBy(F.col("b").alias("set_id")).agg(
        F.sum("n").alias("other_sets")
    )
    components = connected_components(links.filter(F.col("a") != F.col("b"))).toDF(
        "set_id", "root"
    )
    cluster_assignments = materialize(
        sets.join(link_counts.join(components, "set_id"), "set_id", "left")
        .select(
            "fingerprint",
            F.coalesce("root", "set_id").alias("class_id"),
            (F.col("copies") - 1 + F.zeroifnull("other_sets")).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    return sketches.join(cluster_assignments, "fingerprint", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows that share an id are kept or dropped together, then deduplicated by id and text.
    """
    clusters = jaccard_clusters(docs, similarity)
    return select_docs_by_id(
        docs, clusters.filter(F.col("doc_id") == F.col("class_id"))
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and count the documents similar to it."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_clusters(docs, SimilarityConfig(threshold=threshold))
