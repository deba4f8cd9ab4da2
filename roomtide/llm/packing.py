"""Bin packing of documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Pieces are ranked by length and assigned
round-robin to bounded-size shards (*lots*), so each lot has the corpus's length distribution and
can be packed independently with little loss. Each lot is optimized by an island-model genetic
algorithm, where an island is a group of rows that any task can process. Between epochs, a shuffle
migrates each island's best packing to the next island.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm import batches as arrow
from roomtide.llm.batches import Batches, Columns, map_batches, share
from roomtide.llm.corpus import select_id_and_text, read_table
from roomtide.llm.genetic import Island
from roomtide.llm.tokens import BYTE_BPE, ENCODING_SLICE_BYTES, Encoder, tokenizer_path
from roomtide.operators.sequences import with_row_number
from roomtide.session import task_count
from roomtide.sources.scratch import materialize

CAPACITY = 1024

_ISLAND_KEYS = ["lot", "island"]
_POPULATION_SCHEMA = (
    "lot BIGINT, island INT, lengths ARRAY<INT>, bin_count INT, bins ARRAY<INT>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Packing is deterministic for the same settings and pieces."""

    lot_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 12
    seed: int = 0


def _tokenize_and_split(
    batches: Batches, encoder: Broadcast, capacity: int
) -> Iterator[Columns]:
    for batch in arrow.slice_text_batches(batches, ENCODING_SLICE_BYTES):
        ids, offsets = encoder.value.encode(batch["text"])
        counts = -(-np.diff(offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), counts)
        piece_idx = arrow.concat_ranges(0, counts)
        bounds = np.append(
            0, offsets[doc_idx + 1] - (counts[doc_idx] - 1 - piece_idx) * capacity
        )
        starts = bounds[:-1] - offsets[doc_idx]
        piece_tokens = arrow.binary_column(ids.astype("<u4"), bounds)
        yield batch["doc_id"].take(doc_idx), piece_idx, starts, np.diff(
            bounds
        ), piece_tokens


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces: ``doc_id, piece, start, length, ids``.

    Every piece after a document's first has exactly ``capacity`` token ids. Ids are stored as
    little-endian 32-bit integers. A null or empty text yields one piece with only the end token.
    Rows with a null ``doc_id`` are dropped, and rows that share one are split independently.
    """
    split_fn = partial(
        _tokenize_and_split,
        encoder=share(docs.sparkSession, encoder),
        capacity=capacity,
    )
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_batches(select_id_and_text(docs), split_fn, schema)


def _evolve_island(
    rows: pa.RecordBatch, capacity: int, plan: EvolutionConfig, epoch: int
) -> Columns:
    """Return the evolved population, plus a copy of its best individual for the next island."""
    lot = rows["lot"][0].as_py()
    island_id = rows["island"][0].as_py()
    lengths = rows["lengths"][0].values.to_numpy()
    island = Island(
        lengths, capacity, np.random.default_rng([plan.seed, lot, island_id, epoch])
    )
    population = [bins.values.to_numpy() for bins in rows["bins"].drop_null()]
    population = population or island.founders(plan.population)
    population = island.evolve(population, plan.population, plan.generations)
    target_islands = [island_id] * len(population) + [(island_id + 1) % plan.islands]
    output = [*population, population[0]]
    return (
        [lot] * len(output),
        target_islands,
        [lengths] * len(output),
        [b.max() + 1 for b in output],
        output,
    )


def _evolve_islands(
    batches: Batches, capacity: int, plan: EvolutionConfig, epoch: int
) -> Iterator[Columns]:
    for rows in arrow.rebatch_by_group(batches, _ISLAND_KEYS):
        for start, end in pairwise(arrow.group_offsets(rows, _ISLAND_KEYS)):
            yield _evolve_island(rows[start:end], capacity, plan, epoch)


def _compute_bin_layout(winners: Batches, lots: int) -> Iterator[Columns]:
    """Yield each piece's rank, the rank of its bin's longest piece, and its offset in that bin."""
    for batch in winners:
        for lot, bins, lengths in zip(
            batch["lot"].to_pylist(), batch["bins"], batch["lengths"]
        ):
            bins = bins.values.to_numpy()
            order = np.argsort(bins, kind="stable")
            bin_starts = np.searchsorted(bins[order], bins[order])
            offsets = arrow.counts_to_offsets(lengths.values.to_numpy()[order])
            ranks = order * lots + lot
            yield ranks, ranks[bin_starts], offsets[:-1] - offsets[bin_starts]


def _assign_bins(
    short_pieces: DataFrame, capacity: int, plan: EvolutionConfig
) -> DataFrame:
    """Assign pieces to bins. Expects a zero-based ``rank`` in descending ``length`` order."""
    lots = max(math.ceil(short_pieces.count() / plan.lot_pieces), 1)
    lengths_desc = F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False)
    individuals = (
        short_pieces.groupBy((F.col("rank") % lots).alias("lot"))
        .agg(lengths_desc.alias("lengths"))
        .withColumn("island", F.explode(F.lit(list(range(plan.islands)))))
        .withColumn("bins", F.lit(None).cast("array<int>"))
    )
    for epoch in range(plan.epochs):
        islands = individuals.repartition(
            task_count(short_pieces.sparkSession), *_ISLAND_KEYS
        )
        evolve_fn = partial(_evolve_islands, capacity=capacity, plan=plan, epoch=epoch)
        sorted_islands = islands.sortWithinPartitions(*_ISLAND_KEYS, "bins")
        individuals = map_batches(sorted_islands, evolve_fn, _POPULATION_SCHEMA)
    best = F.min(F.struct("bin_count", "bins", "lengths")).alias("best")
    best_packings = individuals.groupBy("lot").agg(best).select("lot", "best.*")
    schema = "rank BIGINT, sequence_id BIGINT, offset BIGINT"
    return map_batches(best_packings, partial(_compute_bin_layout, lots=lots), schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    plan: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, overwriting existing values.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. All input columns are
    preserved. Sequences are filled contiguously from offset 0. No lot uses more sequences than
    best-fit decreasing would. Ties in length are broken by ``doc_id`` and ``piece``.
    """
    rows = materialize(
        pieces.select(F.struct("*").alias("row"), "length", "doc_id", "piece")
    )
    length = F.col("length")
    if not rows.filter(~F.zeroifnull(length).between(1, capacity)).isEmpty():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    # Full-length pieces each fill a sequence. Rank them last so the other ranks start at 0.
    ranked = with_row_number(
        rows, [], [(length % capacity).desc(), "doc_id", "piece"], "rank"
    )
    assigned = ranked.join(
        _assign_bins(ranked.filter(length < capacity), capacity, plan), "rank", "left"
    )
    row = F.col("row").withField("sequence_id", F.coalesce("sequence_id", "rank"))
    row = row.withField("offset", F.zeroifnull("offset"))
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def packing_plan(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Return each piece's placement, replacing token ids with a checksum to avoid shuffling them."""
    encoder = Encoder(tokenizer_file or tokenizer_path(BYTE_BPE), end_id)
    pieces = split_into_pieces(docs, encoder, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def pack_documents(
    spark: SparkSession, data_dir: str, capacity: int = CAPACITY
) -> DataFrame:
    """Plan how to pack all documents into training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"), capacity)
