"""Tests that sequence packing preserves all tokens, respects capacity and uses few sequences."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm.corpus import read_table
from roomtide.llm.genetic import Island
from roomtide.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_documents,
    packing_plan,
)
from roomtide.llm.tokens import BYTE_BPE, Encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_rows,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return len(loads)


def sequence_count(packed_df, capacity: int) -> int:
    loads = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert max(loads.values()) <= capacity
    return len(loads)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_individuals_are_valid_and_fittest_is_no_worse_than_best_fit(lengths):
    island = Island(np.sort(lengths)[::-1], 20, np.random.default_rng(0))
    population = island.founders(3)
    offspring = [
        island.crossover(population[0], population[2]),
        island.mutate(population[1]),
    ]
    best = island.evolve(population, 3, 4)[0]
    for bins in [*population, *offspring, best]:
        assert (
            bins.min() == 0
            and 0 < min(island.loads(bins)) <= max(island.loads(bins)) <= 20
        )
    assert (
        island.fewest_bins_possible()
        <= best.max() + 1
        <= best_fit_decreasing(lengths, 20)
    )


def test_pack_documents_splits_only_long_documents_and_is_no_worse_than_best_fit(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = pack_documents(spark, sample_dir).cache()
    assert (
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert sequence_count(packed_df, 1024) <= best_fit_decreasing(
        [row[3] for row in expected], 1024
    )


def test_island_model_beats_best_fit_on_hard_input_and_is_deterministic(spark):
    lengths = np.random.default_rng(0).integers(25, 45, 900).tolist()
    pieces_df = spark.createDataFrame(
        [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    first_df, second_df = (
        pack_pieces(df, 100, EvolutionConfig(300))
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert math.ceil(sum(lengths) / 100) <= sequence_count(first_df, 100)
    assert sequence_count(first_df, 100) < best_fit_decreasing(lengths, 100)
    assert collect_rows(first_df) == collect_rows(second_df)


def test_sequences_preserve_all_pieces_of_edge_case_documents(spark):
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, (4, "a"), (None, "unnamed")])
    )
    pieces_df = split_into_pieces(
        docs_df, Encoder(tokenizer_path(BYTE_BPE), 2), capacity=64
    )
    unpacked = []
    for row in assemble_sequences(
        pack_pieces(pieces_df.selectExpr("*", "1 rank", "2 offset"), 64)
    ).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        unpacked += [
            (doc_id, part.tobytes())
            for doc_id, part in zip(row.doc_ids, parts, strict=True)
        ]
    assert sorted(unpacked) == collect_rows(pieces_df, "doc_id", "ids")
    assert sorted(unpacked)[:2] == [(0, b"\2\0\0\0"), (1, b"\2\0\0\0")]


def test_empty_table_produces_no_sequences(spark):
    assert packing_plan(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA), capacity=10)
