"""Exact deduplication tests against dictionary-based and SQL reference implementations."""

from collections import defaultdict

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.cli import main
from roomtide.llm.__main__ import COMMANDS
from roomtide.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from roomtide.llm.radix_trie import SpillingTrie, Terminal
from roomtide.sql_twins import get_reference_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_text,
    collect_rows,
    with_conflicting_columns,
)

KEYS = st.lists(st.sampled_from([b"a", b"b", b"\0", b"c" * 70]), max_size=5).map(
    b"".join
)


@settings(deadline=None)
@given(keys=st.lists(KEYS, max_size=60), memory=st.sampled_from([0, 3000, 10**9]))
def test_trie_grouping_matches_dict_regardless_of_spills(
    tmp_path_factory, keys, memory
):
    spill_dir = tmp_path_factory.mktemp("spills")
    trie = SpillingTrie(memory, str(spill_dir))
    expected = defaultdict(list)
    for doc_id, key in enumerate(keys):
        trie.insert(Terminal(key, -doc_id, 1, {doc_id}))
        expected[key].append(doc_id)
    assert list(trie.drain()) == [
        Terminal(key, -max(ids), len(ids), set(ids))
        for key, ids in sorted(expected.items())
    ]
    assert not list(spill_dir.iterdir())


def test_cli_output_matches_reference_sql(spark, sample_dir, tmp_path):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(get_reference_sql(find_exact_duplicates)).fetchall()
    main(
        ["find_exact_duplicates", sample_dir, "--save", f"{tmp_path}/groups"],
        spark,
        COMMANDS,
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/groups")) == sorted(expected)


def test_case_folding_is_ascii_only_and_null_text_equals_empty(spark):
    docs_df = make_corpus(
        spark, [None, "", "Été", "été", "éTé", " ", (-(2**63), "ÉTé"), (None, "")]
    )
    result_df = exact_duplicates(
        with_conflicting_columns(docs_df), fold_case=True, keep_largest=True
    )
    assert collect_rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (-(2**63), 2, 2, False),
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]


def test_handles_low_trie_memory_limit_and_skewed_texts(spark):
    texts = [make_text(20, n % 50 if n % 3 else 0) for n in range(600)]
    result_df = exact_duplicates(make_corpus(spark, texts), trie_bytes=2000)
    expected = [
        (n, texts.index(text), texts.count(text)) for n, text in enumerate(texts)
    ]
    assert collect_rows(result_df, "doc_id", "keep_id", "group_size") == expected


def test_drop_exact_duplicates_preserves_schema_and_deduplicates_identical_rows(spark):
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, (4, "a"), (20, "a")])
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert collect_rows(deduplicated_df, "doc_id") == [
        (n,) for n in range(len(EDGE_CASE_TEXTS)) if n != 1
    ]


def test_empty_input_has_no_duplicates(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).collect() == []
