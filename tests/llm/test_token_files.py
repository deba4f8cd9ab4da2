"""Tests for token files: Arrow round trips and the separator scan against a reference split."""

import zlib

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from roomtide.llm.corpus import read_table
from roomtide.llm.token_counts import count_tokens
from roomtide.llm.token_output import (
    Shard,
    export_token_ids,
    read_documents,
    write_sequences,
)
from roomtide.llm.tokens import WORD_BPE, Encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_text,
    collect_rows,
    with_conflicting_columns,
)


def expected_documents(texts: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    start = 0
    rows = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        rows.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return rows


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(tokenizer_path(WORD_BPE), end_id=2)


def test_exported_token_ids_match_reference_tokenizer(spark, sample_dir):
    texts = collect_rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_documents(texts)]
    assert collect_rows(export_token_ids(spark, sample_dir)) == expected


@pytest.mark.parametrize("length", [1, 7])
def test_edge_case_documents_round_trip_and_sequences_are_zero_copy(
    spark, encoder, out_dir, length
):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, "###a ##", make_text(3000, 1)], -3),
        (20, "twice"),
        (20, "twice"),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, [*texts, (None, "unnamed")]))
    dataset_dir = f"{out_dir}/a b%20"
    manifest_df = write_sequences(docs_df, encoder, dataset_dir, length)
    expected = expected_documents(texts)
    assert collect_rows(read_documents(spark, dataset_dir)) == expected

    token_stream = []
    for _, file_name, num_sequences in collect_rows(
        manifest_df, "shard", "file", "n_sequences"
    ):
        shard = Shard(f"{dataset_dir}/{file_name}")
        assert len(shard) == num_sequences and not shard[-1][0].flags.owndata
        for ids, mask in shard:
            assert len(ids) == len(mask) == length
            token_stream += ids[: mask.true_count].tolist()
    assert np.array(token_stream, "<u4").tobytes() == b"".join(
        row[3] for row in expected
    )


def test_empty_dataset_is_readable_and_cannot_be_overwritten(spark, encoder, out_dir):
    write_sequences(make_corpus(spark, []), encoder, out_dir)
    assert read_documents(spark, out_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_sequences(make_corpus(spark, ["more"]), encoder, out_dir)


@pytest.mark.parametrize("dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 1000)])
def test_documents_are_merged_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "random.bin": np.random.default_rng(0).integers(12, size=300).tolist(),
        "long one%20.bin": [256 * 9] * 100 + [9, 9, 9],
        "unterminated.bin": [1, 2, 3],
        "empty.bin": [],
    }
    expected = []
    for name, ids in sorted(files.items()):
        np.array(ids, dtype).tofile(tmp_path / name)
        ends = [n + 1 for n, token in enumerate(ids) if token == 9 or n + 1 == len(ids)]
        for index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((name, index, start, end - start, ids[end - 1] == 9))
    actual = collect_rows(count_tokens(spark, str(tmp_path), 9, dtype, block_tokens))
    assert [(file.rpartition("/")[2], *rest) for file, *rest in actual] == expected


def test_empty_directory_has_no_documents_and_truncated_file_is_rejected(
    spark, tmp_path
):
    assert count_tokens(spark, str(tmp_path), 9).collect() == []
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(PySparkException, match="middle of a token"):
        count_tokens(spark, str(tmp_path), 9)
