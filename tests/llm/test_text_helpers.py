"""Tests for word splitting and token encoding against simple reference implementations."""

import json
from itertools import groupby, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roomtide.llm import tokens
from roomtide.llm.batches import to_strings, slice_text_batches, rebatch_by_group
from roomtide.llm.tokens import BYTE_BPE, WORD_BPE, Encoder, tokenizer_path
from roomtide.llm.words import WordSplitter, is_letter_or_digit

FRAGMENTS = [*" \n\t\r.,&=<'sAé7\xa0\x85\u2003\u3000\u0338Σ🙂"]
FRAGMENTS += ["  ", "'re", "word", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@given(st.lists(st.text("abAB1 .é\n"), min_size=1))
def test_word_hashes_match_iff_lowercased_words_match(texts):
    result = WordSplitter(is_letter_or_digit).words(texts, stem_lengths=[2])
    expected = [
        ["".join(run) for is_word, run in groupby(text, str.isalnum) if is_word]
        for text in texts
    ]
    actual = [
        [text[slice(*result.characters(n, k, k + 1))] for k in range(len(result.of(n)))]
        for n, text in enumerate(texts)
    ]
    assert actual == expected
    for hashes, length in [(result.hashes, None), (result.stems[0], 2)]:
        normalized = [
            word.lower()[:length] for text_words in expected for word in text_words
        ]
        assert (
            len(set(zip(normalized, hashes)))
            == len(set(normalized))
            == len(set(hashes))
        )


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    path = tokenizer_path(request.param)
    return Encoder(path, end_id=2), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=400)
@given(texts=TRICKY_TEXTS)
@example(texts=["\n\n<|endoftext|>", "\n\n", "0"])
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert encode_to_lists(encoder, texts) == expected


def test_encoding_is_unchanged_after_full_cache_resets(encoders, monkeypatch):
    encoder, _ = encoders
    before = encode_to_lists(encoder, ["one two, three"])
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 0)
    encode_to_lists(encoder, ["four five"])
    assert encode_to_lists(encoder, ["one two, three"]) == before


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_BPE)).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixing.json").write_text(json.dumps(config))
    text = "first, second\nthird"
    expected = Tokenizer.from_file(str(path)).encode(text).ids
    assert encode_to_lists(Encoder(str(path), 2), [text]) == [[*expected, 2]]


def test_literal_specials_prevents_special_token_injection():
    encoder = Encoder(tokenizer_path(BYTE_BPE), end_id=50256, literal_specials=True)
    assert encode_to_lists(encoder, ["a<|endoftext|>b"])[0].count(50256) == 1


def test_rebatching_preserves_rows_and_groups():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["", "ab", "c" * 9, "", "d", "e"]}
    )
    groups = rebatch_by_group(
        iter([batch[:1], batch[1:3], batch[3:3], batch[3:]]), ["key"]
    )
    assert [group["key"].to_pylist() for group in groups] == [[1, 1], [2, 2, 2], [3]]
    assert pa.concat_batches(list(slice_text_batches([batch], limit=2))) == batch


def test_invalid_utf8_bytes_are_replaced():
    assert to_strings(pa.array([b"a\xffb"])) == ["a�b"]
