"""Tests for language identification: parity with a reference model and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtide.llm.corpus import is_held_out, read_table
from roomtide.llm.kneser_ney import (
    ALPHABET_SIZE,
    DISCOUNT,
    KneserNey,
    NgramLookupKeys,
    character_ngrams,
    distinct_rows,
)
from roomtide.llm.language_id import (
    LanguageModels,
    drop_unknown_languages,
    identify_languages,
    train_language_models,
)
from roomtide.llm.words import WordSplitter, is_letter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_rows,
    with_conflicting_columns,
)


def reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    if not (
        context_counts := [
            count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
        ]
    ):
        return backoff_prob
    return (
        max(counts[ngram] - DISCOUNT, 0) + DISCOUNT * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def extract_ngrams(*texts: str) -> list[tuple]:
    return list(
        zip(
            *(
                c.tolist()
                for c in character_ngrams(WordSplitter(is_letter), texts, 3)[0]
            )
        )
    )


def test_ngrams_normalize_case_and_separators_and_never_span_texts():
    a, b = map(ord, "ab")
    assert extract_ngrams("A, 1 b", "", "!", "b") == [
        *[(0, 0, a), (0, a, 0), (a, 0, b), (0, b, 0)],
        *[(0, 0, b), (0, b, 0)],
    ]


def test_probabilities_match_recursive_definition_and_sum_to_one():
    counts = Counter(extract_ngrams("the cat sat on the mat", "that hat"))
    model = KneserNey(
        np.array(list(counts), np.uint32), np.array(list(counts.values()))
    )
    query_ngrams = extract_ngrams("the rat ate zq")
    actual = model.probabilities(NgramLookupKeys(np.array(query_ngrams, np.uint32)))
    assert actual == pytest.approx(
        [reference_probability(counts, ngram) for ngram in query_ngrams], rel=1e-5
    )
    all_continuations = np.array(
        [(*b"th", last) for last in range(ALPHABET_SIZE)], np.uint32
    )
    assert model.probabilities(
        NgramLookupKeys(all_continuations)
    ).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, training_dir):
    labels_df = read_table(spark, training_dir, "documents").select("doc_id", "lang")
    rows = identify_languages(spark, training_dir).join(labels_df, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.96
    assert np.mean([row.rejected for row in held_out]) < 0.01


@pytest.fixture(scope="module")
def models(spark, training_dir) -> LanguageModels:
    return train_language_models(
        read_table(spark, training_dir, "documents").filter(~is_held_out())
    )


def test_unknown_languages_are_rejected_but_assigned_a_known_label(spark, models):
    unknown_texts = [
        "съешь же ещё этих мягких булок",
        "hyvää päivää kaikille ystäville",
        "xkcd qwzj vvv",
    ]
    predictions_df = (
        make_corpus(spark, unknown_texts)
        .select(models.verdict(spark).alias("v"))
        .select("v.*")
    )
    for row in predictions_df.collect():
        assert row.rejected and row.score < 0.5 and row.lang_pred in models.models


def test_training_is_robust_to_heavily_duplicated_text(spark, training_dir):
    docs_df = read_table(spark, training_dir, "documents").filter(F.col("lang") == "de")
    texts = [
        text
        for _, text in collect_rows(docs_df.filter(~is_held_out()), "doc_id", "text")
    ]
    texts += [max(texts, key=len)[:300] * 400] * (len(texts) // 2)
    trained = train_language_models(
        make_corpus(spark, texts).withColumn("lang", F.lit("de"))
    )
    held_out_df = docs_df.filter(is_held_out())
    assert drop_unknown_languages(held_out_df, trained).count() == held_out_df.count()
    ngrams, inverse_indices = distinct_rows(
        character_ngrams(WordSplitter(is_letter), texts, trained.order)[0]
    )
    expected = KneserNey(ngrams, np.bincount(inverse_indices)).probabilities(
        NgramLookupKeys(ngrams)
    )
    assert np.allclose(
        trained.models["de"].probabilities(NgramLookupKeys(ngrams)), expected
    )


def test_training_retains_singleton_ngrams_among_frequent_ones(spark):
    texts = ["la " * 100_000, "the cat", "that hat"]
    labelled_df = make_corpus(spark, texts).withColumn("lang", F.lit("x"))
    model = train_language_models(labelled_df, order=3).models["x"]
    counts = Counter(extract_ngrams(*texts))
    query_ngrams = extract_ngrams("the last cat")
    actual = model.probabilities(NgramLookupKeys(np.array(query_ngrams, np.uint32)))
    assert actual == pytest.approx(
        [reference_probability(counts, ngram) for ngram in query_ngrams], rel=1e-5
    )


def test_texts_without_letters_are_undetermined(spark, models):
    predictions_df = make_corpus(spark, EDGE_CASE_TEXTS).select(
        "doc_id", models.verdict(spark).alias("v")
    )
    actual = collect_rows(
        predictions_df, "doc_id", "v.lang_pred", "v.score", "v.rejected"
    )
    assert actual[:4] == [(n, "und", 0.0, True) for n in range(4)]
    assert all(language != "und" for _, language, _, _ in actual[4:])


def test_drop_unknown_languages_filters_per_row_and_preserves_schema(
    spark, models, training_dir
):
    known_text = read_table(spark, training_dir, "documents").first().text
    docs_df = with_conflicting_columns(
        make_corpus(
            spark,
            [(None, known_text), (1, known_text * 50), (1, known_text), (2, None)],
        )
    )
    filtered_df = drop_unknown_languages(docs_df, models)
    assert filtered_df.schema == docs_df.schema
    assert collect_rows(filtered_df, "doc_id") == [(None,), (1,), (1,)]


@pytest.mark.parametrize(
    "examples, expected",
    [
        ([], "und"),
        ([("abc", None), (None, "x")], "und"),
        ([("abc", "y"), ("abc", "x")], "x"),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, examples, expected):
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(examples, "text STRING, lang STRING")
    )
    prediction = train_language_models(labelled_df).verdict(spark)
    text_df = spark.range(1).select(F.lit("abc").alias("text"))
    assert text_df.select(prediction["lang_pred"]).first()[0] == expected
