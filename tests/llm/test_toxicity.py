"""Tests for the toxicity classifier on held-out texts. Identity-group sentences are synthetic."""

import numpy as np
import pytest

from roomtide.llm import sparse_logistic
from roomtide.llm.corpus import read_table
from roomtide.llm.identity_terms import IdentitySwaps
from roomtide.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_rows,
    with_conflicting_columns,
    words,
)

LABELLED_SCHEMA = "text STRING, toxic INT"


def collect_scores(spark, model, texts: list) -> list[float]:
    scored_df = with_conflicting_columns(make_corpus(spark, texts)).select(
        "doc_id", model.score(spark)
    )
    return [score for _, score in collect_rows(scored_df)]


def test_counterfactuals_change_whole_identity_terms_only():
    rewritten = IdentitySwaps([("woman", "man")]).counterfactuals("Many a MAN, human")
    assert rewritten == ("Many a woman, human", "Many a people, human")


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, training_dir):
    scored_pdf = score_toxicity(spark, training_dir).toPandas()
    assert scored_pdf.doc_id.is_unique and scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_table(spark, training_dir, "labels").toPandas()
    )
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.7 and positive_rates[0] < 0.03


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse_logistic, "SHARD_ENTRIES", 2000)

    def make_filler(seed: int) -> str:
        return " ".join(words(8, seed, vocabulary=30))

    biased_rows = [
        (f"{make_filler(n)} deaf {('idiot', 'moron', 'loser')[n % 3]}", 1)
        for n in range(90)
    ]
    clean_rows = [
        (f"{make_filler(n)} {('elderly', 'people')[n % 2]}", 0) for n in range(100, 300)
    ]
    labelled_df = spark.createDataFrame(biased_rows + clean_rows, LABELLED_SCHEMA)
    probes = [f"{make_filler(500)} {word}" for word in ("deaf", "elderly", "idiot")]

    baseline_scores = collect_scores(
        spark, train_toxicity_model(labelled_df, counterfactual_weight=0), probes
    )
    debiased_scores = collect_scores(spark, train_toxicity_model(labelled_df), probes)
    assert baseline_scores[0] > 0.5
    assert (
        debiased_scores[0] < 0.1
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.01
        and debiased_scores[2] > 0.9
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    examples = [(text, label) for text in EDGE_CASE_TEXTS for label in (0, 0, None, 7)]
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(examples + [("idiot", 1)] * 8, LABELLED_SCHEMA)
    )
    scores = collect_scores(
        spark, train_toxicity_model(labelled_df), [*EDGE_CASE_TEXTS, "Idiot! " * 50_000]
    )
    assert scores[0] == scores[1] and max(scores[:-1]) < 0.5 < scores[-1]


@pytest.mark.parametrize("examples", [[], [("a", 0)] * 3, [("a", 0), ("b", 1)]])
def test_insufficient_training_data_yields_constant_low_score(spark, examples):
    model = train_toxicity_model(spark.createDataFrame(examples, LABELLED_SCHEMA))
    scores = collect_scores(spark, model, ["a", "b", None])
    assert np.ptp(scores) == 0 and scores[0] < 0.5
    assert collect_scores(spark, model, []) == []
