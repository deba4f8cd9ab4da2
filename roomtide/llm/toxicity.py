"""A toxicity classifier trained to be insensitive to mentions of identity groups.

The model is a logistic regression on word and prefix features, each scaled by how well it separates
the classes. Counterfactual logit pairing (Garg et al., AIES 2019) mitigates bias: identity terms in
each labelled text are swapped for other groups, and any change in score is penalised.

The penalty needs no separate optimizer. The difference between the two feature vectors is added as
an example with label 0.5. For a logit difference ``d``, its loss is ``log cosh(d / 2)`` plus a
constant, which is minimised when the score does not change.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtide.llm import batches as arrow
from roomtide.llm.batches import Batches, Columns, map_batches, map_texts, share
from roomtide.llm.corpus import (
    is_held_out,
    select_id_and_text,
    read_table,
    text_or_empty,
)
from roomtide.llm.identity_terms import IDENTITY_TERMS, IdentitySwaps
from roomtide.llm.sparse_logistic import EXAMPLES, SparseRows, fit_logistic, logistic
from roomtide.llm.words import SortedHashes, WordSplitter, Words, is_letter_or_digit
from roomtide.operators.joins import lookup_join

STEM_LENGTHS = (4, 5, 6)
MAX_FEATURES = 20_000
COUNTERFACTUAL_WEIGHT = 10.0
REGULARIZATION = 3e-5

# Additive smoothing: a pseudocount for each feature, split between classes in proportion to size.
_PRIOR_TEXTS = 8
# Cap each feature's count per text so that no single text dominates its statistics.
_MAX_TERM_COUNT = 4
_COUNTING_SLICE_BYTES = 2 * 1024 * 1024


def _feature_occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word, and of each stem shorter than its word."""
    word_text_idx = words.owners()
    stem_masks = [stems != words.hashes for stems in words.stems]
    text_idx = np.concatenate(
        [word_text_idx, *(word_text_idx[mask] for mask in stem_masks)]
    )
    return text_idx, np.concatenate(
        [words.hashes, *(~s[mask] for s, mask in zip(words.stems, stem_masks))]
    )


@dataclass(frozen=True)
class Features:
    """The model's vocabulary of words and stems, with a scale factor for each."""

    known: SortedHashes
    scales: np.ndarray

    def of(self, words: Words) -> SparseRows:
        """Vectorize texts as scaled square roots of relative term frequency, plus a final bias column."""
        text_idx, hashes = _feature_occurrences(words)
        matched_idx, columns = self.known.join(hashes)
        lengths = np.diff(words.bounds)
        n_features = len(self.scales)
        flat_idx, counts = np.unique(
            text_idx[matched_idx] * n_features + columns, return_counts=True
        )
        rows, columns = np.divmod(flat_idx, n_features)
        values = np.sqrt(counts / lengths[rows]) * self.scales[columns]
        n_texts = len(lengths)
        bias = SparseRows(
            n_texts, np.arange(n_texts), np.full(n_texts, n_features), np.ones(n_texts)
        )
        return SparseRows(n_texts, rows, columns, values).plus(bias)


@dataclass(frozen=True)
class ToxicityModel:
    """Features and weights fitted by ``train_toxicity_model``."""

    features: Features
    weights: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return a toxicity score from 0 to 1 for the ``text`` column, treating null as empty."""
        score = partial(_score_texts, shared=share(spark, self))
        return map_texts(text_or_empty(), score, "score DOUBLE")["score"]


def _score_texts(slices: Iterator[list[str]], shared: Broadcast) -> Iterator[Columns]:
    splitter = WordSplitter(is_letter_or_digit)
    model = shared.value
    for texts in slices:
        vectors = model.features.of(splitter.words(texts, STEM_LENGTHS))
        yield [logistic(vectors.times(model.weights))]


def _count_features(batches: Batches) -> Iterator[Columns]:
    """Count each feature's occurrences in toxic texts and in all texts."""
    splitter = WordSplitter(is_letter_or_digit)
    for batch in arrow.slice_text_batches(batches, _COUNTING_SLICE_BYTES):
        text_idx, hashes = _feature_occurrences(
            splitter.words(arrow.to_strings(batch["text"]), STEM_LENGTHS)
        )
        feature_idx, unique_hashes = pd.factorize(hashes)
        flat_idx, counts = np.unique(
            feature_idx * len(batch) + text_idx, return_counts=True
        )
        feature_idx, text_idx = np.divmod(flat_idx, len(batch))
        capped, is_toxic = (
            np.minimum(counts, _MAX_TERM_COUNT),
            batch["label"].to_numpy()[text_idx],
        )
        sums = [
            np.bincount(feature_idx, weights) for weights in (capped * is_toxic, capped)
        ]
        yield unique_hashes.view(np.int64), *sums


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> Features:
    counts = map_batches(
        examples, _count_features, "feature BIGINT, toxic BIGINT, total BIGINT"
    )
    prior = _PRIOR_TEXTS / (n_toxic + n_clean)
    toxic_rate = F.sum("toxic") / n_toxic + prior
    clean_rate = (F.sum("total") - F.sum("toxic")) / n_clean + prior
    top_features = (
        counts.groupBy("feature")
        .agg(
            F.sum("total").alias("n"),
            (F.log(toxic_rate / clean_rate) ** 2).alias("scale"),
        )
        .where(F.col("n") > 1)
        .orderBy(F.desc("scale"), "feature")
        .limit(max_features)
        .toArrow()
    )
    hashes = top_features["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Features(
        SortedHashes(hashes[order]), top_features["scale"].to_numpy()[order]
    )


def _build_training_rows(
    batches: Batches,
    shared: Broadcast,
    toxic_weight: float,
    swaps: IdentitySwaps,
    weight: float,
) -> Iterator[Columns]:
    splitter = WordSplitter(is_letter_or_digit)
    features = shared.value
    term_hashes = SortedHashes(np.unique(splitter.words(list(swaps.others)).hashes))
    for batch in arrow.slice_text_batches(batches):
        texts = arrow.to_strings(batch["text"])
        words = splitter.words(texts, STEM_LENGTHS)
        labels = batch["label"].to_numpy()
        yield *features.of(words).as_lists(), labels, np.where(
            labels, toxic_weight, 1.0
        )

        identity_texts = [
            texts[i]
            for i in np.unique(words.owners()[term_hashes.join(words.hashes)[0]])
        ]
        for counterfactuals in zip(*map(swaps.counterfactuals, identity_texts)):
            original, swapped = (
                splitter.words(variant, STEM_LENGTHS)
                for variant in (identity_texts, counterfactuals)
            )
            deltas = features.of(original).plus(features.of(swapped), factor=-1)
            yield *deltas.as_lists(), np.full(len(identity_texts), 0.5), np.full(
                len(identity_texts), weight
            )


def train_toxicity_model(
    labelled: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train on the full ``text`` of every row where ``toxic`` is 0 or 1, including duplicates.

    Class weights are balanced. If either class is missing or no feature occurs twice, the model
    predicts the smoothed toxic base rate for every text.
    """
    examples = labelled.select(
        text_or_empty().alias("text"), F.col("toxic").cast("double").alias("label")
    ).where(F.col("label").isin(0, 1))
    n_toxic, n_clean = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    features = Features(SortedHashes(np.empty(0, np.uint64)), np.empty(0))
    if n_toxic and n_clean:
        features = _select_features(examples, n_toxic, n_clean, max_features)
    if not len(features.scales):
        return ToxicityModel(features, np.log([(n_toxic + 0.5) / (n_clean + 1)]))

    vectorize = partial(
        _build_training_rows,
        shared=share(labelled.sparkSession, features),
        toxic_weight=n_clean / n_toxic,
        swaps=IdentitySwaps(identity_terms),
        weight=counterfactual_weight,
    )
    rows = map_batches(examples, vectorize, EXAMPLES)
    return ToxicityModel(
        features, fit_logistic(rows, len(features.scales) + 1, REGULARIZATION)
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", "toxic")
    )
    model = train_toxicity_model(
        lookup_join(select_id_and_text(docs), labels, ["doc_id"])
    )
    score = model.score(spark).alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
