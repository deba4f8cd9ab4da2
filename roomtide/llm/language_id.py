"""Language identification with one character language model per language.

Each text is assigned the language whose model has the lowest cross-entropy (bits per character),
and is rejected if that exceeds a threshold. The threshold is calibrated per language on held-out
texts: it lies between their cross-entropy and that of the same texts reversed. Reversing keeps the
character distribution but simulates an unknown language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roomtide.llm import batches as arrow
from roomtide.llm.batches import Batches, Columns, map_batches, map_texts, share
from roomtide.llm.corpus import is_held_out, read_table, text_or_empty
from roomtide.llm.kneser_ney import (
    KneserNey,
    character_ngrams,
    cross_entropies,
    distinct_rows,
)
from roomtide.llm.sparse_logistic import logistic
from roomtide.llm.words import WordSplitter, is_letter

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDER = 4

_CALIBRATION_MODULUS = 10
_MAX_COUNTS_PER_TASK = 1_000_000
_PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, rejected BOOLEAN"
)


@dataclass(frozen=True)
class Rejection:
    """A logistic curve for the probability that a text is in a language: 0.5 at ``limit_bits``.

    The defaults apply to corpora too small to calibrate on and mostly just reject unknown scripts.
    """

    limit_bits: float = 12.0
    steepness: float = 1.0

    @classmethod
    def between(cls, stats: Row) -> "Rejection":
        """Fit a discriminant of original vs. reversed texts, with a margin above the originals."""
        margin = max(
            (stats.reversed_mean - stats.mean) / 2, 3 * stats.variance**0.5, 0.5
        )
        pooled_variance = max((stats.variance + stats.reversed_variance) / 2, 0.25)
        return cls(stats.mean + margin, 2 * margin / pooled_variance)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and rejection thresholds fitted by ``train_language_models``."""

    order: int
    models: dict[str, KneserNey]
    rejections: dict[str, Rejection]

    def judge(self, splitter: WordSplitter, texts: list[str]) -> Columns:
        """Predict languages for in-memory texts, returning the same fields as ``verdict``."""
        if not self.models:
            return [
                [value] * len(texts)
                for value in (UNDETERMINED_LANGUAGE, 0.0, None, True)
            ]
        columns, offsets = character_ngrams(splitter, texts, self.order)
        entropies = cross_entropies(list(self.models.values()), columns, offsets)
        best = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        relative_odds = np.exp2(
            (min_entropy[:, None] - entropies) * np.diff(offsets)[:, None]
        )

        rejections = [self.rejections[language] for language in self.models]
        threshold, steepness = np.array(
            [(r.limit_bits, r.steepness) for r in rejections]
        )[best].T
        known_prob = logistic(steepness * (threshold - min_entropy))
        no_letter = np.array([not any(map(str.isalpha, text)) for text in texts])
        return (
            np.where(
                no_letter,
                UNDETERMINED_LANGUAGE,
                np.array(list(self.models), object)[best],
            ),
            np.where(no_letter, 0.0, known_prob / relative_odds.sum(axis=1)),
            pa.array(min_entropy, mask=no_letter),
            no_letter | (min_entropy > threshold),
        )

    def verdict(self, spark: SparkSession) -> Column:
        """Return a prediction struct for ``text``: ``lang_pred, score, cross_entropy, rejected``.

        ``score`` is P(known language) * P(predicted language | known language). Ties go to the
        language that sorts first. Null texts and texts without letters are labelled ``und`` and
        rejected with score 0, as are all texts if no models were trained.
        """
        return map_texts(
            text_or_empty(),
            partial(_predict_languages, shared=share(spark, self)),
            _PREDICTION_SCHEMA,
        )


def _predict_languages(
    slices: Iterator[list[str]], shared: Broadcast
) -> Iterator[Columns]:
    splitter = WordSplitter(is_letter)
    return (shared.value.judge(splitter, texts) for texts in slices)


class _RowCounter:
    """Accumulates partial counts of distinct matrix rows and merges them on demand."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []

    def __len__(self) -> int:
        return sum(len(counts) for _, counts in self._parts)

    def add(self, columns: list[np.ndarray], weights: np.ndarray | None = None) -> None:
        rows, inverse = distinct_rows(columns)
        self._parts.append((rows, np.bincount(inverse, weights).astype(np.int64)))

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        rows, counts = (np.concatenate(arrays) for arrays in zip(*self._parts))
        self._parts = []
        self.add(list(rows.T), counts)
        return self._parts[0]


def _count_partition_ngrams(batches: Batches, order: int) -> Iterator[Columns]:
    splitter, counter = WordSplitter(is_letter), _RowCounter()
    label_ids: dict[tuple[str, bool], int] = {}

    def build_count_columns() -> Columns:
        rows, counts = counter.merge()
        languages, is_calibration = (
            pa.array(values).take(rows[:, 0]) for values in zip(*label_ids)
        )
        return languages, is_calibration, arrow.from_matrix(rows[:, 1:]), counts

    for batch in arrow.slice_text_batches(batches):
        labels = zip(batch["lang"].to_pylist(), batch["calibrates"].to_pylist())
        ids = np.array(
            [label_ids.setdefault(label, len(label_ids)) for label in labels], np.uint32
        )
        columns, offsets = character_ngrams(
            splitter, arrow.to_strings(batch["text"]), order
        )
        counter.add([np.repeat(ids, np.diff(offsets)), *columns])
        if (
            len(counter) > _MAX_COUNTS_PER_TASK
            and len(counter.merge()[1]) > _MAX_COUNTS_PER_TASK // 2
        ):
            yield build_count_columns()
            counter = _RowCounter()
    if len(counter):
        yield build_count_columns()


def _collect_ngram_counts(examples: DataFrame, order: int) -> pa.Table:
    """Collect n-gram counts per language, both with and without the calibration texts."""
    schema = "lang STRING, calibrates BOOLEAN, gram BINARY, n BIGINT"
    without_calibration = F.when(F.col("calibrates"), 0).otherwise(F.col("n"))
    return (
        map_batches(examples, partial(_count_partition_ngrams, order=order), schema)
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum(without_calibration).alias("n_trial"))
        .toArrow()
    )


def _fit_models(counts: pa.Table, count_column: str) -> dict[str, KneserNey]:
    counts = counts.filter(pc.field(count_column) > 0)
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == language)
        ngrams = arrow.to_matrix(lang_counts["gram"].combine_chunks(), np.uint32)
        models[language] = KneserNey(ngrams, lang_counts[count_column].to_numpy())
    return models


def _compute_calibration_scores(
    batches: Batches, shared: Broadcast, order: int
) -> Iterator[Columns]:
    """Yield each text's cross-entropy under its labelled language, both original and reversed."""
    splitter = WordSplitter(is_letter)
    models = shared.value
    model_indices = {language: index for index, language in enumerate(models)}
    for batch in arrow.slice_text_batches(batches):
        texts = arrow.to_strings(batch["text"])
        label_idx = np.arange(len(texts)), [
            model_indices[lang] for lang in batch["lang"].to_pylist()
        ]
        entropies = [
            cross_entropies(
                list(models.values()), *character_ngrams(splitter, inputs, order)
            )[label_idx]
            for inputs in (texts, [text[::-1] for text in texts])
        ]
        yield batch["lang"], *entropies


def _calibrate(
    examples: DataFrame, models: dict[str, KneserNey], order: int
) -> dict[str | None, Rejection]:
    """Fit a ``Rejection`` per language with calibration texts, plus a pooled one keyed by None."""
    eligible = examples.filter(
        F.col("lang").isin(list(models)) & F.col("text").rlike(r"\p{L}")
    )
    score_fn = partial(
        _compute_calibration_scores,
        shared=share(examples.sparkSession, models),
        order=order,
    )
    scores = map_batches(
        eligible, score_fn, "lang STRING, genuine DOUBLE, reversed DOUBLE"
    )
    stats = scores.rollup("lang").agg(
        F.avg("genuine").alias("mean"),
        F.var_pop("genuine").alias("variance"),
        F.avg("reversed").alias("reversed_mean"),
        F.var_pop("reversed").alias("reversed_variance"),
    )
    return {row.lang: Rejection.between(row) for row in stats.collect()}


def train_language_models(
    labelled_docs: DataFrame, order: int = NGRAM_ORDER
) -> LanguageModels:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    Rare n-grams are not pruned, so model size grows with the number of distinct n-grams. A tenth
    of the texts, selected by content hash, are held out to calibrate trial models trained on the
    rest. The final models are trained on all texts.
    """
    examples = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
        (F.xxhash64("text") % _CALIBRATION_MODULUS == 0).alias("calibrates"),
    )
    counts = _collect_ngram_counts(examples, order)
    rejections = _calibrate(
        examples.filter("calibrates"), _fit_models(counts, "n_trial"), order
    )
    models = _fit_models(counts, "n")
    pooled = rejections.get(None, Rejection())
    return LanguageModels(
        order, models, {name: rejections.get(name, pooled) for name in models}
    )


def drop_unknown_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out rejected rows, preserving all columns. Each row is classified independently."""
    return docs.filter(~models.verdict(docs.sparkSession)["rejected"])


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using models trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_models(docs.filter(~is_held_out())).verdict(spark)
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("verdict")
    )
    return scored.select("doc_id", "held_out", "verdict.*")
