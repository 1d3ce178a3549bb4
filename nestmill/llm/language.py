"""Language identification using logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample, and a holdout split of that sample is used to calibrate the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, octet_length

from nestmill.columns import top_level_column, unique_column_name
from nestmill.llm.batches import (
    ROW_BYTES,
    map_slices,
    sizes_to_offsets,
    iter_slices,
    make_text_udf,
    as_valid_utf8,
)
from nestmill.llm.softmax_regression import Ftrl, SparseRows, fit_temperature, softmax
from nestmill.llm.steps import deterministic_uniform
from nestmill.session import register_pickle_by_value

UNDETERMINED = "und"

MAX_NGRAM = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Limit the rows per slice so that a row index and a feature index can be packed into 32 bits.
_SLICE_BYTES = ROW_BYTES << (30 - FEATURE_BITS)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_FITTED_MODEL_SCHEMA = "places array<bigint>, values array<float>, temperature double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size depends only on the number of languages."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its probability."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            logits = _vectorize(texts, self.idf).times(self.weights)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = softmax(logits[has_letter] / self.temperature)
            label_ids[has_letter], scores[has_letter] = probabilities.argmax(
                1
            ), probabilities.max(1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 8_000,
    max_example_bytes: int = 24 << 20,
    trainer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows where either is null.

    The sample has at most ``max_examples`` distinct texts, and the sampling rate targets a total
    size of at most ``max_example_bytes``. Returns an empty model if there is no labelled text.
    """
    labelled = docs.dropna(subset=["text", "lang"]).select(
        as_valid_utf8(), col("lang").cast("string")
    )
    language_stats = (
        labelled.groupBy("lang").agg(count("*"), F.sum(octet_length("text"))).collect()
    )
    if not language_stats:
        return LanguageModel([], np.empty(0), np.empty(0), 1.0)
    languages, n_texts, n_bytes = map(np.array, zip(*sorted(language_stats)))
    idf = _inverse_document_frequencies(labelled, n_texts.sum())

    # Allocate half of the sample proportionally and half uniformly, to oversample rare languages.
    proportions = (n_texts / n_texts.sum() + 1 / len(languages)) / 2
    rates = proportions * np.minimum(
        max_examples / n_texts, max_example_bytes / (n_bytes + 1)
    )
    rate = map_from_arrays(lit(languages.tolist()), lit(rates.tolist()))[col("lang")]
    candidates = (
        labelled.where(deterministic_uniform("text") < rate)
        .distinct()
        .withColumn("turn", deterministic_uniform("lang", "text"))
    )
    sample = candidates.orderBy("turn").limit(max_examples)

    # Fit on an executor, so that only the nonzero weights are collected to the driver.
    register_pickle_by_value()
    fitted = sample.groupBy().applyInArrow(
        lambda texts: _fit(texts.sort_by("turn"), languages, idf, trainer),
        _FITTED_MODEL_SCHEMA,
    )
    weights = np.zeros((N_FEATURES, len(languages)), np.float32)
    temperature = 1.0
    for indices, values, temperature in fitted.collect():
        weights.flat[indices] = values
    return LanguageModel(languages.tolist(), idf, weights, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full text.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model is
    empty. Ties go to the language that sorts first.
    """
    prediction_col = unique_column_name(docs, "prediction")
    output_columns = {
        field: top_level_column(prediction_col)[field]
        for field in ("lang_pred", "score")
    }
    return (
        docs.withColumn(prediction_col, _predict_language(docs, model))
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    prediction_col = unique_column_name(docs, "prediction")
    is_allowed = top_level_column(prediction_col)["lang_pred"].isin(
        model.languages if languages is None else languages
    )
    is_confident = top_level_column(prediction_col)["score"] >= min_score
    return (
        docs.withColumn(prediction_col, _predict_language(docs, model))
        .where(is_allowed & is_confident)
        .drop(prediction_col)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(**broadcast_params.value).predict(texts)

    return make_text_udf(predict, "lang_pred string, score double")(as_valid_utf8())


def _inverse_document_frequencies(texts: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_freqs = np.bincount(
            np.concatenate(
                [counts.features for counts in _iter_ngram_counts(batch["text"])]
            )
        )
        return pa.record_batch(
            {"feature": doc_freqs.nonzero()[0], "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_slices(
        texts.select("text"), count_doc_freqs, "feature long, holders long", 4 << 20
    )
    features, doc_freqs = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    # Unseen n-grams carry no signal, so their IDF stays 0 to avoid inflating a vector's norm.
    idf = np.zeros(N_FEATURES, np.float32)
    idf[features.to_numpy()] = 1 + np.log((1 + n_texts) / (1 + doc_freqs.to_numpy()))
    return idf


def _fit(
    sample: pa.Table, languages: np.ndarray, idf: np.ndarray, trainer: Ftrl
) -> pa.Table:
    """Fit and calibrate the model, returning one row with the nonzero weights and temperature."""
    texts = sample["text"].to_pylist()
    labels = np.searchsorted(languages, sample["lang"].to_pylist())
    n_holdout = len(texts) // 8
    examples = _build_training_examples(texts[n_holdout:], labels[n_holdout:], idf)
    weights = trainer.fit(*examples, shape=(N_FEATURES, len(languages)))
    vectors, labels = _build_training_examples(
        texts[:n_holdout], labels[:n_holdout], idf
    )
    temperature = fit_temperature(vectors.times(weights), labels)
    indices = np.flatnonzero(weights)
    values = weights[weights != 0]
    return pa.table(
        {"places": [indices], "values": [values], "temperature": [temperature]}
    )


def _build_training_examples(
    texts: list[str], labels: np.ndarray, idf: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return feature vectors and labels for each full text and a short random excerpt of it.

    Excerpts add harder examples, since long texts alone are too easy to learn much from.
    """
    starts = np.random.default_rng(0).random(len(texts)) * [
        len(text) - 30 for text in texts
    ]
    excerpts = [
        text[start : start + 30]
        for text, start in zip(texts, starts.clip(0).astype(int))
    ]
    return _vectorize(pa.array(texts + excerpts, pa.string()), idf), np.tile(labels, 2)


def _vectorize(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    return SparseRows.stacked(
        [_tf_idf(counts, idf) for counts in _iter_ngram_counts(texts)]
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequencies."""
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    rows = counts.rows
    values /= np.sqrt(np.bincount(rows, values**2)).clip(1e-9)[rows]
    return SparseRows(counts.offsets, counts.features, values)


def _iter_ngram_counts(texts: pa.Array) -> Iterator[SparseRows]:
    """Yield n-gram counts for consecutive slices of the texts; empty input yields one slice."""
    for row_slice in list(iter_slices(texts, _SLICE_BYTES)) or [slice(0)]:
        yield _count_ngrams(texts[row_slice])


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text, lowercased and padded with a space on each side."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).clip(
        ord(" ")
    )
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    row_keys = np.repeat(row_start_keys[:-1], np.fromiter(map(len, padded), int))
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        in_same_text = row_keys[offset:] == row_keys[: len(hashes)]
        keys.append((row_keys[offset:] | hashes >> (32 - FEATURE_BITS))[in_same_text])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = (unique_keys & (N_FEATURES - 1)).astype(np.int32)
    return SparseRows(np.searchsorted(unique_keys, row_start_keys), features, counts)
