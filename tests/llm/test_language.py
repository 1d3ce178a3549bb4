import zlib

import numpy as np
import pyarrow as pa
import pytest

from nestmill.llm import queries
from nestmill.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from nestmill.llm.softmax_regression import Ftrl, SparseRows, fit_temperature, softmax
from tests.llm.corpora import make_documents_df, prose, read_sample_table
from tests.support import to_multiset

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka ki ku ta ti", "bb": "lo mo no le me", "cc": "ру да ни ко"}


@pytest.fixture(scope="module")
def model(spark):
    sizes = {"aa": 300, "bb": 100, "cc": 10}
    examples = [
        (prose(i, 40, SYLLABLES[lang]), lang)
        for lang, n in sizes.items()
        for i in range(n)
    ]
    examples += [(None, "zz"), ("unlabelled", None), ("", "aa"), *[examples[0]] * 200]
    return train_language_model(
        spark.createDataFrame(examples, ["text", "lang"]), max_examples=120
    )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    features = np.column_stack([labels, rng.integers(3, 100, 600)]).ravel()
    examples = SparseRows(2 * np.arange(601), features, np.ones(1_200, np.float32))
    weights = Ftrl(l1=2.0).fit(examples, labels, (100, 3))
    assert (examples.times(weights).argmax(1) == labels).all()
    assert np.count_nonzero(weights[3:]) == 0
    assert np.count_nonzero(Ftrl(l1=0.0).fit(examples, labels, (100, 3))[3:]) > 200


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(5_000, 3))
    labels = (softmax(logits).cumsum(1) < rng.random((5_000, 1))).sum(1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_identify_language_handles_edge_cases(spark, model):
    cases = [
        *[(prose(999, 6, syllables), lang) for lang, syllables in SYLLABLES.items()],
        (prose(999, 6, SYLLABLES["cc"]).upper(), "cc"),
        (prose(1, 3, SYLLABLES["aa"]) + " " + prose(2, 100_000, SYLLABLES["bb"]), "bb"),
        *[(text, "und") for text in (None, "", " \n", "12 + 3 = 15!", "\U0001fae8")],
    ] * 2
    docs = make_documents_df(
        spark, [text for text, _ in cases], [None] * 20, prediction="mine", score=7
    )
    actual = identify_language(docs, model).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert to_multiset((row.text, row.lang_pred) for row in actual) == to_multiset(
        cases
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    assert {row.prediction for row in actual} == {"mine"}


def test_batch_predictions_match_single_row_predictions(model):
    texts = pa.array(
        [prose(seed, 2, SYLLABLES[lang]) for seed in range(3) for lang in SYLLABLES]
    )
    expected = [model.predict(texts[i : i + 1])[0].as_py() for i in range(len(texts))]
    assert model.predict(texts).to_pylist() == expected


def test_filter_keeps_only_confident_predictions_in_requested_languages(spark, model):
    texts = [
        prose(7, 30, SYLLABLES["aa"]),
        prose(7, 30, SYLLABLES["bb"]),
        "日本語",
        "123",
        None,
    ]
    docs = make_documents_df(spark, texts)
    assert to_multiset(filter_by_language(docs, model)) == to_multiset(
        enumerate(texts[:2])
    )
    assert to_multiset(
        filter_by_language(docs, model, languages=["aa"])
    ) == to_multiset(enumerate(texts[:1]))


def test_model_without_training_data_predicts_undetermined(spark):
    model = train_language_model(make_documents_df(spark, [], lang="aa"))
    actual = identify_language(make_documents_df(spark, ["word"]), model)
    assert to_multiset(actual) == to_multiset([(0, "word", "und", 0.0)])


def test_held_out_sample_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_table(sample_dir, "documents")
    }
    actual = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    held_out = [
        (row.lang_pred == labels[row.doc_id], row.score)
        for row in actual
        if row.held_out
    ]
    accuracy, confidence = np.mean(held_out, axis=0)
    assert accuracy > 0.98
    assert confidence == pytest.approx(accuracy, abs=0.02)
