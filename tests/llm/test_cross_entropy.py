import math
from collections import Counter
from statistics import median

import pytest
from pyspark.sql.functions import pmod, xxhash64

from nestmill.llm import queries
from nestmill.llm.cross_entropy import cross_entropy_difference
from tests.llm.corpora import make_documents_df, prose, read_sample_table

EDGE, UNKNOWN = "<edge>", "<unknown>"


class ReferenceModel:
    """Reference n-gram language model with interpolated absolute discounting."""

    def __init__(self, ngrams, n_tokens):
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        self.kinds = Counter(ngram[:-1] for ngram in self.counts)
        self.totals = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.n_tokens = n_tokens

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / self.n_tokens
        )
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        weight = (
            max(self.counts[ngram] - 0.7, 0)
            + 0.7 * self.kinds[ngram[:-1]] * lower_order_prob
        )
        return weight / self.totals[ngram[:-1]]


def brute_force_cross_entropy(docs, target, order, vocab_size):
    docs, target = (
        df.select("doc_id", "text", pmod(xxhash64("text"), 2)).collect()
        for df in (docs.fillna(""), target.fillna(""))
    )
    counts = Counter(word for _, text, _ in target for word in text.lower().split())
    vocab = sorted((w for w in counts if counts[w] > 1), key=lambda w: (-counts[w], w))[
        :vocab_size
    ]

    def to_ngrams(text):
        words = [word if word in vocab else UNKNOWN for word in text.lower().split()]
        tokens = [EDGE] * (order - 1) + words + [EDGE]
        return list(zip(*(tokens[start:] for start in range(order))))

    models = {
        fold: [
            ReferenceModel(
                [g for _, t, f in texts if f != fold for g in to_ngrams(t)],
                len(vocab) + 2,
            )
            for texts in (target, docs)
        ]
        for fold in (0, 1)
    }
    for doc_id, text, fold in sorted(docs):
        ngrams = to_ngrams(text)
        losses = [
            -sum(math.log2(m.probability(g)) for g in ngrams) / len(ngrams)
            for m in models[fold]
        ]
        yield doc_id, len(ngrams), *losses, losses[0] - losses[1]


@pytest.mark.parametrize("order", [2, 3])
def test_losses_match_reference_model(spark, shuffled_joins, order):
    in_domain = [prose(seed, 80, "a b") for seed in range(12)]
    out_of_domain = [prose(seed, 80, "a c d") for seed in range(12)]
    texts = [
        *in_domain[:4],
        *out_of_domain,
        None,
        "",
        " \n",
        "A\tB",
        out_of_domain[0],
        prose(1, 20_000, "b c"),
    ]
    docs = make_documents_df(spark, texts, score="mine", fold=7)
    target = make_documents_df(spark, [*in_domain, None])
    scores = cross_entropy_difference(
        docs, target, order=order, vocabulary_size=20, max_broadcast=25
    )
    actual = sorted(scores.collect())
    for row, expected in zip(
        actual, brute_force_cross_entropy(docs, target, order, 20), strict=True
    ):
        assert tuple(row) == pytest.approx(expected, abs=1e-5)
    assert max(row.score for row in actual[:4]) < min(row.score for row in actual[4:16])


@pytest.mark.parametrize(("order", "max_broadcast"), [(1, 5), (2, 0), (2, 5), (3, 5)])
def test_scores_include_words_too_rare_or_long_to_broadcast(
    spark, shuffled_joins, monkeypatch, order, max_broadcast
):
    monkeypatch.setattr("nestmill.llm.cross_entropy._PASS_TOKENS", 500)
    in_domain = [f"{prose(seed, 80, 'a b')} {'long' * 20}" for seed in range(12)]
    texts = [
        *in_domain[:4],
        in_domain[0],
        *(prose(seed, 80, "a c d") for seed in range(6)),
        None,
        "A",
    ]
    docs = make_documents_df(spark, texts)
    target = make_documents_df(spark, in_domain)
    scores = cross_entropy_difference(
        docs, target, order=order, max_broadcast=max_broadcast
    )
    actual = sorted(scores.collect())
    for row, expected in zip(
        actual, brute_force_cross_entropy(docs, target, order, None), strict=True
    ):
        assert tuple(row) == pytest.approx(expected, abs=1e-5)


def test_distinguishes_large_vocabulary_tail_from_unknown_words(spark):
    words = [f"w{i:05}" for i in range(33_000)]
    target = make_documents_df(
        spark, [" ".join(words) + " " * n_spaces for n_spaces in range(8)]
    )
    docs = make_documents_df(spark, [" ".join(words[-50:]), prose(0, 50)])
    in_vocab, out_of_vocab = sorted(cross_entropy_difference(docs, target).collect())
    assert in_vocab.target_loss < 3 and out_of_vocab.target_loss > 10


def test_untrained_model_is_uniform_and_rows_are_aggregated_by_id(spark):
    docs = make_documents_df(spark, ["a b", "a b", "a b"], [1, 1, None])
    scores = cross_entropy_difference(docs, make_documents_df(spark, []))
    assert set(scores.collect()) == {(1, 6, 1.0, 1.0, 0.0), (None, 3, 1.0, 1.0, 0.0)}


def test_empty_input_returns_no_scores(spark):
    assert (
        cross_entropy_difference(
            make_documents_df(spark, []), make_documents_df(spark, ["a a"])
        ).collect()
        == []
    )


def test_low_quality_sample_documents_are_less_similar_to_target(spark, sample_dir):
    scores = dict(
        queries.target_similarity_scores(spark, sample_dir)
        .select("doc_id", "score")
        .collect()
    )
    assert scores.keys() == {
        doc["doc_id"] for doc in read_sample_table(sample_dir, "documents")
    }
    labels = read_sample_table(sample_dir, "labels")
    low_quality, high_quality = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == q] for q in (0, 1)
    )
    assert sum(score < median(low_quality) for score in high_quality) > 0.85 * len(
        high_quality
    )
