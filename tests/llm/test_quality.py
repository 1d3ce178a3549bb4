import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import struct

from nestmill.llm import queries
from nestmill.llm.decision_lists import Rule, Threshold, first_match, learn_rules
from nestmill.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from nestmill.queries.inputs import load
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    prose,
    read_sample_table,
)
from tests.support import to_multiset, get_physical_plan, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL_RULE = Rule((Threshold("symbols_per_word", ">", 0.5),), 1, 0)


def brute_force_quality(text):
    """Return the expected quality counts and whether the base rules reject the text."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = dict(zip("abcd", rng.random((4, 4_000))))
    true_labels = (features["a"] > 0.6) & (features["b"] < 0.4) | (features["c"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(4_000) < 0.01))
    rule_matches = [
        np.all([t.holds(features[t.statistic]) for t in r.thresholds], 0) for r in rules
    ]
    assert np.mean(np.any(rule_matches, 0) == true_labels) > 0.99
    assert sum(len(rule.thresholds) for rule in rules) <= 8


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_constant_feature(labels):
    assert learn_rules({"a": np.ones(len(labels))}, np.array(labels, bool)) == []


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule((Threshold("id", ">", 0.5), Threshold("id", "<", 1.5)), 1, 0),
        Rule((Threshold("id", ">", 0.5),), 1, 0),
    ]
    matches_df = spark.range(3).select(first_match(rules, struct("id")))
    assert rows(matches_df) == [(None,), ("id > 0.5 AND id < 1.5",), ("id > 0.5",)]


def test_counts_match_brute_force_on_edge_case_rows(spark):
    unique_words = [f"w{i}" for i in range(30)]
    texts = [
        *make_edge_case_texts(),
        *[
            "a a a",
            "a a a a",
            "a b c\na b c\n \n \na b c\r\na b c",
            prose(1, 49),
            prose(1, 50),
        ],
        *[" ".join(unique_words + ["x"] * n_repeats) for n_repeats in (30, 31)],
    ]
    docs = make_documents_df(
        spark, texts, [1] * len(texts), statistics="mine", kept="replaced"
    )
    quality_df = evaluate_quality(docs, []).select(
        "text", *COUNT_COLUMNS, "base_failed", "kept", "statistics"
    )
    expected = zip(texts, map(brute_force_quality, texts))
    assert to_multiset(quality_df) == to_multiset(
        (text, *result, not result[-1], "mine") for text, result in expected
    )


def test_filter_evaluates_udf_once_and_preserves_columns(spark):
    clean_text = prose(2, 80)
    docs = make_documents_df(
        spark,
        [clean_text, clean_text.replace(" ", " # # "), "short", None],
        rule="mine",
    )
    filtered_df = filter_by_quality(docs, [SYMBOL_RULE])
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert rows(filtered_df) == [(0, clean_text, "mine")]


def test_handles_null_duplicate_and_unmatched_labels(spark):
    texts = [
        prose(seed, 80).replace(" ", " " if seed % 2 else " ### ") for seed in range(12)
    ]
    labels = [(seed, seed % 2) for seed in range(12)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (99, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    (rule,) = learn_quality_rules(
        make_documents_df(spark, texts * 2, [*range(12)] * 2, quality=1), labels
    )
    assert (rule.positives, rule.negatives) == (6, 0)
    assert learn_quality_rules(make_documents_df(spark, []), labels) == []


def test_learned_rules_generalize_to_holdout_set(spark, sample_dir):
    docs, labels = (load(spark, sample_dir, name) for name in ("documents", "labels"))
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"), max_examples=150)
    holdout_df = evaluate_quality(docs, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = to_multiset(
        holdout_df.where("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, True] >= 49 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_quality_results_match_brute_force_on_sample_documents(spark, small_dir):
    results = queries.document_quality_results(spark, small_dir).collect()
    docs = read_sample_table(small_dir, "documents")
    expected = [(doc["doc_id"], *brute_force_quality(doc["text"])) for doc in docs]
    assert to_multiset(row[:7] for row in results) == to_multiset(expected)
    assert all(
        row.kept == (not row.base_failed and row.rule is None) for row in results
    )
    assert any(row.rule and not row.base_failed for row in results)
