import hashlib
import random
import re
import string
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestmill.llm import queries, repeats
from nestmill.llm.repeats import annotate_repeats, remove_repeats
from nestmill.llm.suffix_array import permuted_common_prefixes, suffix_array
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    prose,
    read_sample_table,
)
from tests.support import to_multiset, fail_first_task_attempt

_RUNS = st.tuples(st.text("\0ab\xff", min_size=1, max_size=4), st.integers(1, 60))
REPETITIVE_BYTES = st.lists(_RUNS, max_size=12).map(
    lambda runs: "".join(pattern * count for pattern, count in runs).encode("latin-1")
)
LETTERS = re.compile(rf"[^\s{re.escape(string.punctuation)}]+".encode())


def brute_force_remove_repeats(texts, length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[start : start + length]
        for d in encoded
        for start in range(len(d) - length + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def find_ngram_spans(data, n_words):
    """Return the byte spans of all word n-grams, including variants trimmed at punctuation.

    A variant may start at the first word's last run of letters and may end after the last
    word's first run of letters.
    """
    word_spans = [match.span() for match in re.finditer(rb"\S+", data)]
    letter_spans = [
        [match.span() for match in LETTERS.finditer(data, *span)] or [span]
        for span in word_spans
    ]
    return {
        (start, stop)
        for first, last in enumerate(range(n_words - 1, len(word_spans)))
        for start in (word_spans[first][0], letter_spans[first][-1][0])
        for stop in (word_spans[last][1], letter_spans[last][0][1])
    }


def brute_force_passages(texts, length, n_words):
    """Yield the spans covered by repeated byte windows or word n-grams for each text."""
    encoded = [(text or "").encode() for text in texts]
    ngram_spans_by_text = [find_ngram_spans(data, n_words) for data in encoded]
    counts = Counter(
        data[a:b]
        for data, ngram_spans in zip(encoded, ngram_spans_by_text)
        for a, b in ngram_spans
    )
    for data, ngram_spans, (window_spans, _) in zip(
        encoded, ngram_spans_by_text, brute_force_remove_repeats(texts, length)
    ):
        mask = bytearray(len(data))
        for start, stop in window_spans + [
            (a, b) for a, b in ngram_spans if counts[data[a:b]] > 1
        ]:
            mask[start:stop] = b"x" * (stop - start)
        yield [match.span() for match in re.finditer(b"x+", mask)]


def assert_valid_suffix_array(data):
    symbols = np.frombuffer(data, np.uint8)
    order = suffix_array(symbols)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    prefixes = [data[start : start + 20] for start in order]
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert permuted_common_prefixes(symbols, order, 20)[order].tolist() == expected


@settings(max_examples=150)
@given(st.binary(max_size=300) | REPETITIVE_BYTES)
def test_induced_sorting_matches_naive_suffix_sort(data):
    assert_valid_suffix_array(data)


def test_induced_sorting_handles_deep_recursion():
    shorter, longer = b"a", b"ab"
    while len(longer) < 6_000:
        shorter, longer = longer, longer + shorter
    assert_valid_suffix_array(longer)
    assert_valid_suffix_array(prose(1, 700).encode() * 2)


def test_repeat_removal_matches_brute_force_on_edge_case_rows(spark):
    passage = prose(1, 20)[:40]
    other_text = prose(2, 20)
    texts = [
        *make_edge_case_texts(),
        *[f"<{passage}>", f"[{passage}]", f"({passage[:39]})"],
        *[other_text[:25], other_text[25:], other_text],
        *["z" * 40, "y" * 41, "ab" * 30, "é" * 50, prose(3, 12) * 2],
        prose(0, 60_000)[65_500:65_600],
        *[prose(4, 30)] * 3,
    ]
    doc_ids = [*range(len(texts) - 4), 0, None, 5, 5]
    docs = make_documents_df(spark, texts, doc_ids, key="mine", result="too", data=1)
    annotated_df = annotate_repeats(docs, min_length=40)
    assert to_multiset(annotated_df) == to_multiset(
        (doc_id, text, "mine", "too", 1, *result)
        for doc_id, text, result in zip(
            doc_ids, texts, brute_force_remove_repeats(texts, 40)
        )
    )


def test_hot_anchor_is_refined_to_bound_shard_size(spark, shuffled_joins, monkeypatch):
    original_search = repeats._search_shard

    def bounded_search(shard, length):
        if shard["data"].nbytes > 12_000:
            raise MemoryError("the shard is too large")
        return original_search(shard, length)

    monkeypatch.setattr(repeats, "_search_shard", bounded_search)
    rng = random.Random(0)
    shared_text = prose(5, 20)[:21]
    affixes = ["".join(rng.choices("abcdefgh", k=10)) for _ in range(3_000)]
    texts = [
        prefix + shared_text + suffix
        for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    annotated_df = annotate_repeats(
        make_documents_df(spark, texts), min_length=24, shard_bytes=2_000
    )
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(brute_force_remove_repeats(texts, 24))
    ]
    assert to_multiset(annotated_df.drop("text")) == to_multiset(expected)


def test_removal_preserves_columns_and_utf8_boundaries_on_task_retry(spark):
    passage = prose(6, 20)
    # The two accented letters share a UTF-8 lead byte, so the repeat ends mid-character.
    docs = make_documents_df(
        spark, [f"1{passage}é!", f"2{passage}è?", None, "short"], kept="mine"
    )
    deduplicated_df = remove_repeats(fail_first_task_attempt(docs), min_length=40)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        zip(range(4), ["1!", "2?", None, "short"], ["mine"] * 4)
    )


@pytest.mark.parametrize("texts", [[], ["nothing repeats here"]])
def test_corpus_without_repeats_is_unchanged(spark, texts):
    assert to_multiset(remove_repeats(make_documents_df(spark, texts))) == to_multiset(
        enumerate(texts)
    )


def test_51_word_passage_below_min_length_is_reported_but_not_removed(spark, tmp_path):
    passage, fifty_words = prose(7, 51), prose(8, 50)
    texts = [
        f"One {passage} two",
        f"Three.{passage}!",
        f"a {fifty_words} b",
        f"c {fifty_words} d",
        "",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_passage_stats = [(len(passage), 1)] * 2 + [(0, 0)] * 3
    assert to_multiset(queries.repeated_passages(spark, str(tmp_path))) == to_multiset(
        (
            doc_id,
            len(text),
            0,
            0,
            hashlib.sha256(text.encode()).hexdigest(),
            *expected_passage_stats[doc_id],
        )
        for doc_id, text in enumerate(texts)
    )


def test_edge_case_passages_match_brute_force_without_affecting_removal(
    spark, shuffled_joins
):
    rng = random.Random(0)
    words = prose(9, 70_000).split()
    starts = [0, *range(65_480, 65_600, 13), *rng.choices(range(3_000), k=150), 69_988]
    quotes = [
        " ".join(words[start : start + rng.choice([11, 12, 13, 30])])
        for start in starts
    ]
    texts = [
        *make_edge_case_texts(),
        " ".join(words),
        *[
            rng.choice(["{}", "so {} too", "so.{}!too", "({})", "s{}"]).format(q)
            for q in quotes
        ],
        *["a " * 12, "b " * 13, "ü ö " * 90, f"{prose(10, 12)}\n" * 2],
        *[prose(11, 12)] * 2,
        *[prose(12, 12)] * 2,
    ]
    doc_ids = [*range(len(texts) - 4), 0, None, 5, 5]
    docs = make_documents_df(spark, texts, doc_ids, key="mine", passages="replaced")
    annotated_df = annotate_repeats(docs, min_length=100, passage_words=12)
    expected = zip(
        doc_ids,
        texts,
        brute_force_remove_repeats(texts, 100),
        brute_force_passages(texts, 100, 12),
    )
    assert to_multiset(
        annotated_df.select("doc_id", "text", "key", "spans", "kept", "passages")
    ) == to_multiset(
        (doc_id, text, "mine", *result, passages)
        for doc_id, text, result, passages in expected
    )


def test_passage_words_must_be_at_least_three(spark):
    with pytest.raises(ValueError, match="at least 3"):
        annotate_repeats(make_documents_df(spark, []), passage_words=2)
    assert annotate_repeats(make_documents_df(spark, []), passage_words=3).isEmpty()


def test_repeats_match_brute_force_on_sample_documents(spark, small_dir):
    docs = read_sample_table(small_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, (spans, remaining) in zip(
            docs, brute_force_remove_repeats([doc["text"] for doc in docs], 400)
        )
        for n_bytes in [len(doc["text"].encode())]
    ]
    passages = brute_force_passages([doc["text"] for doc in docs], 400, 51)
    expected = [
        (*row, sum(stop - start for start, stop in passage_spans), len(passage_spans))
        for row, passage_spans in zip(expected, passages)
    ]
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )
