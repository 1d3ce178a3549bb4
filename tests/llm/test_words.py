import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given

from nestmill.llm.batches import ROW_BYTES, iter_slices
from nestmill.llm.steps import most_frequent
from nestmill.llm.words import WordCache, split_words_with_whitespace, split_words
from tests.llm.corpora import TRICKY_TEXTS
from tests.support import to_multiset


def group_words_by_row(words):
    decoded_words = np.array(words.distinct.to_pylist(), object)[words.codes]
    return [list(decoded_words[words.rows == row]) for row in range(words.n_rows)]


@given(TRICKY_TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert (
        group_words_by_row(split_words(pa.array(["skipped", *texts])[1:])) == expected
    )


@given(TRICKY_TEXTS)
def test_words_with_whitespace_concatenate_to_original_text(texts):
    words = split_words_with_whitespace(pa.array(["skipped", *texts])[1:])
    assert ["".join(row) for row in group_words_by_row(words)] == texts


def test_slices_respect_byte_limit_but_never_split_a_text():
    texts = pa.array(["", "", "x" * 1_000, "", "x"])
    bounds = [
        (row_slice.start, row_slice.stop)
        for row_slice in iter_slices(texts, 2 * ROW_BYTES)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 4), (4, 5)]


def test_word_cache_computes_each_word_once_and_is_correct_when_full():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.utf8_length(words)

    default_cache = WordCache(compute_lengths)
    full_cache = WordCache(pc.utf8_length, max_bytes=0)
    for words in (["a", "bb"], [], ["ccc", "a"], ["bb", "ccc"]):
        for cache in (default_cache, full_cache):
            assert cache(pa.array(words, pa.string())).to_pylist() == list(
                map(len, words)
            )
    assert computed_words == ["a", "bb", "ccc"]


def test_most_frequent_keeps_or_drops_tied_rows_together(spark):
    counts_df = spark.createDataFrame(
        [("a", 9), ("b", 4), ("c", 4), ("d", 1)], ["key", "count"]
    )
    assert to_multiset(most_frequent(counts_df, 2)) == to_multiset([("a", 9)])
    assert most_frequent(counts_df, 4).count() == 4
