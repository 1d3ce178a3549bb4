import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nestmill.llm import queries
from nestmill.llm.token_counts import count_tokens
from nestmill.llm.vocabularies import JsonVocabulary, vocabulary_path
from nestmill.llm.words import split_words_with_whitespace
from tests.llm.corpora import (
    TRICKY_TEXTS,
    make_documents_df,
    make_edge_case_texts,
    read_sample_table,
)
from tests.support import to_multiset

WORD_VOCABULARY_PATH = vocabulary_path(queries.WORD_VOCABULARY)
BYTE_VOCABULARY_PATH = vocabulary_path(queries.BYTE_VOCABULARY)
REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path)
    for path in (WORD_VOCABULARY_PATH, BYTE_VOCABULARY_PATH)
}
VOCABULARIES = {
    path: JsonVocabulary(Path(path).read_bytes()) for path in REFERENCE_TOKENIZERS
}


def encode_with_reference(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", REFERENCE_TOKENIZERS, ids=["words", "bytes"])
@given(texts=TRICKY_TEXTS)
def test_per_word_tokenization_matches_reference_ids_and_counts(path, texts):
    vocabulary = VOCABULARIES[path]
    expected = [encode_with_reference(path, text) for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected
    words = split_words_with_whitespace(pa.array(texts))
    pre_tokens = words.spell_out(vocabulary.pre_tokens(words.distinct))
    counts = [
        sum(vocabulary.count_pieces(row.values).to_pylist()) for row in pre_tokens
    ]
    assert counts == list(map(len, expected))


@pytest.mark.parametrize("max_broadcast", [0, 30])
def test_edge_case_counts_match_reference_with_and_without_broadcast(
    spark, max_broadcast
):
    texts = make_edge_case_texts()
    docs = make_documents_df(spark, texts, n_tokens="mine", pre_token=1, count=2)
    counts_df = count_tokens(
        docs, WORD_VOCABULARY_PATH, max_broadcast=max_broadcast, sample_fraction=1.0
    )
    assert to_multiset(counts_df) == to_multiset(
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference(WORD_VOCABULARY_PATH, text)),
        )
        for doc_id, text in enumerate(texts)
    )


def test_sentencepiece_model_loaded_from_uri_matches_reference_counts(spark):
    path = Path(vocabulary_path(queries.PIECE_MODEL))
    texts = make_edge_case_texts()
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    counts_df = count_tokens(
        make_documents_df(spark, texts), path.as_uri(), sample_fraction=0.5
    )
    expected = enumerate(len(reference_tokenizer.encode(text or "")) for text in texts)
    assert to_multiset(counts_df.drop("n_bytes")) == to_multiset(expected)


def test_hot_pre_token_too_long_to_broadcast_is_counted_in_every_row(
    spark, shuffled_joins
):
    text = "ab" * 100
    docs = spark.range(9_000).selectExpr("id AS doc_id", f"'{text}' AS text")
    counts_df = count_tokens(docs, WORD_VOCABULARY_PATH).select("n_tokens")
    assert to_multiset(counts_df) == {
        (len(encode_with_reference(WORD_VOCABULARY_PATH, text)),): 9_000
    }


def test_sums_counts_for_duplicate_doc_ids(spark):
    docs = make_documents_df(
        spark, ["a cat", "a cat", "dog", "dog"], [1, 1, None, None]
    )
    assert to_multiset(count_tokens(docs, WORD_VOCABULARY_PATH)) == to_multiset(
        [(1, 10, 4), (None, 6, 2)]
    )


def test_empty_input_produces_no_counts(spark):
    assert (
        count_tokens(make_documents_df(spark, []), WORD_VOCABULARY_PATH).collect() == []
    )


def test_rejects_vocabulary_incompatible_with_per_word_tokenization():
    config = json.loads(Path(BYTE_VOCABULARY_PATH).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="span words"):
        JsonVocabulary(json.dumps(config).encode())


def test_counts_match_reference_on_sample_documents(spark, small_dir):
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 2048)
        for doc in read_sample_table(small_dir, "documents")
        for count in [len(encode_with_reference(WORD_VOCABULARY_PATH, doc["text"]))]
    ]
    assert to_multiset(queries.document_token_counts(spark, small_dir)) == to_multiset(
        expected
    )
