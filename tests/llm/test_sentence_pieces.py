import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from nestmill.llm import queries
from nestmill.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from nestmill.llm.vocabularies import TOKEN_IDS_TYPE, vocabulary_path
from tests.llm.corpora import (
    TRICKY_TEXTS,
    make_documents_df,
    make_edge_case_texts,
    read_sample_table,
)
from tests.support import to_multiset, get_physical_plan, rows

MODEL_PATH = vocabulary_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = PieceModel(Path(MODEL_PATH).read_bytes())

_PIECES = (
    "<unk> <s> </s> <0x20> <0xC3> <0xA9> <0xE2> <0x96> <0x81> <0xFF> ▁ ▁▁ ▁the ing"
)
EDGE_CASE_IDS = st.sampled_from(REFERENCE_TOKENIZER.piece_to_id(_PIECES.split()))


@given(TRICKY_TEXTS)
def test_encode_matches_reference_tokenizer(texts):
    token_ids = MODEL.encode(pa.array(texts), add_begin=True, add_end=True)
    assert token_ids.to_pylist() == REFERENCE_TOKENIZER.encode(
        texts, add_bos=True, add_eos=True
    )


def test_tied_scores_merge_leftmost_first():
    runs = [character * size for character in " a=" for size in range(70)]
    assert MODEL.encode(
        pa.array(runs), False, False
    ).to_pylist() == REFERENCE_TOKENIZER.encode(runs)


@given(st.lists(st.lists(EDGE_CASE_IDS, max_size=6), min_size=100, max_size=200))
def test_decode_matches_reference_tokenizer(id_lists):
    assert MODEL.decode(pa.array(id_lists, TOKEN_IDS_TYPE)).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in id_lists
    ]


def test_encodes_edge_case_rows_independently_without_shuffle(spark):
    texts = make_edge_case_texts()
    doc_ids = [None, None, *[7] * (len(texts) - 2)]
    docs = make_documents_df(spark, texts, doc_ids, encoded="mine", decoded=1)
    encoded_df = encode_pieces(docs, MODEL_PATH, add_end=True, with_decoded=True)
    expected = REFERENCE_TOKENIZER.encode([text or "" for text in texts], add_eos=True)
    assert encoded_df.columns == ["doc_id", "text", "encoded", "decoded", "ids"]
    assert get_physical_plan(encoded_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, text, "mine", REFERENCE_TOKENIZER.decode(token_ids), token_ids)
        for doc_id, text, token_ids in zip(doc_ids, texts, expected)
    )


def test_null_lists_and_null_ids_decode_to_empty_strings(spark):
    token_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    pieces_df = spark.createDataFrame(
        [(None,), ([],), ([token_id, None, token_id],)], "pieces array<bigint>"
    )
    decoded_df = decode_pieces(pieces_df, MODEL_PATH, "pieces").select("decoded")
    assert rows(decoded_df) == [("",), ("",), ("the the",)]


def test_empty_input_produces_no_rows(spark):
    assert encode_pieces(make_documents_df(spark, []), MODEL_PATH).collect() == []


def test_rejects_model_that_removes_extra_whitespace(spark, tmp_path):
    # Build a synthetic variant of the model with remove_extra_whitespaces enabled.
    model_bytes = Path(MODEL_PATH).read_bytes()
    (tmp_path / "tidy.model").write_bytes(model_bytes + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="another result"):
        encode_pieces(make_documents_df(spark, []), str(tmp_path / "tidy.model"))


def test_round_trips_match_reference_on_sample_documents(spark, small_dir):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in read_sample_table(small_dir, "documents"):
        token_ids = REFERENCE_TOKENIZER.encode(doc["text"], add_eos=True)
        digests = hash_text(" ".join(map(str, token_ids))), hash_text(
            REFERENCE_TOKENIZER.decode(token_ids)
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert to_multiset(queries.piece_round_trips(spark, small_dir)) == to_multiset(
        expected
    )
