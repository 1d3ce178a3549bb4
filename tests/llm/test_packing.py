import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nestmill.llm import queries
from nestmill.llm.packing import assemble_sequences, pack_documents, plan_slots
from nestmill.llm.vocabularies import vocabulary_path
from tests.llm.corpora import make_documents_df, make_edge_case_texts, read_sample_table
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    temporary_spark_conf,
    get_largest_partition_fraction,
)

VOCABULARY_PATH = vocabulary_path(queries.BYTE_VOCABULARY)
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(placements):
    """Assert (sequence, offset, length) placements are contiguous; return sorted sequence loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    return sorted(loads.values())


def expected_pieces(doc_id, text, capacity):
    token_ids = REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [
        0
    ]
    stops = range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity)
    for piece_index, stop in enumerate(stops):
        piece_ids = token_ids[max(stop - capacity, 0) : stop]
        checksum = zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids))
        yield doc_id, piece_index, stop - len(piece_ids), len(
            piece_ids
        ), checksum, piece_ids


@settings(max_examples=200)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    plan = plan_slots(Counter(lengths), 16)
    placements = [
        (
            slots.first_sequence + sequence,
            slots.first_offset + index * slots.length,
            slots.length,
        )
        for slots in plan
        for sequence, index in (
            divmod(rank, slots.per_sequence) for rank in range(slots.count)
        )
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert get_contiguous_loads(placements) == best_fit_loads(lengths, 16)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length + 1 for length in range(1, 2049)}
    plan = plan_slots(histogram, 2048)
    assert sum(slots.count for slots in plan) == sum(histogram.values())
    assert len(plan) < 10_000


def test_packs_edge_case_rows_without_losing_tokens(spark):
    texts = make_edge_case_texts()
    doc_ids = [None, None, 2, 3, 4, 4, *range(6, len(texts))]
    docs = make_documents_df(spark, texts, doc_ids, length="mine", lane=1)
    packed_df = pack_documents(docs, VOCABULARY_PATH, end_id=0, capacity=64).cache()
    expected = [
        piece for row in zip(doc_ids, texts) for piece in expected_pieces(*row, 64)
    ]
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(expected)
    assert (
        max(
            get_contiguous_loads(
                packed_df.select("sequence_id", "offset", "length").collect()
            )
        )
        <= 64
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[piece.offset : piece.offset + piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_skewed_length_is_ranked_across_partitions(spark):
    with temporary_spark_conf(spark, NO_BROADCAST):
        packed_df = pack_documents(
            make_documents_df(spark, ["a b"] * 6_000),
            VOCABULARY_PATH,
            end_id=0,
            capacity=10,
        )
        assert get_largest_partition_fraction(packed_df) < 0.3
        placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert get_contiguous_loads(placements) == [9] * 2_000


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), VOCABULARY_PATH, end_id=0
        ).collect()
        == []
    )


def test_packed_pieces_match_reference_on_sample_documents(spark, small_dir):
    packed_rows = queries.packed_pieces(spark, small_dir).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        piece[:5]
        for doc in read_sample_table(small_dir, "documents")
        for piece in expected_pieces(doc["doc_id"], doc["text"], 2048)
    )
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert loads == best_fit_loads([row.length for row in packed_rows], 2048)
