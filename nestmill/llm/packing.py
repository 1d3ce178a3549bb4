"""Pack documents into training sequences using best-fit bin packing on a length histogram.

Pieces of equal length are interchangeable, so best-fit decreasing can operate on counts, updating
whole groups of sequences with the same remaining capacity at once (Krell et al., 2021; Ding et al.,
2024). The size of the plan depends only on the sequence length. Each piece is then assigned to a
planned slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from nestmill.llm.batches import (
    map_slices,
    sizes_to_offsets,
    expand_ranges,
    as_valid_utf8,
)
from nestmill.llm.steps import materialize
from nestmill.llm.vocabularies import JsonVocabulary
from nestmill.llm.words import CACHE_SLICE_BYTES

# Target size of the hash buckets used to rank pieces of the same length in parallel.
PIECES_PER_BUCKET = 200

# Cap the buckets per length, because a single task computes the running total of their sizes.
MAX_BUCKETS = 100_000

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


class Slots(NamedTuple):
    """Slots for ``count`` equal-length pieces, ``per_sequence`` in each consecutive sequence."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a position in a sequence.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    one token. Only documents longer than ``capacity`` are split; the first piece may be shorter and
    the rest are full length. Every row is packed, including those with duplicate or null ids.

    The output has ``doc_id``, ``piece``, ``start`` (position in the document), ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids), ``ids`` (if ``with_ids``), ``sequence_id`` and
    ``offset``. The assignment is deterministic for the same documents.
    """
    get_vocabulary = JsonVocabulary.on_workers(docs.sparkSession, vocabulary_path)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = _split_into_pieces(
            batch["doc_id"], get_vocabulary().encode(batch["text"]), end_id, capacity
        )
        return pieces if with_ids else pieces.drop_columns("ids")

    texts = docs.select(col("doc_id").cast("bigint"), as_valid_utf8())
    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    return _assign_slots(
        materialize(map_slices(texts, tokenize_and_split, schema, CACHE_SLICE_BYTES)),
        capacity,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and piece ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a packing plan by running best-fit decreasing on a histogram of piece lengths.

    A group is a range of sequences with the same remaining capacity. Each length opens at most one
    group and splits at most two, so there are at most three groups per length.
    """
    groups: list[tuple[int, int, int]] = []
    plan, n_sequences = [], 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < n_pieces:
            best_fit_idx = bisect_left(groups, (length,))
            if best_fit_idx < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = n_sequences
                group_size = -((rank - n_pieces) // (capacity // length))
                n_sequences += group_size
            # After receiving a piece, a sequence remains the best fit as long as another one fits.
            per_sequence = min(free_space // length, n_pieces - rank)
            n_used = min(group_size, (n_pieces - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < group_size:
                insort(
                    groups, (free_space, first_sequence + n_used, group_size - n_used)
                )
    return plan


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    rows = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
    stop = doc_lengths[rows] - (n_pieces[rows] - 1 - piece_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    bounds = sizes_to_offsets(stop - start)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids_crc32": [
                zlib.crc32(piece_tokens) for piece_tokens in np.split(ids, bounds[1:-1])
            ],
            "ids": pa.ListArray.from_arrays(bounds, ids),
        }
    )


def _assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Join each piece to its slot. The histogram and plan sizes are bounded by the capacity."""
    spark = pieces.sparkSession
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    plan = spark.createDataFrame(pa.table(list(slots.T), names=Slots._fields))
    ranked = _rank_within_length(
        pieces, plan.groupBy("length").agg(F.sum("count").alias("count"))
    )

    slot_idx = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div per_sequence")
    offset = col("first_offset") + slot_idx % col("per_sequence") * col("length")
    return (
        ranked.join(broadcast(plan), "length")
        .where((slot_idx >= 0) & (slot_idx < col("count")))
        .select(
            *pieces.columns, sequence_id.alias("sequence_id"), offset.alias("offset")
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, using hash buckets to avoid partition skew."""
    sort_keys = ["doc_id", "piece", "start", "ids_crc32"]
    n_buckets = least(ceil(col("count") / PIECES_PER_BUCKET), lit(MAX_BUCKETS))
    bucketed = pieces.join(broadcast(histogram), "length").select(
        *pieces.columns, pmod(xxhash64(*sort_keys), n_buckets).alias("lane")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", (running_count - col("count")).alias("lane_start"))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy(*sort_keys)) - 1
    )
    return bucketed.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("lane_start") + rank_in_bucket
    )
