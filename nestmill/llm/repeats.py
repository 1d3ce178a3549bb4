"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

A *window* is ``min_length`` bytes of a text. Its *anchor* is its minimizer, the minimum hash of its
n-grams, so equal windows have equal anchors. Consecutive windows usually share an anchor and
together form a *segment*. Segments are sharded by anchor, so all copies of a window land in the
same shard and are adjacent in its suffix array. Each shard can then be searched independently.

Three optimizations keep shards small without losing matches. Segments whose anchor occurs only once
are filtered out. Identical segments are deduplicated and shuffled once with a count. Segments of a
skewed anchor that would overload a shard are re-split with longer, more selective anchors.

Passage length can also be measured in words. Word n-grams (*runs*) shorter than a window are
matched by digest; the window search finds the rest. When runs are reported alongside long windows,
most runs are shorter than a window, so they are prefiltered with word-level anchors.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from nestmill.columns import top_level_column, unique_column_name
from nestmill.functions.json_values import bind
from nestmill.llm.batches import to_bytes_and_offsets, map_slices, mix64, expand_ranges
from nestmill.llm.steps import materialize
from nestmill.llm.suffix_array import permuted_common_prefixes, suffix_array
from nestmill.operators.skew import join_skewed
from nestmill.session import register_pickle_by_value

# Long texts are hashed in chunks of this many windows.
_WINDOWS_PER_CHUNK = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15

_IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = _IS_NON_WHITESPACE & ~np.isin(
    np.arange(256), list(string.punctuation.encode())
)

# A word's hash is the sum of its byte codes. Collisions add candidates but never false matches.
_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64)) * _IS_NON_WHITESPACE

_RUN_FIELDS = pa.struct(
    {"row": pa.int32(), "start": pa.int32(), "stop": pa.int32(), "digest": pa.binary()}
)
_SEGMENT_FIELDS = pa.struct(
    {
        "row": pa.int32(),
        "start": pa.int32(),
        "size": pa.int32(),
        "anchor": pa.int64(),
        "recurs": pa.bool_(),
        "digest": pa.binary(),
    }
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_SPANS_DDL = "array<struct<start: bigint, stop: bigint>>"

# Start, stop and anchor of each segment, and whether the anchor recurs in it.
_Segments = Iterator[tuple[int, int, int, bool]]


def annotate_repeats(
    docs: DataFrame,
    *,
    min_length: int = 400,
    passage_words: int | None = None,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``spans`` (merged byte ranges of repeated windows) and ``kept`` (the remaining bytes).

    A window is repeated if the same ``min_length`` bytes also start anywhere else in the input,
    in the same text or another, overlapping or not. Matches never cross texts. All occurrences
    are removed, including the first. Each row is a separate text, even if its id is duplicated or
    null; ``kept`` is empty for a null text. ``shard_bytes`` is the target input size of each
    suffix array.

    If ``passage_words`` is set, also add ``passages``: the merged ranges covered by a repeated
    window or by a repeated run of that many words (see ``remove_repeats``), regardless of its byte
    length. This does not affect ``spans`` or ``kept``.
    """
    if passage_words is None:
        return _with_repeat_columns(
            docs, min_length, shard_bytes, whole_characters=False
        )
    if passage_words < 3:
        raise ValueError("passage_words must be at least 3")
    annotated = _with_repeat_columns(
        docs,
        min_length,
        shard_bytes,
        whole_characters=False,
        passage_words=passage_words,
    )
    return annotated.withColumn("passages", coalesce("passages", array()))


def remove_repeats(
    docs: DataFrame,
    *,
    min_length: int = 400,
    min_words: int | None = None,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove the spans found by ``annotate_repeats`` from ``text``, keeping all rows and columns.

    A character split by a span boundary is removed entirely. Null texts stay null.

    If ``min_words`` is set, also remove repeated runs of that many words (delimited by ASCII
    whitespace), regardless of byte length. A run still matches if punctuation joins its first or
    last word to text that differs between occurrences.
    """
    other_columns = struct(*map(top_level_column, docs.drop("text").columns)).alias(
        "others"
    )
    packed_docs = docs.select("doc_id", "text", other_columns)
    annotated = _with_repeat_columns(
        packed_docs, min_length, shard_bytes, whole_characters=True, min_words=min_words
    )
    text = when(col("text").isNotNull(), col("kept").cast("string")).alias("text")
    return annotated.select("others.*", text).select(
        *map(top_level_column, docs.columns)
    )


def _with_repeat_columns(
    docs: DataFrame,
    min_length: int,
    shard_bytes: int,
    whole_characters: bool,
    min_words: int | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    data = coalesce(col("text").cast("binary"), lit(b""))
    # Include the text hash in the join key to distinguish rows that share an id.
    join_key = struct("doc_id", xxhash64("text").alias("version"))
    texts = docs.select(
        join_key.alias("key"), data.alias("data"), lit(1).alias("copies")
    )
    repeats = _find_repeated_spans(texts, min_length, 2 * min_length // 3, shard_bytes)
    if min_words:
        repeats = repeats.unionByName(_find_repeated_runs(texts, min_words, min_length))

    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "result")
    spans = sort_array(collect_set(struct("start", "stop")))
    repeats = materialize(
        repeats.groupBy(col("key").alias(key_col)).agg(spans.alias(result_col))
    )
    if passage_words:
        runs = _find_anchored_runs(texts, passage_words, min_length)
        runs = runs.groupBy(col("key").alias(key_col)).agg(spans.alias("passages"))
        passages = _union_spans(top_level_column(result_col), col("passages"))
        repeats = materialize(
            repeats.join(runs, key_col, "full").withColumn("passages", passages)
        )
        docs = docs.drop("passages")

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans_batch(texts, spans, whole_characters)

    register_pickle_by_value()
    return_type = f"struct<spans: {_SPANS_DDL}, kept: binary>"
    # Marked nondeterministic so that Spark evaluates the UDF only once per row.
    remove_spans_udf = arrow_udf(remove_spans, return_type).asNondeterministic()
    # Avoid sending texts without repeats to Python.
    result = remove_spans_udf(
        when(top_level_column(result_col).isNotNull(), data),
        top_level_column(result_col),
    )
    return (
        docs.join(
            repeats.hint("shuffle_hash"), join_key == top_level_column(key_col), "left"
        )
        .withColumn(result_col, result)
        .withColumn("spans", top_level_column(result_col)["spans"])
        .withColumn("kept", coalesce(top_level_column(result_col)["kept"], data))
        .drop(key_col, result_col)
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Return ``start``/``stop`` ranges that together cover the repeated windows of each ``key``.

    Each row holds a text in ``data`` and its occurrence count in ``copies``. Anchors are ``slack``
    bytes shorter than windows; with no slack, an anchor is a whole window and cannot skew a shard.
    """
    locations = _candidate_segments(texts, length, slack, _split_by_bytes)
    segments = _distinct_segments(texts, locations)
    anchor_loads = segments.groupBy("anchor").agg(F.sum("size").alias("load"))
    total_bytes, max_anchor_bytes = (
        anchor_loads.agg(F.sum("load"), F.max("load")).fillna(0).first()
    )

    skewed_spans = None
    if slack and max_anchor_bytes > shard_bytes // 2:
        skewed_anchors = materialize(anchor_loads.where(col("load") > shard_bytes // 2))
        flagged_segments = materialize(
            join_skewed(segments, skewed_anchors, "anchor", keep_unmatched=True)
        )
        segments = flagged_segments.where(col("load").isNull())
        skewed_segments = flagged_segments.where(
            col("load").isNotNull()
        ).withColumnRenamed("digest", "key")
        skewed_spans = _find_repeated_spans(
            skewed_segments, length, slack // 6, shard_bytes
        )

    # Use smaller shards, down to a minimum size, if some partitions would otherwise be empty.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = (
        max(
            total_bytes // shard_bytes,
            min(2 * n_partitions, 64 * total_bytes // shard_bytes),
        )
        + 1
    )
    shards = segments.select(
        "digest", "data", "copies", pmod("anchor", n_shards).alias("shard")
    )
    spans = shards.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, length), "key binary, start int, stop int"
    )
    spans = materialize(
        spans if skewed_spans is None else spans.unionByName(skewed_spans)
    )
    return _to_document_spans(spans, locations)


def _to_document_spans(spans: DataFrame, places: DataFrame) -> DataFrame:
    """Convert segment-relative spans, keyed by segment digest, to spans in the source texts."""
    return join_skewed(
        places.select("key", "digest", col("start").alias("shift")),
        spans.withColumnRenamed("key", "digest"),
        "digest",
    ).selectExpr("key", "shift + start AS start", "shift + stop AS stop")


def _find_anchored_runs(texts: DataFrame, n_words: int, length: int) -> DataFrame:
    """Return repeated ranges per ``key`` that cover every match of ``_find_repeated_runs``.

    A duplicated segment is reported in full. Individual runs are enumerated only for anchors
    that have at least one unique segment.
    """
    n_inner_words = n_words - 2
    locations = _candidate_segments(
        texts, n_inner_words, 2 * n_inner_words // 3, _split_by_words
    )
    segment_counts = materialize(locations.groupBy("digest", "anchor", "size").count())
    duplicate_spans = segment_counts.where("count > 1").selectExpr(
        "digest AS key", "0 AS start", "size AS stop"
    )
    unresolved_anchors = materialize(
        segment_counts.where("count = 1").select("anchor").distinct()
    )
    segments = _distinct_segments(
        texts, join_skewed(locations, unresolved_anchors, "anchor")
    )
    runs = _find_repeated_runs(
        segments.selectExpr("digest AS key", "data"), n_words, length
    )
    # A segment has fewer than n_words runs, so they all overlap and merge into one range.
    runs = runs.groupBy("key").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return _to_document_spans(materialize(duplicate_spans.unionByName(runs)), locations)


def _find_repeated_runs(texts: DataFrame, n_words: int, length: int) -> DataFrame:
    """Return the ranges of repeated ``n_words``-word runs under ``length`` bytes, per ``key``."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"start int, stop int, digest binary, key {key_type}"
    runs = materialize(
        map_slices(
            texts,
            partial(_extract_short_runs, n_words, length),
            schema,
            sized_by="data",
        )
    )
    duplicate_digests = (
        runs.groupBy("digest").count().where(col("count") > 1).select("digest")
    )
    return join_skewed(runs, materialize(duplicate_digests), "digest").select(
        "key", "start", "stop"
    )


def _extract_short_runs(
    n_words: int, length: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    records = [
        (row, start, stop, xxhash.xxh3_128_digest(data[start:stop]))
        for row, data in enumerate(texts["data"].to_pylist())
        for start, stop in _find_short_run_ranges(
            np.frombuffer(data, np.uint8), n_words, length
        )
    ]
    runs = pa.RecordBatch.from_struct_array(pa.array(records, _RUN_FIELDS))
    return runs.append_column("key", texts["key"].take(runs["row"])).drop_columns("row")


def _find_short_run_ranges(
    data: np.ndarray, n_words: int, length: int
) -> set[tuple[int, int]]:
    """Return the byte ranges of all ``n_words``-word runs shorter than ``length`` bytes.

    A run may also start at the last letter sequence of its first word and end after the first
    letter sequence of its last word.
    """
    word_starts, word_stops = _find_true_ranges(_IS_NON_WHITESPACE.take(data))
    first_words = np.arange(len(word_starts) - n_words + 1)
    first_words = first_words[
        word_starts[first_words + n_words - 1] - word_stops[first_words] < length
    ]
    if not len(first_words):
        return set()
    last_words = first_words + n_words - 1
    letter_starts, letter_stops = _find_true_ranges(_IS_LETTER.take(data))
    letter_starts = np.append(0, letter_starts)[
        np.searchsorted(letter_starts, word_stops[first_words])
    ]
    letter_stops = np.append(letter_stops, len(data))[
        np.searchsorted(letter_stops, word_starts[last_words], "right")
    ]
    return {
        (start, stop)
        for run_starts in (
            word_starts[first_words],
            np.maximum(word_starts[first_words], letter_starts),
        )
        for run_stops in (
            word_stops[last_words],
            np.minimum(word_stops[last_words], letter_stops),
        )
        for start, stop in zip(run_starts.tolist(), run_stops.tolist())
        if 0 < stop - start < length
    }


def _find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each contiguous range of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _candidate_segments(
    texts: DataFrame,
    length: int,
    slack: int,
    split: Callable[[_MinimizerSegmenter, bytes], _Segments],
) -> DataFrame:
    """Locate the segments whose anchor occurs more than once, without shuffling their bytes."""
    schema = f"""
        start int, size int, anchor bigint, recurs boolean, digest binary,
        key {texts.schema["key"].dataType.simpleString()}, copies bigint
    """
    texts = texts.select("key", "data", col("copies").cast("bigint"))
    segment_slice = partial(_segment_texts, length, slack, split)
    segments = materialize(map_slices(texts, segment_slice, schema, sized_by="data"))
    occurrences = F.sum(col("copies") + col("recurs").cast("int")).alias("occurrences")
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(occurrences)
        .where("occurrences > 1")
        .select("anchor")
    )
    return materialize(
        join_skewed(segments.drop("recurs"), materialize(repeated_anchors), "anchor")
    )


def _distinct_segments(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Deduplicate segments, summing ``copies`` and reading ``data`` from one occurrence of each."""
    deduplicated = places.groupBy("digest", "anchor", "size").agg(
        F.sum("copies").alias("copies"), F.min(struct("key", "start")).alias("place")
    )
    segment_struct = struct("digest", "anchor", "size", "copies", "place.start")
    segments_by_key = deduplicated.groupBy("place.key").agg(
        collect_list(segment_struct).alias("wanted")
    )

    def extract_segments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "data", substr(data, segment["start"] + 1, segment["size"])
            ),
        )

    source_texts = texts.select("key", "data").join(
        materialize(segments_by_key).hint("shuffle_hash"), "key"
    )
    # Without bind(), Spark copies the whole text out of its row for every segment.
    return materialize(
        source_texts.select(inline(bind(col("data"), extract_segments)))
        .drop("start")
        .distinct()
    )


def _segment_texts(
    length: int,
    slack: int,
    split: Callable[[_MinimizerSegmenter, bytes], _Segments],
    texts: pa.RecordBatch,
) -> pa.RecordBatch:
    segmenter = _MinimizerSegmenter(length, slack)
    records = [
        (
            row,
            start,
            stop - start,
            anchor,
            recurs,
            xxhash.xxh3_128_digest(data[start:stop]),
        )
        for row, data in enumerate(texts["data"].to_pylist())
        for start, stop, anchor, recurs in split(segmenter, data)
    ]
    segments = pa.RecordBatch.from_struct_array(pa.array(records, _SEGMENT_FIELDS))
    for name in ("key", "copies"):
        segments = segments.append_column(name, texts[name].take(segments["row"]))
    return segments.drop_columns("row")


def _split_by_bytes(anchors: _MinimizerSegmenter, data: bytes) -> _Segments:
    return anchors.segments(np.frombuffer(data, np.uint8))


def _split_by_words(anchors: _MinimizerSegmenter, data: bytes) -> _Segments:
    """Segment by word hash. Windows omit a run's first and last word, which may match partially."""
    byte_codes = _BYTE_CODES.take(np.frombuffer(data, np.uint8))
    starts, stops = _find_true_ranges(byte_codes != 0)
    word_hashes = np.add.reduceat(byte_codes, starts)
    for start, stop, anchor, recurs in anchors.segments(word_hashes[1:-1]):
        yield starts.item(start), stops.item(stop + 1), anchor, recurs


class _MinimizerSegmenter:
    """Splits texts into segments by the minimum rolling polynomial hash in each window."""

    def __init__(self, length: int, slack: int) -> None:
        self._length, self._slack = length, slack
        self._part_size = _WINDOWS_PER_CHUNK + length - 1
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(self._part_size, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def segments(self, symbols: np.ndarray) -> _Segments:
        """Yield the segments of a text, given as bytes or word hashes."""
        for offset in range(0, len(symbols) - self._length + 1, _WINDOWS_PER_CHUNK):
            yield from self._of_part(symbols[offset : offset + self._part_size], offset)

    def _of_part(self, symbols: np.ndarray, offset: int) -> _Segments:
        length, slack = self._length, self._slack
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        ngram_sums = prefix_sums[length - slack :] - prefix_sums[: slack - length]
        hashes = minimizers = mix64(
            ngram_sums * self._inverse_powers[: len(ngram_sums)]
        ).view(np.int64)
        covered = 0
        while covered < slack:
            step = min(covered + 1, slack - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        group_starts = [
            0,
            *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        ]
        for group_start, group_stop, anchor in zip(
            group_starts,
            [*group_starts[1:], len(minimizers)],
            minimizers[group_starts].tolist(),
        ):
            # Only periodic text has the same anchor for more than one window length.
            for start in range(group_start, group_stop, length):
                stop = min(start + length, group_stop)
                recurs = bool(
                    np.count_nonzero(hashes[start : stop + slack] == anchor) > 1
                )
                yield offset + start, offset + stop + length - 1, anchor, recurs


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Find the ranges covered by repeated windows in each segment, using a shard's suffix array."""
    data, offsets = to_bytes_and_offsets(shard["data"].combine_chunks())
    suffixes = suffix_array(data)
    is_new_window = permuted_common_prefixes(data, suffixes, length)[suffixes] < length
    window_ids = np.cumsum(is_new_window, dtype=np.int32)

    # Suffixes whose window would cross into the next segment get zero weight.
    n_windows = np.diff(offsets) - length + 1
    weights = np.zeros(len(data), np.int8)
    copies = np.minimum(shard["copies"].to_numpy(), 2)
    weights[expand_ranges(offsets[:-1], n_windows)] = np.repeat(copies, n_windows)
    valid_ranks = np.flatnonzero(weights[suffixes])
    starts = suffixes[valid_ranks]
    window_ids = window_ids[valid_ranks]
    starts = np.sort(starts[np.bincount(window_ids, weights[starts])[window_ids] > 1])

    rows = np.searchsorted(offsets, starts, "right") - 1
    is_new_span = (np.diff(rows, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > length
    )
    rows = rows[is_new_span]
    first_starts = starts[is_new_span]
    last_starts = starts[np.roll(is_new_span, -1)]
    return pa.table(
        {
            "key": shard["digest"].take(rows),
            "start": (first_starts - offsets[rows]).astype(np.int32),
            "stop": (last_starts + length - offsets[rows]).astype(np.int32),
        }
    )


def _union_spans(*span_arrays: Column) -> Column:
    """Union arrays of spans into maximal ranges, treating null arrays as empty."""

    def merge(spans: pa.Array) -> pa.Array:
        return pa.array(
            [_merge_spans(row_spans.as_py()) for row_spans in spans], _SPANS_ARROW_TYPE
        )

    register_pickle_by_value()
    sorted_spans = sort_array(flatten(array_compact(array(*span_arrays))))
    return arrow_udf(merge, _SPANS_DDL)(sorted_spans)


def _merge_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    return merged


def _remove_spans_batch(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> pa.Array:
    """Merge the sorted spans of each text and concatenate the bytes outside them."""
    merged_spans, cleaned_texts = [], []
    for text, row_spans in zip(texts, spans):
        merged = _merge_spans(row_spans.as_py() or [])
        merged_spans.append(merged)
        cleaned_texts.append(
            _remove_spans(text.as_py(), merged, whole_characters) if merged else None
        )
    columns = [
        pa.array(merged_spans, _SPANS_ARROW_TYPE),
        pa.array(cleaned_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _remove_spans(
    data: bytes, spans: list[dict[str, int]], whole_characters: bool
) -> bytes:
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(data)]
    parts = [data[start:stop] for start, stop in zip(starts, stops)]
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return b"".join(parts)
