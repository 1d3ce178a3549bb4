"""Helpers for running NumPy and Arrow code over a text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from nestmill.session import register_pickle_by_value

T = TypeVar("T")

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, which caps the row count in a slice of short texts.
ROW_BYTES = 64


def as_valid_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a function that maps a text array to an array of the same length."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    register_pickle_by_value()
    # Mark as nondeterministic so Spark does not copy the UDF into a filter and evaluate it twice.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each size-bounded slice of ``df`` and return the resulting rows."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[sized_by], slice_bytes):
                yield func(batch[row_slice])

    register_pickle_by_value()
    return df.mapInArrow(apply_to_slices, schema)


def cache_per_worker(
    spark: SparkSession, source: Any, factory: Callable[[Any], T]
) -> Callable[[], T]:
    """Return a task-side getter for an object built once per Python worker from broadcast data."""
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_build


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a larger text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and item offsets of a string or binary array."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from data bytes and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, code) pairs and their counts. Both values must be below 2**31."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def sum_by_row(rows: np.ndarray, values: np.ndarray | None, n_rows: int) -> np.ndarray:
    """Sum the integer values per row, or count each row's entries if ``values`` is None."""
    return np.bincount(rows, values, n_rows).astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
