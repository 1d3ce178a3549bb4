"""Split text arrays into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nestmill.llm.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    sizes_to_offsets,
    sum_by_row,
)

# Cached operations use large slices to amortise each cache lookup over many words.
CACHE_SLICE_BYTES = 4 << 20

_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order, each with a row and a code indexing ``distinct``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array
    n_rows: int

    @classmethod
    def of(cls, words: pa.Array, rows: np.ndarray, n_rows: int) -> Words:
        """Build an instance by dictionary-encoding ``words``."""
        encoded = words.dictionary_encode()
        return cls(rows, encoded.indices.to_numpy(), encoded.dictionary, n_rows)

    def per_row(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, optionally applying a weight per distinct word."""
        return sum_by_row(
            self.rows, None if weights is None else weights[self.codes], self.n_rows
        )

    def spell_out(self, parts: pa.ListArray) -> pa.ListArray:
        """Concatenate the parts of each text's words, given one list of parts per distinct word."""
        word_parts = parts.take(self.codes)
        offsets = word_parts.offsets.take(sizes_to_offsets(self.per_row()))
        return pa.ListArray.from_arrays(offsets, word_parts.values)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(words, "")
    rows = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return Words.of(words.filter(is_non_empty), rows, len(texts))


def split_words_with_whitespace(texts: pa.Array) -> Words:
    """Split texts losslessly into words that keep their leading whitespace.

    Like subword tokenizers, this splits before a space or line feed that follows a visible
    character. To avoid other Unicode spaces and the word marker U+2581, it never splits after a
    character with the same UTF-8 lead byte as one of those. Punctuation after an ASCII letter is
    split off; otherwise every word would have several distinct variants.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_boundary[1:] &= data > ord(" ")
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    punctuation_indices = np.flatnonzero(_IS_PUNCTUATION[data])
    is_boundary[punctuation_indices] = (
        data[punctuation_indices - 1] | 0x20
    ) - np.uint8(ord("a")) < 26
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    return Words.of(
        from_bytes_and_offsets(data, boundaries, pa.string()), rows, len(texts)
    )


def factorize_tuples(columns: list[np.ndarray]) -> np.ndarray:
    """Encode rows of 32-bit integer columns, assigning one code to each distinct tuple."""
    packed = np.stack(columns, axis=1, dtype=np.int32)
    tuple_type = pa.binary(4 * len(columns))
    tuples = pa.Array.from_buffers(
        tuple_type, len(packed), [None, pa.py_buffer(packed.ravel())]
    )
    return tuples.dictionary_encode().indices.to_numpy()


class WordCache:
    """Cache the results of a function over distinct words, using roughly ``max_bytes`` at most.

    When full, the cache evicts all but the latest batch, which should contain the frequent words.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = 64 << 20
    ) -> None:
        self._function = function
        self._max_bytes = max_bytes
        self._known = self._answers(pa.array([], pa.string()))

    def __call__(self, words: pa.Array) -> pa.Array:
        hit_indices = pc.index_in(self._known["word"], words)
        hits = self._known.filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = self._answers(words.take(miss_indices))
        results = pa.concat_tables([hits, new_entries]).combine_chunks()
        is_full = self._known.get_total_buffer_size() > self._max_bytes
        self._known = (
            results if is_full else pa.concat_tables([self._known, new_entries])
        )
        return (
            results["answer"]
            .take(np.argsort(np.append(hit_indices, miss_indices)))
            .combine_chunks()
        )

    def _answers(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words, "answer": self._function(words)})
