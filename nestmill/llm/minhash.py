"""Compute MinHash signatures of word shingles and find similar pairs between two blocks of texts.

Pairs whose signatures match on an entire LSH band become candidates. Their signatures are compared
incrementally, and a pair is pruned as soon as the posterior probability that it meets the threshold
falls below a tolerance. The remaining pairs are verified by exact Jaccard similarity on their
shingles. This is BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nestmill.llm.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    mix64,
    sizes_to_offsets,
    expand_ranges,
)
from nestmill.llm.words import Words, split_words, factorize_tuples

_VALUES_PER_STEP = 16

_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by the Jaccard similarity of their shingle sets.

    Words are split on ASCII whitespace, and a text with fewer than ``shingle_words`` words forms a
    single shingle. ``tolerance`` bounds both the LSH false negative rate for a pair exactly at the
    threshold and the posterior probability at which a pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    ignore_case: bool = True
    tolerance: float = 1e-7
    band_size: int = 4

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within the tolerance."""
        band_miss_probability = max(1 - self.threshold**self.band_size, self.tolerance)
        return math.ceil(math.log(self.tolerance, band_miss_probability))

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of values compared.

        Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the
        similarity. Its tail above the threshold t equals P(X <= m) for X ~ Binomial(n + 1, t).
        """
        n_hashes = self.n_bands * self.band_size
        binomial_pmf = np.ones(1)
        min_matches = {}
        for n in [*range(_VALUES_PER_STEP, n_hashes, _VALUES_PER_STEP), n_hashes]:
            while len(binomial_pmf) < n + 2:
                binomial_pmf = np.convolve(
                    binomial_pmf, [1 - self.threshold, self.threshold]
                )
            min_matches[n] = np.count_nonzero(
                binomial_pmf[:n].cumsum() < self.tolerance
            )
        return min_matches

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's word ``digest`` and MinHash ``signature``; null if it has no words."""
        words = self._words(texts)
        shingles, offsets = self._hashed_shingles(words)
        digests = [
            xxhash.xxh3_128_digest(text_shingles)
            for text_shingles in np.split(shingles, offsets[1:-1])
        ]

        n_hashes = self.n_bands * self.band_size
        factors = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        low = shingles.astype(np.uint32)
        high = (shingles >> 32).astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(low * factor + high, offsets[:-1]) for factor in factors
        ]
        data = np.column_stack(min_hashes).view(np.uint8).ravel()
        signatures = from_bytes_and_offsets(
            data, 4 * n_hashes * np.arange(len(texts) + 1), pa.binary()
        )
        is_blank = pa.array(words.per_row() == 0)
        names = ["digest", "signature"]
        return pa.StructArray.from_arrays([digests, signatures], names, mask=is_blank)

    def links(
        self, texts: pa.Array, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and similarities of matching pairs with left < right."""
        signature_matrix = (
            to_bytes_and_offsets(signatures)[0].view(np.uint32).reshape(len(texts), -1)
        )
        left_idx, right_idx = self._candidates(signature_matrix, left, right)
        left_idx, right_idx = self._prune(signature_matrix, left_idx, right_idx)
        similarities = self._verify(texts, left_idx, right_idx)
        is_similar = similarities >= self.threshold
        return left_idx[is_similar], right_idx[is_similar], similarities[is_similar]

    def centre(self, texts: pa.Array) -> bytes:
        """Return the centroid: the packed hashes of shingles present in over half of the texts."""
        shingles, doc_frequencies = np.unique(
            np.concatenate(self._hashed_sets(texts)), return_counts=True
        )
        return shingles[2 * doc_frequencies > len(texts)].tobytes()

    def is_central(self, texts: pa.Array, centroids: pa.Array) -> pa.Array:
        """Flag texts close enough to their centroid that any two of them must be similar.

        If two texts together lack m of a centroid's c shingles and add e others, their Jaccard
        similarity is at least (c - m) / (c + e). Each text gets half the margin the threshold allows.
        """
        flags = []
        for shingles, packed_centroid in zip(self._hashed_sets(texts), centroids):
            centroid = np.frombuffer(packed_centroid.as_py() or b"", np.uint64)
            n_shared = len(np.intersect1d(shingles, centroid, assume_unique=True))
            deviation = (
                len(centroid) - n_shared + self.threshold * (len(shingles) - n_shared)
            )
            flags.append(
                2 * deviation + _ROUNDING_TOLERANCE
                <= (1 - self.threshold) * len(centroid)
            )
        return pa.array(flags, pa.bool_())

    def _candidates(
        self, signature_matrix: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bands = factorize_tuples(
            list(signature_matrix.view(np.int32).reshape(-1, self.band_size).T)
        )
        has_band_match = np.zeros((len(left), len(right)), bool)
        for band in bands.reshape(len(signature_matrix), -1).T:
            has_band_match |= band[left, None] == band[right]
        left_pos, right_pos = np.nonzero(has_band_match & (left[:, None] < right))
        return left[left_pos], right[right_pos]

    def _prune(
        self, signature_matrix: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(left_idx), np.int64)
        start = 0
        for stop, min_matches in self.least_matches.items():
            chunk = np.ascontiguousarray(signature_matrix[:, start:stop])
            matches += np.count_nonzero(chunk[left_idx] == chunk[right_idx], axis=1)
            keep_mask = matches >= min_matches
            left_idx = left_idx[keep_mask]
            right_idx = right_idx[keep_mask]
            matches = matches[keep_mask]
            start = stop
        return left_idx, right_idx

    def _verify(
        self, texts: pa.Array, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact Jaccard similarities from the words themselves rather than their hashes.

        Pairs must be sorted by ``left_idx``.
        """
        if not len(left_idx):
            return np.empty(0)
        unique_rows, inverse = np.unique(
            np.concatenate([left_idx, right_idx]), return_inverse=True
        )
        left_idx, right_idx = np.split(inverse, 2)
        columns, offsets = self._shingles(self._words(texts.take(unique_rows)))
        shingles = factorize_tuples(columns)
        shingle_sets = [
            _sorted_set(text_shingles)
            for text_shingles in np.split(shingles, offsets[1:-1])
        ]
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])

        left_rows, starts = np.unique(left_idx, return_index=True)
        in_left_set = np.zeros(shingles.max() + 1, bool)
        intersection_sizes = []
        for left_row, right_rows in zip(left_rows, np.split(right_idx, starts[1:])):
            in_left_set[shingle_sets[left_row]] = True
            hits = in_left_set[
                np.concatenate(
                    [shingle_sets[right_row] for right_row in right_rows.tolist()]
                )
            ]
            intersection_sizes.append(
                np.add.reduceat(
                    hits, sizes_to_offsets(sizes[right_rows])[:-1], dtype=np.int32
                )
            )
            in_left_set[shingle_sets[left_row]] = False
        intersection_sizes = np.concatenate(intersection_sizes)
        return intersection_sizes / (
            sizes[left_idx] + sizes[right_idx] - intersection_sizes
        )

    def _words(self, texts: pa.Array) -> Words:
        return split_words(pc.utf8_lower(texts) if self.ignore_case else texts)

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = self._hashed_shingles(self._words(texts))
        return [
            _sorted_set(text_shingles)
            for text_shingles in np.split(shingles, offsets[1:-1])
        ]

    def _hashed_shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit shingle hashes and each text's offset into them."""
        hashes = map(
            xxhash.xxh3_64_intdigest, words.distinct.cast(pa.binary()).to_pylist()
        )
        word_hashes = np.append(np.fromiter(hashes, np.uint64), np.uint64(0))
        columns, offsets = self._shingles(words)
        shingles = np.zeros(offsets[-1], np.uint64)
        for column in columns:
            shingles = mix64(shingles + word_hashes[column])
        return shingles, offsets

    def _shingles(self, words: Words) -> tuple[list[np.ndarray], np.ndarray]:
        """Return word codes per shingle position (-1 past a text's end) and each text's offset."""
        n_words = words.per_row()
        bounds = sizes_to_offsets(n_words)
        counts = np.maximum(n_words - self.shingle_words + 1, 1)
        starts = expand_ranges(bounds[:-1], counts)
        stops = np.repeat(bounds[1:], counts)
        codes = np.append(words.codes, np.int32(-1))
        positions = (starts + step for step in range(self.shingle_words))
        return [
            codes[np.where(pos < stops, pos, -1)] for pos in positions
        ], sizes_to_offsets(counts)


def _sorted_set(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return codes[np.append(True, codes[1:] != codes[:-1])]
