"""Suffix array construction by induced sorting, and permuted longest common prefix (PLCP) arrays.

The construction is SA-IS (Nong, Zhang and Chan, 2009), and the PLCP array is computed from the
irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009). A suffix is *S-type* if it sorts
before the next suffix in the text, and *L-type* otherwise. An *LMS* (leftmost S-type) suffix is an
S-type suffix preceded by an L-type suffix.
"""

from __future__ import annotations

import numpy as np

from nestmill.llm.batches import sizes_to_offsets, expand_ranges

# Sentinel for a slot that the current scan has not filled yet.
_PENDING = -1

# Below this many consecutive filled slots, a plain loop is faster than vectorized operations.
_MIN_BLOCK = 64
_MAX_BLOCK = 1 << 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. Symbols are small non-negative integers."""
    if len(symbols) < 2:
        return np.arange(len(symbols), dtype=np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(symbols, is_s_type)
    if len(lms_positions) > 1:
        partially_sorted = buckets.induce(
            lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
        )
        ranks = _name_substrings(
            symbols, lms_positions, partially_sorted[is_lms[partially_sorted]]
        )
        all_unique = ranks.max() == len(ranks) - 1
        lms_positions = lms_positions[
            _invert_permutation(ranks) if all_unique else suffix_array(ranks)
        ]
    return buckets.induce(lms_positions)


def permuted_common_prefixes(
    data: np.ndarray, suffixes: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP with its sorted predecessor, in text order, capped at ``limit``."""
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    # If both suffixes continue the previous pair, the LCP is that pair's minus one. The bytes along
    # such a chain are known to match, so only its last pair is compared.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    is_chain_end = np.ones(size, bool)
    is_chain_end[:-1] = (predecessors[1:] != predecessors[:-1] + 1) | (
        padded[predecessors[:-1]] != data[:-1]
    )
    chain_ends = np.flatnonzero(is_chain_end).astype(np.int32)
    match_ends = chain_ends + _match_lengths(
        padded, chain_ends, predecessors[chain_ends], limit
    )
    plcp = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(
        size, dtype=np.int32
    )
    return np.minimum(plcp, limit)


class _Buckets:
    """SA-IS buckets: one per symbol, with its L-type suffixes before its S-type suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self._symbols = symbols
        sizes = np.bincount(symbols)
        s_type_sizes = np.bincount(symbols[is_s_type], minlength=len(sizes))
        self._bounds = sizes_to_offsets(sizes).astype(np.int32)
        sub_bucket_sizes = np.column_stack([sizes - s_type_sizes, s_type_sizes]).ravel()
        self._holds_smaller = np.repeat(
            np.tile([False, True], len(sizes)), sub_bucket_sizes
        )
        # For each suffix, the preceding suffix's bucket if it has the type being induced.
        self._none = len(sizes)
        prev_buckets = np.concatenate([[0], symbols[:-1]]).astype(
            np.min_scalar_type(self._none)
        )
        prev_buckets[0] = self._none
        self._larger_before = np.where(np.roll(is_s_type, 1), self._none, prev_buckets)
        self._smaller_before = np.where(np.roll(is_s_type, 1), prev_buckets, self._none)

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        size, ends = len(self._symbols), self._bounds[1:]
        # No suffix precedes suffix 0, so 0 is a safe placeholder for slots the first scan skips.
        suffixes = np.where(self._holds_smaller, np.int32(0), np.int32(_PENDING))
        counts = np.bincount(self._symbols[sorted_lms], minlength=len(ends))
        suffixes[expand_ranges(ends - counts, counts)] = sorted_lms
        heads = self._bounds[:-1].copy()
        suffixes[heads[self._symbols[-1]]] = size - 1
        heads[self._symbols[-1]] += 1
        self._scan(suffixes, self._larger_before, heads)
        suffixes[self._holds_smaller] = _PENDING
        self._scan(suffixes[::-1], self._smaller_before, size - ends)
        return suffixes

    def _scan(
        self, suffixes: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
    ) -> None:
        """Scan the slots, appending the suffix that precedes each one in the text to its bucket.

        Slots before the first pending one are independent, so they are processed as one block.
        """
        slot_view, bucket_view, head_view = map(
            memoryview, (suffixes, prev_buckets, heads)
        )
        pos = 0
        lookahead_size = _MIN_BLOCK
        no_bucket = self._none
        while pos < len(suffixes):
            lookahead = suffixes[pos : pos + lookahead_size]
            min_index = lookahead.argmin()
            block = (
                lookahead[:min_index] if lookahead[min_index] == _PENDING else lookahead
            )
            lookahead_size = min(2 * len(block) + _MIN_BLOCK, _MAX_BLOCK)
            if len(block) >= _MIN_BLOCK:
                buckets = prev_buckets.take(block)
                has_bucket = buckets != no_bucket
                _append_to_buckets(
                    suffixes, heads, buckets[has_bucket], block[has_bucket] - 1
                )
                pos += len(block)
                continue
            for suffix in slot_view[pos : pos + _MIN_BLOCK]:
                if (bucket := bucket_view[suffix]) != no_bucket:
                    slot_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
            pos += _MIN_BLOCK


def _append_to_buckets(
    suffixes: np.ndarray, heads: np.ndarray, buckets: np.ndarray, starts: np.ndarray
) -> None:
    """Write suffixes at their bucket heads, preserving their order, and advance the heads."""
    if not len(buckets):
        return
    sort_indices = buckets.argsort(kind="stable")
    buckets = buckets.take(sort_indices)
    is_last = np.append(buckets[1:] != buckets[:-1], True)
    stops = is_last.nonzero()[0] + 1
    unique_buckets = buckets[is_last]
    counts = stops.copy()
    counts[1:] -= stops[:-1]
    heads[unique_buckets] += counts
    suffixes[
        np.arange(len(buckets)) + (heads[unique_buckets] - stops).repeat(counts)
    ] = starts.take(sort_indices)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols has the type of its last suffix."""
    run_ends = np.flatnonzero(symbols[1:] != symbols[:-1])
    is_s_type_run = np.append(symbols[run_ends + 1] > symbols[run_ends], False)
    return np.repeat(
        is_s_type_run, np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
    )


def _name_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring, in text order."""
    lms_indices = np.empty(len(symbols), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions), dtype=np.int32)
    lms_indices = lms_indices[sorted_lms]
    # The last LMS substring reaches the end of the text and is always unique, so it gets size 0.
    sizes = np.append(np.diff(lms_positions) + 1, 0)[lms_indices]
    same_size_pairs = np.flatnonzero(sizes[1:] == sizes[:-1])
    is_new_rank = np.ones(len(sorted_lms) - 1, bool)
    for chunk in np.array_split(
        same_size_pairs, len(same_size_pairs) // _MAX_BLOCK + 1
    ):
        left, right = (
            symbols[expand_ranges(sorted_lms[indices], sizes[chunk])]
            for indices in (chunk, chunk + 1)
        )
        is_new_rank[chunk] = np.logical_or.reduceat(
            left != right, sizes_to_offsets(sizes[chunk])[:-1]
        )
    ranks = np.empty(len(lms_positions), np.min_scalar_type(is_new_rank.sum()))
    ranks[lms_indices] = sizes_to_offsets(is_new_rank)
    return ranks


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation), dtype=np.int32)
    return inverse


def _match_lengths(
    padded: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP of each suffix pair, capped at ``limit``, comparing eight bytes at a time."""
    size = len(padded) - 8
    words = np.ndarray(size + 1, "<u8", padded, strides=1)
    max_lengths = np.minimum(size - np.maximum(left_starts, right_starts), limit)
    lengths = np.zeros(len(left_starts), np.int32)
    active_pairs = np.flatnonzero(max_lengths)
    offset = 0
    while len(active_pairs):
        diff_bits = (
            words[left_starts[active_pairs] + offset]
            ^ words[right_starts[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        offset += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lengths, max_lengths)
