"""Builds a shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

Based on Nong, Zhang and Chan (2009), and Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

from tallytree.llm.arrays import lengths_to_offsets, concat_ranges

_PENDING = -1
# Suffix 0 has no predecessor to induce, so it also serves as the sentinel for an empty slot.
_EMPTY = 0


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int64)
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    return _sort_suffixes(symbols, 257)[1:]


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its lexicographic predecessor, in text order.

    If both suffixes are preceded by the same byte, the length is one less than at the previous
    position, so only the remaining (irreducible) positions are compared.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    previous_bytes = np.append(-1, data.astype(np.int16))
    previous_bytes[size] = -2
    irreducible = np.flatnonzero(previous_bytes[:size] != previous_bytes[predecessors])
    ends = np.zeros(size, np.int64)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    substring_order = _induced_sort(symbols, alphabet_size, is_s_type, lms_positions)
    lms_order = (np.cumsum(is_lms) - 1)[substring_order[is_lms[substring_order]]]
    ranks, num_distinct = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if num_distinct < len(lms_positions):
        lms_order = _sort_suffixes(ranks, num_distinct)
    return _induced_sort(symbols, alphabet_size, is_s_type, lms_positions[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). Equal symbols take the type of their run's end."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _induced_sort(
    symbols: np.ndarray,
    alphabet_size: int,
    is_s_type: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Induce L-type suffixes from the leftmost S-type (LMS) suffixes, then S-type from L-type."""
    bucket_sizes = np.bincount(symbols, minlength=alphabet_size)
    s_type_counts = np.bincount(symbols[is_s_type], minlength=alphabet_size)
    bounds = lengths_to_offsets(bucket_sizes)
    sub_bucket_sizes = np.column_stack(
        [bucket_sizes - s_type_counts, s_type_counts]
    ).ravel()
    is_s_type_slot = np.repeat(np.tile([False, True], alphabet_size), sub_bucket_sizes)

    suffix_array = np.where(is_s_type_slot, _EMPTY, _PENDING)
    reversed_view = suffix_array[::-1]
    tails = len(symbols) - bounds[1:]
    _append_to_buckets(reversed_view, tails.copy(), symbols, lms_positions[::-1])
    _scan(suffix_array, bounds[:-1], symbols, np.append(False, ~is_s_type))
    suffix_array[1:][is_s_type_slot[1:]] = _PENDING
    _scan(reversed_view, tails, symbols, np.append(False, is_s_type))
    return suffix_array


def _scan(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    can_induce: np.ndarray,
) -> None:
    """Scan `suffix_array` once, appending each inducing suffix's predecessor to its bucket.

    A predecessor is always written to a pending slot, so all slots up to the next pending one can
    be processed in a single vectorized step.
    """
    start, block_size = 0, 256
    while start < len(suffix_array):
        block = suffix_array[start : start + block_size]
        stop = block.argmin()
        if block[stop] == _PENDING:
            block = block[:stop]
        _append_to_buckets(suffix_array, heads, symbols, block[can_induce[block]] - 1)
        start += len(block)
        block_size = 2 * len(block) + 256


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    """Insert suffixes at their bucket heads in the given order, and advance the heads."""
    buckets = symbols[suffixes]
    bucket_order = buckets.argsort(kind="stable")
    buckets = buckets[bucket_order]
    indices = np.arange(len(suffixes))
    run_starts = indices.copy()
    run_starts[1:][buckets[1:] == buckets[:-1]] = 0
    slots = heads[buckets] + indices - np.maximum.accumulate(run_starts)
    suffix_array[slots] = suffixes[bucket_order]
    heads[buckets] = slots + 1


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the ranks and distinct count of the LMS substrings, given their sorted order."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[candidates]
    positions = concat_ranges(starts[candidates], sizes)
    is_mismatch = (
        symbols[positions]
        != symbols[
            positions + np.repeat(starts[candidates + 1] - starts[candidates], sizes)
        ]
    )
    is_new = np.ones(len(lms_order), bool)
    is_new[candidates + 1] = np.logical_or.reduceat(
        is_mismatch, lengths_to_offsets(sizes)[:-1]
    )
    num_distinct = int(is_new.sum())
    ranks = np.empty(len(lms_order), np.min_scalar_type(num_distinct))
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks, num_distinct


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    padded = np.append(data, np.zeros(16, np.uint8))
    blocks = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    pending, offset = np.arange(len(left)), 0
    while len(pending):
        diff_bits = blocks[left[pending] + offset] ^ blocks[right[pending] + offset]
        equal_bytes = np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) // 8
        lengths[pending] += equal_bytes
        offset += 8
        pending = pending[(diff_bits == 0) & (max_lengths[pending] > offset)]
    return np.minimum(lengths, max_lengths)
