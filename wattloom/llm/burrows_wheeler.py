"""Longest common prefix (LCP) array construction from a Burrows-Wheeler transform (BWT).

Uses the algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013), stopping at a maximum prefix length.
"""

import numpy as np

from wattloom.llm.arrays import changes, concat_ranges

SYMBOL_BITS = 9
INITIAL_DEPTH = 4


def bytes_to_symbols(data: np.ndarray) -> np.ndarray:
    """Map bytes to the symbols 1 to 256 and append the sentinel 0."""
    return np.append(data.astype(np.uint16) + 1, np.uint16(0))


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted by at least the first ``depth`` symbols."""
    size = len(symbols)
    bits = len(symbols).bit_length()
    keys = np.zeros(size, np.int64)
    for offset in range(INITIAL_DEPTH):
        keys <<= SYMBOL_BITS
        keys[: max(size - offset, 0)] |= symbols[offset:]
    order, sorted_keys = _sort_with_indices(keys, bits)
    prefix_length = INITIAL_DEPTH
    while prefix_length < min(depth, size):
        ranks = np.empty(size, np.int64)
        ranks[order] = np.cumsum(changes(sorted_keys))
        keys = ranks << bits
        keys[:-prefix_length] |= ranks[prefix_length:]
        order, sorted_keys = _sort_with_indices(keys, bits)
        prefix_length *= 2
    return order


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in sorted order, capped at ``limit``.

    Suffixes that share a prefix form an interval. At each level, every active interval is extended
    backwards by each symbol that precedes it. If a new interval ends at a boundary that no shorter
    prefix has set, the LCP there is the current level and the interval stays active.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    is_new_symbol = changes(bwt[symbol_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(
        is_new_symbol, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(limit):
        widths = ends - starts
        positions = concat_ranges(starts, widths)
        first_occurrences = positions.compress(
            prev_occurrence.take(positions) < np.repeat(starts, widths)
        )
        last_occurrences = positions.compress(
            next_occurrence.take(positions) >= np.repeat(ends, widths)
        )
        # Intervals at the same level are disjoint, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping.take(first_occurrences))
        ends = np.sort(lf_mapping.take(last_occurrences)) + 1
        is_new_boundary = lcp.take(ends) == limit
        starts = starts.compress(is_new_boundary)
        ends = ends.compress(is_new_boundary)
        if not len(starts):
            break
        lcp[ends] = level
    return lcp[:-1]


def _sort_with_indices(
    keys: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Packing indices into spare bits is faster than ``argsort``."""
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & ((1 << index_bits) - 1), packed >> index_bits
