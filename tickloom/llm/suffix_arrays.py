"""Suffix arrays, longest previous factors and minimizers over a task-local byte buffer."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of windows hashed per chunk, chosen so that the working set fits in the CPU cache.
_STRIDE = 16_384


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Each must be at least that long.

    Return the sort order and each suffix's longest common prefix (LCP) length with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel())
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest earlier match, or 0 if below `min_length`.

    The longest match is at the previous or next smaller position in suffix order (Crochemore and
    Ilie, "Computing Longest Previous Factor in linear time and applications", 2008).
    """
    previous_lcp = _match_previous_smaller(order, lcp, min_length)
    next_lcp = _match_previous_smaller(order[::-1], np.roll(lcp[::-1], 1), min_length)[
        ::-1
    ]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _match_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the previous smaller position, by vectorised pointer jumping."""
    neighbour = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[neighbour[active]] > positions[active]]):
        skipped = neighbour[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        neighbour[active] = neighbour[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def minimizer_runs(
    data: np.ndarray, window: int, anchor_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group all `window`-byte sliding windows into runs that share the same minimizer occurrence.

    A window's minimizer is the minimum hash of its `anchor_size`-byte substrings, so identical
    windows have equal minimizers and fall in different runs. Return each run's start and minimizer.
    """
    rng = np.random.default_rng(seed)
    byte_hashes = rng.integers(-(2**63), 2**63, 256)
    multipliers = rng.integers(-(2**63), 2**63, 64) | 1
    run_starts = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - window + 1, _STRIDE):
        hashes = byte_hashes.take(data[start : start + _STRIDE + window - 1])
        for shift, multiplier in zip(_doubling_shifts(anchor_size), multipliers):
            hashes = hashes[:-shift] * multiplier + hashes[shift:]
        min_hashes = hashes
        for shift in _doubling_shifts(window - anchor_size + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        is_run_end = (min_hashes[1:] != min_hashes[:-1]) | (
            hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        )
        local_starts = np.concatenate([[0], np.flatnonzero(is_run_end) + 1])
        run_starts.append(local_starts + start)
        minimizers.append(min_hashes[local_starts])
    return np.concatenate(run_starts), np.concatenate(minimizers)


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a span from length 1 to `width` by repeated doubling."""
    return [min(2**step, width - 2**step) for step in range((width - 1).bit_length())]
