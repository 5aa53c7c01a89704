"""Suffix sorting and longest previous factors (LPF) over the windows of a byte array."""

import numpy as np

from leadmart.llm import batches

_ROW_BATCH_SIZE = 1 << 14


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes.

    Every suffix must have at least `depth` bytes. Returns the sort order and the LCP array: the
    length of each sorted suffix's longest common prefix with its predecessor, capped at `depth`.
    """
    prefixes = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=(1,))
    order = np.argsort(prefixes[starts], kind="stable")
    lcp = np.zeros(len(order), np.int32)
    for batch_start in range(1, len(order), _ROW_BATCH_SIZE):
        rows = prefixes[starts[order[batch_start - 1 : batch_start + _ROW_BATCH_SIZE]]]
        rows = rows.view(np.uint8).reshape(-1, depth)
        diff_mask = rows[1:] != rows[:-1]
        first_mismatch = diff_mask.argmax(1)
        has_mismatch = diff_mask[np.arange(len(diff_mask)), first_mismatch]
        lcp[batch_start : batch_start + _ROW_BATCH_SIZE] = np.where(
            has_mismatch, first_mismatch, depth
        )
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, shared: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each sorted suffix's longest earlier match, or 0 if below `min_length`.

    `shared` is the LCP array. Among suffixes at smaller positions, the longest match is with the
    nearest predecessor or successor in suffix order (Crochemore and Ilie, "Computing longest
    previous factor in linear time and applications", 2008).
    """
    left_lcp = _lcp_with_previous_smaller(positions, shared, min_length)
    right_lcp = _lcp_with_previous_smaller(
        positions[::-1], np.roll(shared[::-1], 1), min_length
    )
    return np.maximum(left_lcp, right_lcp[::-1])


def _lcp_with_previous_smaller(
    positions: np.ndarray, shared: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses binary lifting to skip larger positions while tracking the minimum LCP.
    """
    shared = np.where(shared >= min_length, shared, 0)
    shared[:1] = 0
    max_run_length = batches.get_run_bounds(shared == 0)[1].max(initial=1)

    # Sparse table of the minimum position and LCP over the `stride` entries ending at each index.
    levels = [(1, positions, shared)]
    while 2 * levels[-1][0] < max_run_length:
        stride, *minima = levels[-1]
        next_minima = [
            np.concatenate([m[:stride], np.minimum(m[stride:], m[:-stride])])
            for m in minima
        ]
        levels.append((2 * stride, *next_minima))

    query_indices = np.flatnonzero(shared)
    query_positions = positions[query_indices]
    cursors = query_indices - 1
    lcp = shared[query_indices]
    for stride, min_position, min_lcp in reversed(levels):
        can_skip = min_position[cursors] > query_positions
        lcp = np.where(can_skip, np.minimum(lcp, min_lcp[cursors]), lcp)
        cursors = np.maximum(cursors - can_skip * stride, 0)
    lengths = np.zeros_like(shared)
    lengths[query_indices] = np.where(positions[cursors] < query_positions, lcp, 0)
    return lengths
