"""Minimizers: content-defined anchors used to co-locate identical byte windows.

A window's anchor is the minimum hash of its fixed-length substrings. Identical windows have the
same anchor regardless of position, and adjacent windows usually share an anchor, so a text splits
into a small number of runs (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from leadmart.llm import batches

# Split runs at every multiple of this many windows to keep them short even in periodic text.
MAX_RUN_LENGTH = 1 << 12

# Hash this many bytes at a time so the working set fits in the CPU cache.
_CHUNK_BYTES = 1 << 16

_POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. `hits` counts its occurrences in each run."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    hits: np.ndarray


def find_anchor_runs(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> AnchorRuns:
    """Group each text's sliding windows into runs. Texts shorter than a window produce no runs."""
    chunks = list(_iter_chunk_runs(texts, window_bytes, anchor_bytes))
    if not chunks:
        return AnchorRuns(*[np.empty(0, np.int64)] * len(AnchorRuns._fields))
    return AnchorRuns(*map(np.concatenate, zip(*chunks, strict=True)))


def _iter_chunk_runs(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> Iterator[AnchorRuns]:
    data = batches.concatenated_bytes(texts)
    lengths = batches.byte_lengths(texts)
    n_windows = np.maximum(lengths - window_bytes + 1, 0)
    n_segments = -(-n_windows // MAX_RUN_LENGTH)
    rows = batches.lengths_to_segment_ids(n_segments)
    starts = batches.concat_ranges(0, n_segments) * MAX_RUN_LENGTH
    sizes = np.minimum(n_windows[rows] - starts, MAX_RUN_LENGTH)
    offsets = batches.lengths_to_offsets(lengths)[rows] + starts

    for chunk in batches.slice_by_weight(
        np.diff(offsets, append=len(data)), _CHUNK_BYTES
    ):
        chunk_start = offsets[chunk][0]
        chunk_end = (offsets[chunk] + sizes[chunk])[-1] + window_bytes - 1
        hashes = _hash_substrings(data[chunk_start:chunk_end], anchor_bytes)
        positions = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)
        positions = positions[
            batches.concat_ranges(offsets[chunk] - chunk_start, sizes[chunk])
        ]

        segment_starts = batches.lengths_to_offsets(sizes[chunk])[:-1]
        is_hit = batches.is_run_start(positions)
        is_hit[segment_starts] = True
        hits = np.flatnonzero(is_hit)
        segment_ids = np.searchsorted(segment_starts, hits, "right") - 1
        anchors = hashes[positions[hits]]
        run_starts, n_hits = batches.get_run_bounds(
            batches.is_run_start(segment_ids, anchors)
        )
        yield AnchorRuns(
            row=rows[chunk][segment_ids[run_starts]],
            start=(starts[chunk] - segment_starts)[segment_ids[run_starts]]
            + hits[run_starts],
            windows=np.diff(hits[run_starts], append=len(positions)),
            anchor=anchors[run_starts].view(np.int64),
            hits=n_hits,
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every `length`-byte substring, starting with up to 8 bytes and doubling the span."""
    span = min(length, 8)
    hashes = batches.eight_byte_windows(data)[: len(data) - span + 1]
    hashes = batches.mix64(hashes << np.uint64(64 - 8 * span))
    while span < length:
        step = min(span, length - span)
        left = hashes[:-step]
        hashes = (left ^ (left >> np.uint64(32))) * batches.GOLDEN_GAMMA + hashes[step:]
        span += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of `width` hashes, comparing their high bits."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).view(np.int64)
