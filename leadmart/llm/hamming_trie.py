"""Similarity self-join of fingerprints within a maximum Hamming distance, using a binary trie."""

from collections.abc import Iterator

import numpy as np

from leadmart.llm import batches

# Maximum number of node pairs expanded per traversal step, to bound memory use.
_PAIR_BATCH_SIZE = 1 << 15


def find_near_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all same-bucket pairs within Hamming distance `max_distance`.

    Each bucket's fingerprints must be distinct and sorted, so that they form the leaves of a binary
    trie in which a node is the range of rows sharing a prefix. The traversal pairs each root with
    itself and descends both nodes of a pair together. Taking opposite branches adds one to the
    distance, and a pair is pruned along with its subtrees once it exceeds `max_distance`.
    """
    bucket_offsets = batches.lengths_to_offsets(bucket_sizes).astype(np.int32)
    starts = bucket_offsets[:-1]
    ends = bucket_offsets[1:]
    cumulative_zeros = [
        batches.lengths_to_offsets(
            (fingerprints >> np.uint64(bit)) & np.uint64(1) == 0
        ).astype(np.int32)
        for bit in range(64)
    ]
    stack = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack.append((bit, pairs[:, _PAIR_BATCH_SIZE:]))
            pairs = pairs[:, :_PAIR_BATCH_SIZE]

        # When both nodes have a single leaf, compute the distance directly with a popcount.
        a_start, a_end, b_start, b_end, _ = pairs
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        a = a_start[is_leaf_pair]
        b = b_start[is_leaf_pair]
        is_match = (a != b) & (
            np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        )
        if is_match.any():
            yield a[is_match], b[is_match]
        if not is_leaf_pair.all():
            stack.append(
                (
                    bit - 1,
                    _descend(
                        pairs[:, ~is_leaf_pair], cumulative_zeros[bit], max_distance
                    ),
                )
            )


def find_component_roots(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest row index in each row's connected component, via union-find on near pairs."""
    parents = np.arange(len(fingerprints))
    for a, b in find_near_pairs(fingerprints, bucket_sizes, max_distance):
        while (is_disjoint := parents[a] != parents[b]).any():
            a = parents[a[is_disjoint]]
            b = parents[b[is_disjoint]]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while (parents[parents] != parents).any():
                parents = parents[parents]
    return parents


def _descend(
    pairs: np.ndarray, cumulative_zeros: np.ndarray, max_distance: int
) -> np.ndarray:
    a_start, a_end, b_start, b_end, distances = pairs
    a_split = a_start + cumulative_zeros[a_end] - cumulative_zeros[a_start]
    b_split = b_start + cumulative_zeros[b_end] - cumulative_zeros[b_start]
    children = np.hstack(
        [
            [a_start, a_split, b_start, b_split, distances],
            [a_split, a_end, b_split, b_end, distances],
            [a_start, a_split, b_split, b_end, distances + 1],
            [a_split, a_end, b_start, b_split, distances + 1],
        ]
    )
    a_start, a_end, b_start, b_end, distances = children
    is_symmetric_duplicate = a_start > b_start
    is_candidate = (
        (a_start < a_end)
        & (b_start < b_end)
        & (distances <= max_distance)
        & ~is_symmetric_duplicate
    )
    return children[:, is_candidate]
