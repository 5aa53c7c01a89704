"""A BM25 inverted index that evaluates batches of threshold queries with block-max WAND.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
"""

from collections.abc import Iterator

import numpy as np

from leadmart.llm import batches

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Number of consecutive entries covered by one posting list block.
BLOCK_ENTRIES = 32

# Relative tolerance, so that floating-point summation order cannot cause a missed match.
_ROUNDING_TOLERANCE = 1e-9

_CURSOR_BATCH_SIZE = 1 << 16


def inverse_document_frequency(doc_freqs: np.ndarray, n_items: int) -> np.ndarray:
    """Compute the BM25 IDF from document frequencies over `n_items`. It is always positive."""
    return np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))


class Bm25Index:
    """An inverted index over entries, given as a flat array of term ids and per-entry lengths.

    Scores are normalised by the entry's full score (the score of a query containing all its
    terms), so that one threshold suits short and long entries. Entries are ranked internally by
    full score, which makes the threshold non-decreasing along a posting list and skipping safe.
    """

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ):
        n_entries, n_terms = len(lengths), len(idf)
        pairs, term_freqs = np.unique(
            batches.lengths_to_segment_ids(lengths) * n_terms + terms,
            return_counts=True,
        )
        entry, term = np.divmod(pairs, n_terms)
        length_norm = K1 * (1 - B + B * lengths[entry] / mean_length)
        weight = idf[term] * term_freqs * (K1 + 1) / (term_freqs + length_norm)

        full_score = np.bincount(entry, weight, n_entries)
        self._entry_starts = batches.lengths_to_offsets(
            np.bincount(entry, minlength=n_entries)
        )
        self._entry_terms = term.astype(np.int32)
        self._entry_shares = weight / full_score[entry]
        self._entry_at_rank = np.argsort(full_score, kind="stable")
        self._full_score = np.append(full_score[self._entry_at_rank], np.inf)
        rank = np.argsort(self._entry_at_rank)[entry]

        # A cursor is a posting index. Postings are ordered by rank, so sorting cursors sorts them
        # by entry. A single sentinel posting marks the end of every posting list.
        order = np.argsort(rank, kind="stable")
        rank = rank[order]
        term = term[order]
        weight = weight[order]
        self._rank = np.append(rank, n_entries).astype(np.int32)
        self._weight = np.append(weight, 0)
        self._list_max = np.append(_group_maxima(term, weight), 0)
        self._block_max = np.append(
            _group_maxima(term * n_entries + rank // BLOCK_ENTRIES, weight), 0
        )

        list_origins = np.arange(n_terms) * (n_entries + 1)
        keys = np.concatenate([list_origins[term] + rank, list_origins + n_entries])
        key_order = np.argsort(keys)
        self._list_origin = list_origins[term]
        self._list_keys = keys[key_order]
        self._list_postings = np.minimum(key_order, len(rank))
        self._first_posting = self._seek(list_origins)

    def search(
        self, terms: np.ndarray, lengths: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) at or above `min_score`, which must be positive.

        `terms` concatenates the distinct term ids of each query, and `lengths` holds their counts.
        """
        offsets = batches.lengths_to_offsets(lengths)
        length_order = np.argsort(lengths, kind="stable")
        length_order = length_order[lengths[length_order] > 0]
        for batch_slice in batches.slice_by_weight(
            lengths[length_order], _CURSOR_BATCH_SIZE
        ):
            query_ids = length_order[batch_slice]
            query_lengths = lengths[query_ids]
            cursors = np.full((len(query_ids), query_lengths[-1]), len(self._rank) - 1)
            query_terms = terms[
                batches.concat_ranges(offsets[query_ids], query_lengths)
            ]
            cursors[np.arange(query_lengths[-1]) < query_lengths[:, None]] = (
                self._first_posting[query_terms]
            )
            yield from self._wand(query_ids, cursors, min_score)

    def best_score(self, terms: np.ndarray, start: int, end: int) -> float:
        """Return one query's highest score over the entries in [start, end), with no threshold."""
        offsets = self._entry_starts[start : end + 1]
        term_slice = slice(offsets[0], offsets[-1])
        term_scores = self._entry_shares[term_slice] * np.isin(
            self._entry_terms[term_slice], terms
        )
        return float(batches.sum_segments(term_scores, np.diff(offsets)).max())

    def _wand(
        self, query_ids: np.ndarray, cursors: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run block-max WAND for all queries in lockstep, with one row of `cursors` per query."""
        thresholds = self._full_score * min_score * (1 - _ROUNDING_TOLERANCE)
        min_rank = np.zeros(len(query_ids), np.int32)
        while len(query_ids):
            # The pivot is the first entry at which the summed list maxima reach the threshold.
            cursors.sort(axis=1)
            ranks = np.maximum(self._rank[cursors], min_rank[:, None])
            meets_threshold = (
                np.cumsum(self._list_max[cursors], axis=1) >= thresholds[ranks]
            )
            active = np.flatnonzero(meets_threshold.any(axis=1))
            pivot = ranks[active, meets_threshold[active].argmax(axis=1)]
            query_ids = query_ids[active]
            cursors = cursors[active]

            before_pivot = self._rank[cursors] < pivot[:, None]
            seek_keys = self._list_origin[cursors[before_pivot]] + np.repeat(
                pivot, before_pivot.sum(axis=1)
            )
            cursors[before_pivot] = self._seek(seek_keys)

            # Score the pivot only if the block-max bound reaches the threshold; else skip the block.
            ranks = self._rank[cursors]
            block_end = np.minimum(
                (pivot // BLOCK_ENTRIES + 1) * BLOCK_ENTRIES, len(thresholds) - 1
            )
            upper_bound = (self._block_max[cursors] * (ranks < block_end[:, None])).sum(
                axis=1
            )
            is_candidate = upper_bound >= thresholds[pivot]
            min_rank = np.where(is_candidate, pivot + 1, block_end)

            pivot = pivot[is_candidate]
            scores = (
                self._weight[cursors[is_candidate]]
                * (ranks[is_candidate] == pivot[:, None])
            ).sum(axis=1)
            is_match = scores >= thresholds[pivot]
            yield from zip(
                query_ids[is_candidate][is_match].tolist(),
                self._entry_at_rank[pivot[is_match]].tolist(),
                (scores[is_match] / self._full_score[pivot[is_match]]).tolist(),
                strict=True,
            )

    def _seek(self, keys: np.ndarray) -> np.ndarray:
        return self._list_postings[np.searchsorted(self._list_keys, keys)]


def _group_maxima(group_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    unique_keys, group_ids = np.unique(group_keys, return_inverse=True)
    maxima = np.zeros(len(unique_keys))
    np.maximum.at(maxima, group_ids, values)
    return maxima[group_ids]
