"""A BM25 inverted index that uses block-max WAND (Ding and Suel, 2011) to find all entries above a threshold.

Each entry's weights are normalised by its score against its own text, so one threshold works for entries of any
length: a score is the fraction of the entry's BM25 weight that the query matches. Search is vectorised across queries.

A passage contains nearly all common words, whose upper bounds alone would make every entry a pivot, so the index has
two tiers (Rossi et al., 2013). An entry's most common terms, up to a fraction of the threshold, are assumed to match
while the posting lists of its other terms are traversed, and are checked only for the resulting candidates. This
introduces no false negatives.
"""

from __future__ import annotations

import numpy as np

from castledger.llm.batches import sizes_to_offsets

BM25_K1 = 1.2
BM25_B = 0.75
POSTINGS_PER_BLOCK = 8
# Maximum fraction of the threshold that an entry's second-tier terms may contribute.
SECOND_TIER_RATIO = 0.75

_EPSILON = 1e-6
_RANK_BITS = 32


class BlockMaxIndex:
    """A two-tier index for finding entries that score at least ``threshold``, which must be positive."""

    def __init__(
        self, entry_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> None:
        """Index the occurrences of ``term_ids`` in ``entry_ids``. Both must be contiguous and zero-based."""
        self._needed = threshold - _EPSILON
        self._width = int(term_ids.max()) + 1
        postings, term_freqs = np.unique(
            entry_ids * self._width + term_ids, return_counts=True
        )
        posting_entries, self._terms = np.divmod(postings, self._width)
        self._offsets = sizes_to_offsets(np.bincount(posting_entries))
        doc_freqs = np.bincount(self._terms)[self._terms]
        self._shares = _shares(
            posting_entries, term_freqs, doc_freqs, np.bincount(entry_ids)
        )

        freq_order = np.lexsort((-doc_freqs, posting_entries))
        is_first_tier = np.empty(len(postings), bool)
        cumulative_shares = _segmented_cumsum(
            self._shares[freq_order], self._offsets[:-1], posting_entries
        )
        is_first_tier[freq_order] = (
            cumulative_shares > SECOND_TIER_RATIO * threshold
        ) | (doc_freqs[freq_order] == 1)
        residual_thresholds = self._needed - np.bincount(
            posting_entries, self._shares * ~is_first_tier
        )
        weights = self._shares / residual_thresholds[posting_entries]
        self._lists = _PostingLists(
            posting_entries[is_first_tier],
            self._terms[is_first_tier],
            weights[is_first_tier],
            self._width,
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that meets the threshold, given parallel arrays of query and term ids."""
        pair_keys = np.sort(query_ids * self._width + term_ids, axis=None)
        pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) != 0]
        candidate_queries, candidate_entries = self._lists.reaching_one(
            *np.divmod(pair_keys, self._width)
        )

        sizes = np.diff(self._offsets)[candidate_entries]
        candidate_indices = np.repeat(np.arange(len(candidate_entries)), sizes)
        postings = (
            np.arange(len(candidate_indices))
            + (self._offsets[candidate_entries] - sizes_to_offsets(sizes)[:-1])[
                candidate_indices
            ]
        )
        lookup_keys = (
            candidate_queries[candidate_indices] * self._width + self._terms[postings]
        )
        is_in_query = (
            pair_keys.take(pair_keys.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        scores = np.bincount(candidate_indices, self._shares[postings] * is_in_query)
        hits = scores >= self._needed
        return sorted(
            zip(
                candidate_queries[hits].tolist(),
                candidate_entries[hits].tolist(),
                scores[hits].tolist(),
            )
        )


def _shares(
    entry_ids: np.ndarray,
    term_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    entry_lengths: np.ndarray,
) -> np.ndarray:
    """Return each posting's BM25 weight as a fraction of its entry's total weight."""
    idf = np.log1p((len(entry_lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norms = BM25_K1 * (
        1 - BM25_B + BM25_B * entry_lengths / entry_lengths.mean()
    )
    weights = idf * term_freqs * (BM25_K1 + 1) / (term_freqs + length_norms[entry_ids])
    return weights / np.bincount(entry_ids, weights)[entry_ids]


def _segmented_cumsum(
    values: np.ndarray, starts: np.ndarray, segment_ids: np.ndarray
) -> np.ndarray:
    """Return cumulative sums that reset at each of ``starts``. ``segment_ids`` maps each value to its segment."""
    cumulative = np.cumsum(values)
    return cumulative - (cumulative[starts] - values[starts])[segment_ids]


class _PostingLists:
    """Posting lists in one array, sorted by term and then entry. Each list ends with a sentinel above all entry ids."""

    def __init__(
        self,
        entry_ids: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        num_terms: int,
    ) -> None:
        self._end = int(entry_ids.max()) + 1
        self._stride = self._end + 1
        keys = np.append(
            term_ids * self._stride + entry_ids,
            np.arange(num_terms) * self._stride + self._end,
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.append(weights, np.zeros(num_terms))[order]
        self._terms, self._entries = np.divmod(self._keys, self._stride)

        self._list_starts = sizes_to_offsets(np.bincount(self._terms))[:-1]
        self._term_bounds = np.maximum.reduceat(self._weights, self._list_starts)[
            self._terms
        ]
        list_positions = np.arange(len(self._keys)) - self._list_starts[self._terms]
        block_starts = np.flatnonzero(
            (list_positions % POSTINGS_PER_BLOCK == 0) | (self._entries == self._end)
        )
        self._block_bounds = np.maximum.reduceat(self._weights, block_starts)
        self._block_last_keys = np.maximum.reduceat(self._keys, block_starts)

        # Rank the postings by entry so that a single integer sort orders the cursors of all queries.
        self._by_rank = np.argsort(self._entries, kind="stable")
        self._ranks = np.argsort(self._by_rank)

    def reaching_one(self, query_ids: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return the matches whose weights sum to at least 1, as a row of query ids and a row of entry ids.

        The input (query, term) pairs must be distinct.
        """
        cursors = self._list_starts[term_ids]
        matches = [np.zeros((2, 0), np.int64)]
        while (is_active := self._entries[cursors] < self._end).any():
            sorted_keys = np.sort(
                (query_ids << _RANK_BITS | self._ranks[cursors])[is_active]
            )
            query_ids = sorted_keys >> _RANK_BITS
            cursors = self._by_rank[sorted_keys & ((1 << _RANK_BITS) - 1)]
            matches.append(self._advance(query_ids, cursors))
        return np.hstack(matches)

    def _advance(self, query_ids: np.ndarray, cursors: np.ndarray) -> np.ndarray:
        """Advance each query's cursors past its next pivot in place, and return the matching queries and pivots."""
        threshold = 1 - _EPSILON
        is_first = np.append(True, query_ids[1:] != query_ids[:-1])
        starts = np.flatnonzero(is_first)
        segment_ids = np.cumsum(is_first) - 1
        entry_ids = self._entries[cursors]

        # The pivot is the first entry at which the cumulative term upper bounds reach the threshold.
        reaches_threshold = (
            _segmented_cumsum(self._term_bounds[cursors], starts, segment_ids)
            >= threshold
        )
        pivots = np.minimum.reduceat(
            np.where(reaches_threshold, entry_ids, self._end), starts
        )
        has_pivot = (pivots < self._end)[segment_ids]
        is_past_pivot = entry_ids > pivots[segment_ids]
        prefix_indices = np.flatnonzero(has_pivot & ~is_past_pivot)
        prefix_segments = segment_ids[prefix_indices]
        list_keys = self._terms[cursors[prefix_indices]] * self._stride

        # Read postings only if the block upper bounds at the pivot also reach the threshold.
        pivot_keys = list_keys + pivots[prefix_segments]
        blocks = self._block_last_keys.searchsorted(pivot_keys)
        is_candidate = (
            np.bincount(prefix_segments, self._block_bounds[blocks], len(starts))
            >= threshold
        )
        read_mask = is_candidate[prefix_segments]
        postings = self._keys.searchsorted(pivot_keys[read_mask])
        weights = self._weights[postings] * (
            self._keys[postings] == pivot_keys[read_mask]
        )
        hits = (
            np.bincount(prefix_segments[read_mask], weights, len(starts)) >= threshold
        )

        # Otherwise skip ahead: nothing can match until one of those blocks ends or another term's cursor is reached.
        skip_targets = np.minimum.reduceat(
            np.where(is_past_pivot, entry_ids, self._end), starts
        )
        np.minimum.at(
            skip_targets, prefix_segments, self._block_last_keys[blocks] - list_keys + 1
        )
        cursors[prefix_indices] = self._keys.searchsorted(
            list_keys
            + np.where(is_candidate, pivots + 1, skip_targets)[prefix_segments]
        )
        cursors[~has_pivot] = len(self._keys) - 1
        return np.stack([query_ids[starts[hits]], pivots[hits]])
