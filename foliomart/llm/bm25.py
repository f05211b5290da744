"""A BM25 inverted index with batched search using block-max WAND (Ding and Suel, 2011).

Blocks are fixed ranges of entry IDs shared by all posting lists. A query skips any block where the
sum of its terms' block maxima is below the threshold. In the remaining blocks, WAND advances one
cursor per term from pivot to pivot. Each step is vectorized across queries.

The long posting lists of common terms are never fully scanned. An initial upper bound assumes that
every query matches each entry's most common terms, then adds the block maxima of the rarer *lead*
terms. Only blocks whose bound reaches the threshold are looked up in all of the query's lists.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from foliomart.llm.hashing import is_run_start, sorted_unique, concat_ranges

_BLOCKS_PER_BATCH = 1 << 18
_CELLS_PER_BATCH = 1 << 13
_EPSILON = 1e-9


class Hits(NamedTuple):
    """Matching (query, entry) pairs and their scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class Bm25Index:
    """An inverted index over non-empty ``entries``, each an array of word hashes.

    Scores are normalized by each entry's score against itself, so one threshold from 0 to 1 works
    for entries of any length. ``granted`` is the fraction of that score allotted to common terms.
    It only affects performance: searches are fast when it is slightly above half the threshold.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        block_size: int = 4,
        k1: float = 1.2,
        b: float = 0.75,
        granted: float = 0.3,
    ):
        lengths = np.array([len(words) for words in entries])
        self._terms, terms = np.unique(np.concatenate(entries), return_inverse=True)
        pairs = terms * len(entries) + np.repeat(np.arange(len(entries)), lengths)
        pairs, term_freqs = np.unique(pairs, return_counts=True)
        terms, self._entries = np.divmod(pairs, len(entries))

        doc_freqs = np.bincount(terms)[terms]
        idf = np.log1p((len(entries) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (1 - b + b * lengths[self._entries] / lengths.mean())
        impacts = idf * term_freqs * (k1 + 1) / (term_freqs + length_norm)
        self._impacts = impacts / np.bincount(self._entries, impacts)[self._entries]

        self._blocks_per_list = -(-len(entries) // block_size)
        starts = np.flatnonzero(
            is_run_start(terms) | is_run_start(self._entries // block_size)
        )
        self._block_bounds = np.r_[starts, len(terms)]
        block_ids = self._entries[starts] // block_size
        self._block_keys = terms[starts] * self._blocks_per_list + block_ids
        self._block_maxima = np.maximum.reduceat(self._impacts, starts)

        is_common = self._shares_so_far(doc_freqs) <= granted
        baselines = np.bincount(self._entries, self._impacts * is_common)
        self._block_grants = np.maximum.reduceat(
            baselines, np.arange(0, len(entries), block_size)
        )
        maxima = np.maximum.reduceat(self._impacts * ~is_common, starts)
        leads = np.flatnonzero(maxima)
        self._lead_numbers = block_ids[leads]
        self._lead_maxima = maxima[leads]
        self._lead_counts = np.bincount(
            terms[starts[leads]], minlength=len(self._terms)
        )
        self._first_leads = np.cumsum(self._lead_counts) - self._lead_counts

    def _shares_so_far(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return cumulative impacts per entry, most common terms first. Each entry totals 1."""
        order = np.lexsort((-doc_freqs, self._entries))
        cumulative_impacts = np.empty(len(order))
        cumulative_impacts[order] = (
            np.cumsum(self._impacts[order]) - self._entries[order]
        )
        return cumulative_impacts

    def terms_of(self, words: np.ndarray) -> np.ndarray:
        """Return the term ID of each word, or -1 if it is not in the vocabulary."""
        return _find_indices(self._terms, words)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield all hits scoring at least ``threshold``, given (query, term) pairs."""
        queries, terms = np.divmod(
            sorted_unique(queries * len(self._terms) + terms), len(self._terms)
        )
        is_start = is_run_start(queries)
        cumulative_cost = np.cumsum(
            self._lead_counts[terms] + is_start * self._blocks_per_list
        )
        starts = np.flatnonzero(is_start)
        batch_starts = starts[
            is_run_start(cumulative_cost[starts] // _BLOCKS_PER_BATCH)
        ]
        for start, end in pairwise([*batch_starts, len(terms)]):
            query_ids = queries[start:end][is_start[start:end]]
            batch_terms = terms[start:end]
            query_indices = np.cumsum(is_start[start:end]) - 1
            candidates = self._hopeful_cells(query_indices, batch_terms, threshold)
            for offset in range(0, len(candidates), _CELLS_PER_BATCH):
                batch_cells = candidates[offset : offset + _CELLS_PER_BATCH]
                cursors = self._live_blocks(
                    batch_cells, query_indices, batch_terms, threshold
                )
                for cells, entries, scores in self._wand(*cursors, threshold):
                    yield Hits(
                        query_ids[cells // self._blocks_per_list], entries, scores
                    )

    def _hopeful_cells(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return candidate (query, block) cells whose initial upper bound reaches the threshold."""
        counts = self._lead_counts[terms]
        num_blocks = self._blocks_per_list
        leads = concat_ranges(self._first_leads[terms], counts)
        cells = np.repeat(queries * num_blocks, counts) + self._lead_numbers[leads]
        bounds = np.bincount(
            cells, self._lead_maxima[leads], (queries[-1] + 1) * num_blocks
        )
        min_lead_scores = threshold - _EPSILON - self._block_grants
        return np.flatnonzero(bounds.reshape(-1, num_blocks) >= min_lead_scores)

    def _live_blocks(
        self,
        cells: np.ndarray,
        queries: np.ndarray,
        terms: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cells whose summed block maxima reach the threshold, with their posting blocks."""
        cell_queries, block_ids = np.divmod(cells, self._blocks_per_list)
        starts = np.searchsorted(queries, cell_queries)
        counts = np.searchsorted(queries, cell_queries, "right") - starts
        cell_idx = np.repeat(np.arange(len(cells)), counts)
        keys = (
            terms[concat_ranges(starts, counts)] * self._blocks_per_list
            + block_ids[cell_idx]
        )
        blocks = _find_indices(self._block_keys, keys)
        cell_idx = cell_idx[blocks >= 0]
        blocks = blocks[blocks >= 0]
        mask = (
            np.bincount(cell_idx, self._block_maxima[blocks])[cell_idx]
            >= threshold - _EPSILON
        )
        return cells[cell_idx[mask]], blocks[mask]

    def _wand(
        self, cells: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        cursors = self._block_bounds[blocks]
        while len(cursors):
            order = np.lexsort((self._entries[cursors], cells))
            cells = cells[order]
            blocks = blocks[order]
            cursors = cursors[order]
            is_start = is_run_start(cells)
            starts = np.flatnonzero(is_start)
            groups = np.cumsum(is_start) - 1
            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            bounds = np.r_[0, np.cumsum(self._block_maxima[blocks])]
            pivot_idx = (
                np.searchsorted(bounds, bounds[starts] + threshold - _EPSILON) - 1
            )
            has_pivot = pivot_idx < np.r_[starts[1:], len(cursors)]
            pivots = self._entries[cursors[np.where(has_pivot, pivot_idx, starts)]]

            ends = self._block_bounds[blocks + 1]
            targets = pivots[groups]
            scores = np.zeros(len(starts))
            pending = np.flatnonzero(has_pivot[groups])
            while len(
                pending := pending[self._entries[cursors[pending]] <= targets[pending]]
            ):
                matched = pending[self._entries[cursors[pending]] == targets[pending]]
                scores += np.bincount(
                    groups[matched], self._impacts[cursors[matched]], len(starts)
                )
                cursors[pending] += 1
                pending = pending[cursors[pending] < ends[pending]]
            is_hit = scores >= threshold - _EPSILON
            yield Hits(cells[starts[is_hit]], pivots[is_hit], scores[is_hit])
            is_active = has_pivot[groups] & (cursors < ends)
            cells = cells[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]


def _find_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is missing."""
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)
