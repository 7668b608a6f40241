"""A BM25 inverted index that finds all items above a threshold with block-max WAND.

Blocks are fixed ranges of item ids, shared by all posting lists (Dimopoulos, Nepomnyachiy and
Suel, 2013). A block is searched only if the block maxima of the query's terms reach the threshold.
Within a block, WAND (Broder et al., 2003) skips to the first item that can still reach it. Queries
are processed in batches so that NumPy can vectorize the work.

Scores are normalized by each item's self-score, so one threshold suits long and short items.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablelab.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_ranges,
    concat_ranges,
    run_offsets,
)

K1, B = 1.2, 0.75
BLOCK_ITEMS = 4

# Scores are fixed-point values with this scale, so that bounds and sums are exact.
_SCORE_SCALE = 2**30
# Every block's upper bound includes this fraction of the threshold for its items' most common
# terms. Their long posting lists are then read only where the other (major) terms cover the rest.
_PRUNING_ALLOWANCE = 0.4
_MAX_WORK_PER_BATCH = 2**17


class CollectionStats(NamedTuple):
    """BM25 statistics across all indexes. ``spread`` is the document frequency of each term."""

    n_items: int
    mean_length: float
    spread: np.ndarray


class ItemIndex:
    """An inverted index built from flattened term ids, where item ``i`` starts at ``offsets[i]``.

    The index is specific to one ``threshold``, which must be positive.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        threshold: float,
        stats: CollectionStats,
    ):
        if not threshold > 0:
            raise ValueError("The threshold must be positive.")
        self._needed = threshold * _SCORE_SCALE
        self._n_items = len(offsets) - 1
        self._n_blocks = -(-self._n_items // BLOCK_ITEMS)
        pairs = terms.astype(np.int64) * self._n_items + offsets_to_segment_ids(offsets)
        self._postings, term_freq = np.unique(pairs, return_counts=True)
        term, self._item = np.divmod(self._postings, self._n_items)

        doc_freq = stats.spread[term]
        lengths = np.diff(offsets)
        idf = np.log1p((stats.n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths[self._item] / stats.mean_length)
        scores = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
        self._score = np.ceil(
            _SCORE_SCALE * scores / np.bincount(self._item, scores)[self._item]
        )

        # An entry is the part of one term's postings that falls into one block.
        keys = term * self._n_blocks + self._item // BLOCK_ITEMS
        self._entry_starts = run_offsets(keys)
        starts = self._entry_starts[:-1]
        self._entry_keys, self._entry_max = keys[starts], np.maximum.reduceat(
            self._score, starts
        )

        major_max = np.maximum.reduceat(self._score * self._is_major(doc_freq), starts)
        major_term, self._major_block = np.divmod(
            self._entry_keys[major_max > 0], self._n_blocks
        )
        self._major_max = major_max[major_max > 0]
        self._term_majors = np.searchsorted(
            major_term, np.arange(len(stats.spread) + 1)
        )

    def search(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, item, score)`` that reaches the threshold.

        Query ``q`` is ``terms[offsets[q]:offsets[q + 1]]``, and its terms must be distinct.
        """
        for candidates in self._live_cells(terms, offsets):
            query, block = np.divmod(candidates, self._n_blocks)
            n_terms = offsets[query + 1] - offsets[query]
            keys = terms[
                concat_ranges(offsets[query], n_terms)
            ] * self._n_blocks + block.repeat(n_terms)
            entry = np.searchsorted(self._entry_keys, keys)
            present = self._entry_keys.take(entry, mode="clip") == keys
            for cells, items, scores in self._wand(
                candidates.repeat(n_terms)[present], entry[present]
            ):
                queries = cells // self._n_blocks
                yield from zip(
                    queries.tolist(), items.tolist(), (scores / _SCORE_SCALE).tolist()
                )

    def _is_major(self, doc_freq: np.ndarray) -> np.ndarray:
        """Flag all postings except each item's most common terms that fit the pruning allowance."""
        order = np.lexsort([-doc_freq, self._item])
        runs = run_offsets(self._item[order])
        cum_scores = np.append(0, self._score[order].cumsum())
        item_cum_scores = cum_scores[1:] - cum_scores[runs[:-1]].repeat(np.diff(runs))
        return (item_cum_scores > _PRUNING_ALLOWANCE * self._needed)[np.argsort(order)]

    def _live_cells(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate cells: (query, block) pairs whose upper bound reaches the threshold."""
        first_major = self._term_majors[terms]
        n_majors = self._term_majors[terms + 1] - first_major
        major_offsets = lengths_to_offsets(n_majors)[offsets]
        work = major_offsets + self._n_blocks * np.arange(len(offsets))
        for start, stop in iter_chunk_ranges(work, _MAX_WORK_PER_BATCH):
            term_slice = slice(offsets[start], offsets[stop])
            major = concat_ranges(first_major[term_slice], n_majors[term_slice])
            rows = self._n_blocks * np.arange(stop - start)
            cell = (
                rows.repeat(np.diff(major_offsets[start : stop + 1]))
                + self._major_block[major]
            )
            bounds = (
                np.bincount(cell, self._major_max[major])
                + _PRUNING_ALLOWANCE * self._needed
            )
            yield self._n_blocks * start + np.flatnonzero(bounds >= self._needed)

    def _wand(
        self, cell: np.ndarray, entry: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND vectorized across cells, with a cursor for each entry of the query's terms."""
        cursor = self._entry_starts[entry]
        while len(cursor):
            order = np.argsort(cell * self._n_items + self._item[cursor])
            cell = cell[order]
            entry = entry[order]
            cursor = cursor[order]
            item, runs = self._item[cursor], run_offsets(cell)
            starts = runs[:-1]
            run_id = offsets_to_segment_ids(runs)

            # The pivot is the first item whose cumulative upper bound reaches the threshold.
            bounds = np.append(0, self._entry_max[entry].cumsum())
            pivot_idx = np.searchsorted(bounds, bounds[starts] + self._needed) - 1
            has_pivot = pivot_idx < runs[1:]
            pivot = item.take(pivot_idx, mode="clip")

            aligned = has_pivot & (item[starts] == pivot)
            scores = np.add.reduceat(
                self._score[cursor] * (item == pivot[run_id]), starts
            )
            is_hit = aligned & (scores >= self._needed)
            yield cell[starts[is_hit]], pivot[is_hit], np.minimum(
                scores[is_hit], _SCORE_SCALE
            )

            skip_distance = (pivot + aligned)[run_id] - item
            to_advance = np.flatnonzero(has_pivot[run_id] & (skip_distance > 0))
            targets = self._postings[cursor[to_advance]] + skip_distance[to_advance]
            cursor[to_advance] = np.searchsorted(self._postings, targets)
            is_active = has_pivot[run_id] & (cursor < self._entry_starts[entry + 1])
            cell = cell[is_active]
            entry = entry[is_active]
            cursor = cursor[is_active]
