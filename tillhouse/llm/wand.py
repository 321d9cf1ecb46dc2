"""Block-max WAND (Ding and Suel, 2011) over an inverted index, vectorized across queries.

Each query has a cursor in the posting list of each of its terms. In every iteration, a query finds
its pivot: the first entry at which the sum of the lists' maximum impacts reaches the threshold. If
the sum of the block maxima at the pivot is below the threshold, the query skips those blocks.
Impacts are integers, so the bounds are exact and entries that equal the threshold are always found.
"""

import numpy as np

from tillhouse.llm.arrays import is_run_start

BLOCK_SIZE = 16


class BlockMaxIndex:
    """Posting lists of (entry id, impact), keyed by term hash. Entry ids start at 0."""

    def __init__(
        self,
        hashes: np.ndarray,
        entry_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ):
        self.hashes, term_ids = np.unique(hashes, return_inverse=True)
        self.exhausted = int(entry_ids.max(initial=0)) + 1
        self.has_term = np.zeros(16 << len(self.hashes).bit_length(), bool)
        self.has_term[self._slots(self.hashes)] = True

        # End every posting list with a sentinel, so that no cursor advances past its own list.
        sentinels = self._key(np.arange(len(self.hashes)), self.exhausted)
        keys = np.append(self._key(term_ids, entry_ids), sentinels)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.impacts = np.append(impacts, np.zeros_like(sentinels))[order]

        term_ids = self.keys // (self.exhausted + 1)
        self.list_starts = np.flatnonzero(is_run_start(term_ids))
        self.list_max = np.maximum.reduceat(self.impacts, self.list_starts)
        is_block_start = (
            np.arange(len(term_ids)) - self.list_starts[term_ids]
        ) % block_size == 0
        self.block_max = np.maximum.reduceat(
            self.impacts, np.flatnonzero(is_block_start)
        )
        self.block_last_keys = self.keys[np.roll(is_block_start, -1)]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the hashes that are in the index."""
        positions = np.flatnonzero(self.has_term[self._slots(hashes)])
        term_ids = np.searchsorted(self.hashes, hashes[positions]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[term_ids] == hashes[positions]
        return positions[is_match], term_ids[is_match]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query id, entry id, score) rows with score >= ``threshold``, which must be positive.

        The parallel arrays list each query's distinct terms. A score is the sum of their impacts.
        """
        hits = [np.zeros((0, 3), np.int64)]
        cursors = self.list_starts[term_ids]
        while len(query_ids):
            entry_ids = self.keys[cursors] - self._key(term_ids, 0)
            order = np.argsort(self._key(query_ids, entry_ids))
            order = order[entry_ids[order] < self.exhausted]
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            cursors = cursors[order]
            entry_ids = entry_ids[order]
            is_query_start = is_run_start(query_ids)
            query_starts = np.flatnonzero(is_query_start)
            group_ids = is_query_start.cumsum() - 1

            upper_bounds = self.list_max[term_ids]
            cumulative_bounds = upper_bounds.cumsum()
            cumulative_bounds -= (cumulative_bounds - upper_bounds)[query_starts][
                group_ids
            ]
            pivot_candidates = np.where(
                cumulative_bounds >= threshold, entry_ids, self.exhausted
            )
            pivots = np.minimum.reduceat(pivot_candidates, query_starts)
            up_to_pivot = entry_ids <= pivots[group_ids]

            blocks = np.searchsorted(
                self.block_last_keys, self._key(term_ids, pivots[group_ids])
            )
            passes_block_max = (
                np.add.reduceat(self.block_max[blocks] * up_to_pivot, query_starts)
                >= threshold
            )
            is_aligned = entry_ids[query_starts] == pivots
            scores = np.add.reduceat(self.impacts[cursors] * up_to_pivot, query_starts)
            is_hit = passes_block_max & is_aligned & (scores >= threshold)
            hits.append(
                np.column_stack([query_ids[query_starts], pivots, scores])[is_hit]
            )

            block_ends = self.block_last_keys[blocks] - self._key(term_ids, 0) + 1
            skip_to = np.minimum.reduceat(
                np.where(up_to_pivot, block_ends, entry_ids), query_starts
            )
            targets = np.where(passes_block_max, pivots + is_aligned, skip_to)[
                group_ids
            ]
            is_active = targets < self.exhausted
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            next_entry_ids = np.maximum(entry_ids, targets)[is_active]
            cursors = np.searchsorted(self.keys, self._key(term_ids, next_entry_ids))
        return np.concatenate(hits)

    def _key(self, term_ids: np.ndarray, entry_ids: np.ndarray | int) -> np.ndarray:
        return term_ids * (self.exhausted + 1) + entry_ids

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.has_term) - 1)
