"""A suffix array over word ids with vectorized batch search."""

import numpy as np

from kinreach.llm.arrays import find_run_offsets


class SuffixArray:
    """A suffix array over ``ids``. ``order`` holds the start positions of the suffixes in lexicographic order.

    Ids must be in ``[0, len(ids))``, and the last one must be a unique sentinel.
    """

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.order = _sort_suffixes(ids)

    def search(
        self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each start and width, return the range of ``order`` with the prefix ``query[start:start + width]``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.ids))
        active = np.arange(len(starts))
        for depth in range(widths.max(initial=0)):
            active = active[(widths[active] > depth) & (low[active] < high[active])]
            targets = query[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for each target's lower bound at ``depth``, in ranges that share a prefix of that length."""
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.ids[self.order[mid] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(ids: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each iteration re-sorts only the suffixes that are still tied."""
    n_ids = len(ids)
    rank = ids.astype(np.int64)
    prefix_len = 1
    order, tied = np.arange(n_ids), np.arange(n_ids)
    while len(tied):
        suffixes = order[tied]
        keys = (
            rank[suffixes] * n_ids + rank[np.minimum(suffixes + prefix_len, n_ids - 1)]
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        run_offsets = find_run_offsets(keys[key_order])
        run_lengths = np.diff(run_offsets)
        rank[suffixes] = np.repeat(tied[run_offsets[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        prefix_len = 2 * prefix_len
    return order
