"""T-occurrence search over the few hundred sets processed by a single task.

See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches",
2008. A set that appears in T of a query's posting lists appears in at least T - L of them after
excluding the L longest. Only the short lists are therefore merged, and the long ones are probed.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a probe relative to a heap operation. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to the sorted ids of the sets containing it, stored in one flat array."""

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = [len(elements) for elements in sets]
        bases = np.unique(np.concatenate(sets), return_inverse=True)[1] * len(sets)
        self._bases = np.split(bases, np.cumsum(sizes))
        self._postings = np.sort(bases + np.repeat(np.arange(len(sets)), sizes))
        self._numbers = memoryview(self._postings % len(sets))

    def search(
        self, query_id: int, min_overlap: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for earlier sets sharing at least ``min_overlap`` elements.

        Sets whose byte in ``candidate_mask`` is 0 are skipped. The caller may clear bytes while
        iterating.
        """
        bases = self._bases[query_id]
        starts = self._postings.searchsorted(bases + max(candidate_mask.find(1), 0))
        ends = self._postings.searchsorted(bases + query_id)
        lengths = ends - starts
        by_length = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(by_length) < min_overlap:
            return
        num_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        long_bases = np.sort(bases[by_length[:num_long]])
        short_lists = by_length[num_long:]
        cursors = zip(starts[short_lists].tolist(), ends[short_lists].tolist())
        for set_id, overlap in self._merge_skip(
            cursors, min_overlap - num_long, candidate_mask
        ):
            probes = long_bases + set_id
            overlap += np.count_nonzero(
                self._postings[self._postings.searchsorted(probes)] == probes
            )
            if overlap >= min_overlap:
                yield set_id, overlap

    def _merge_skip(
        self,
        cursors: Iterator[tuple[int, int]],
        min_overlap: int,
        candidate_mask: bytearray,
    ) -> Iterator[tuple[int, int]]:
        set_ids = self._numbers
        heap = [(set_ids[pos], pos, end) for pos, end in cursors]
        heapify(heap)
        while len(heap) >= min_overlap:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
            if len(popped) >= min_overlap:
                if candidate_mask[min_id]:
                    yield min_id, len(popped)
                target_id = min_id + 1
            else:
                # No id below the ``min_overlap``-th smallest list head appears in enough lists.
                popped += [heappop(heap) for _ in range(min_overlap - 1 - len(popped))]
                target_id = heap[0][0]
            if (target_id := candidate_mask.find(1, target_id)) < 0:
                return
            for _, pos, end in popped:
                if (pos := bisect_left(set_ids, target_id, pos, end)) < end:
                    heappush(heap, (set_ids[pos], pos, end))


def merge_similar(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    sides: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return, for each set, the smallest label in its connected component of similar sets.

    ``sets`` must be sorted by size. Sets on the same side or already in the same component are not
    compared, so a cluster of near-duplicates costs about one comparison per member.
    """
    index = InvertedIndex(sets)
    sizes = [len(elements) for elements in sets]
    labels = labels.copy()
    for query_id, size in enumerate(sizes):
        candidate_mask = bytearray(query_id)
        is_candidate = np.frombuffer(candidate_mask, bool)
        span = slice(bisect_left(sizes, -(-threshold_pct * size // 100)), query_id)
        is_candidate[span] = (labels[span] != labels[query_id]) & (
            sides[span] != sides[query_id]
        )
        if (smallest_id := candidate_mask.find(1)) < 0:
            continue
        min_overlap = required_overlap(size, sizes[smallest_id], threshold_pct)
        for candidate_id, overlap in index.search(
            query_id, min_overlap, candidate_mask
        ):
            if overlap >= required_overlap(size, sizes[candidate_id], threshold_pct):
                min_label, max_label = sorted((labels[query_id], labels[candidate_id]))
                labels[labels == max_label] = min_label
                is_candidate &= labels[:query_id] != min_label
    return labels


def find_similar_pairs(
    sets: Sequence[np.ndarray], sides: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield all index pairs of similar sets on different sides. ``sets`` must be sorted by size."""
    index = InvertedIndex(sets)
    sizes = np.array([len(elements) for elements in sets])
    for query_id, size in enumerate(sizes.tolist()):
        is_large_enough = 100 * sizes[:query_id] >= threshold_pct * size
        candidate_mask = bytearray(
            (is_large_enough & (sides[:query_id] != sides[query_id])).tobytes()
        )
        if (smallest_id := candidate_mask.find(1)) < 0:
            continue
        min_overlap = required_overlap(size, int(sizes[smallest_id]), threshold_pct)
        for candidate_id, overlap in index.search(
            query_id, min_overlap, candidate_mask
        ):
            if overlap >= required_overlap(size, sizes[candidate_id], threshold_pct):
                yield query_id, candidate_id


def required_overlap(size: int, other_size: int, threshold_pct: int) -> int:
    """Return the minimum overlap for a Jaccard similarity of at least ``threshold_pct`` percent."""
    return -(-threshold_pct * (size + other_size) // (100 + threshold_pct))
