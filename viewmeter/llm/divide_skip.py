"""T-occurrence search over the posting lists of one shard, run within a single task.

DivideSkip is from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches", 2008. A set in T of a query's lists is in at least T - L of them once the L longest are
excluded. Only the short lists are merged, and the long ones are probed for each candidate.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from viewmeter.llm.words import run_start_mask

# The paper's coefficient for balancing merge cost against probe cost.
_MU = 0.0085
_SIGNATURE_BITS = 4096


def _compute_parity_signature(tokens: np.ndarray) -> np.ndarray:
    """Return a bitmap of the token count parity in each bucket.

    The Hamming distance of two signatures is a lower bound on the sets' symmetric difference size.
    """
    counts = np.bincount(
        (tokens % _SIGNATURE_BITS).astype(np.intp), minlength=_SIGNATURE_BITS
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)


class InvertedIndex:
    """Maps each token to the sorted ids of the sets containing it. Ids are input positions."""

    def __init__(self, token_sets: list[np.ndarray]):
        self._sizes = np.array([len(tokens) for tokens in token_sets])
        self._signatures = np.array(
            [_compute_parity_signature(tokens) for tokens in token_sets]
        )
        tokens = np.concatenate(token_sets)
        order = np.argsort(tokens, kind="stable")
        is_list_start = run_start_mask(tokens[order])
        self._tokens = tokens[order[is_list_start]]
        self._bounds = np.append(np.flatnonzero(is_list_start), len(tokens))
        # Encode postings as ``list_id * len(token_sets) + set_id`` to form a single sorted array.
        set_ids = np.repeat(np.arange(len(token_sets)), self._sizes)
        self._postings = (is_list_start.cumsum() - 1) * len(token_sets) + set_ids[order]

    def search(
        self, query: np.ndarray, min_overlap: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[int]:
        """Yield each candidate id ``n`` sharing at least ``min_overlap[n]`` tokens with the query.

        The caller may clear flags in ``candidate_mask`` while iterating; those sets are skipped.
        """
        mask_view = np.frombuffer(candidate_mask, bool)
        set_ids = np.flatnonzero(mask_view)
        distances = np.bitwise_count(
            self._signatures[set_ids] ^ _compute_parity_signature(query)
        ).sum(1, np.int64)
        mask_view[set_ids] = (
            len(query) + self._sizes[set_ids] - distances >= 2 * min_overlap[set_ids]
        )
        if not mask_view.any():
            return
        threshold = int(min_overlap[mask_view].min())
        list_ids = np.searchsorted(self._tokens, query)
        list_ids = list_ids[self._tokens.take(list_ids, mode="clip") == query]
        if len(list_ids) < threshold:
            return
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        n_long = min(
            threshold - 1, int(threshold / (_MU * math.log2(lengths.max()) + 1))
        )
        long_lists, short_lists = np.split(
            list_ids[np.argsort(-lengths, kind="stable")], [n_long]
        )
        for set_id, count in self._merge_skip(
            short_lists, threshold - n_long, candidate_mask
        ):
            if count + self._probe(long_lists, set_id) >= min_overlap[set_id]:
                yield set_id

    def _probe(self, list_ids: np.ndarray, set_id: int) -> int:
        """Count the given posting lists that contain ``set_id``, using binary search."""
        postings = list_ids * len(self._sizes) + set_id
        found = self._postings.take(
            np.searchsorted(self._postings, postings), mode="clip"
        )
        return np.count_nonzero(found == postings)

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Heap-merge the lists, yielding ``(set_id, count)`` for candidates meeting ``threshold``."""
        postings = memoryview(self._postings)
        bases = list_ids * len(self._sizes)
        starts = self._bounds[list_ids]
        stops = self._bounds[list_ids + 1]
        heap = np.column_stack(
            [self._postings[starts] - bases, starts, stops, bases]
        ).tolist()
        heapify(heap)
        while len(heap) >= threshold:
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if candidate_mask[set_id]:
                    yield set_id, len(popped)
                target = set_id + 1
            else:
                # Ids below the head of the threshold-th list occur in too few lists, so skip them.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
            target = candidate_mask.find(1, target)
            if target < 0:
                return
            for _, start, stop, base in popped:
                start = bisect_left(postings, base + target, start, stop)
                if start < stop:
                    heappush(heap, [postings[start] - base, start, stop, base])
