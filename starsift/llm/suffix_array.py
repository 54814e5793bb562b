"""A suffix array over the word ids of one shard, with vectorised multi-pattern search."""

from collections.abc import Iterator

import numpy as np

from starsift.llm.batches import split_ranges_by_size, lengths_to_offsets

# Sentinel word id that never matches. It terminates each pattern in a query.
NO_WORD = -1

_OCCURRENCES_PER_STEP = 1_000_000


class SuffixArray:
    """All suffixes of ``words``, sorted by at least their first ``depth`` words.

    ``words`` must hold ids in ``[0, len(words))`` and end with a unique sentinel id.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.words = words
        self.order = _sort_suffixes(words, depth)

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Find matches of at least ``min_lengths`` words for the ``query`` suffixes at ``starts``.

        Yields ``(query positions, shard positions, length)`` for all such matches that cannot be
        extended at either end. Each query suffix tracks the suffix array range that matches it so
        far, and narrows it by binary search, one word at a time. Suffixes dropped from the range
        match for exactly the current length.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            query_words = query[starts + length]
            next_low = self._bisect(low, high, length, query_words)
            next_high = self._bisect(next_low, high, length, query_words + 1)
            for dropped_low, dropped_high in ((low, next_low), (next_high, high)):
                has_match = (min_lengths <= length) & (dropped_low < dropped_high)
                for query_pos, shard_pos in self._expand(
                    starts[has_match], dropped_low[has_match], dropped_high[has_match]
                ):
                    is_left_maximal = query[query_pos - 1] != self.words[shard_pos - 1]
                    if is_left_maximal.any():
                        yield query_pos[is_left_maximal], shard_pos[
                            is_left_maximal
                        ], length
            is_active = next_low < next_high
            starts = starts[is_active]
            min_lengths = min_lengths[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length = length + 1

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose word at ``offset`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.words[self.order[middle] + offset] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    def _expand(
        self, starts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each start with every suffix in its range, in batches of bounded size."""
        sizes = high - low
        for begin, end in split_ranges_by_size(sizes, _OCCURRENCES_PER_STEP):
            batch = slice(begin, end)
            offsets = lengths_to_offsets(sizes[batch])
            indices = np.repeat(low[batch] - offsets[:-1], sizes[batch]) + np.arange(
                offsets[-1]
            )
            yield np.repeat(starts[batch], sizes[batch]), self.order[indices]


def _sort_suffixes(words: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only tied suffixes."""
    rank = words.astype(np.int64)
    order = np.arange(len(words))
    tied = np.arange(len(words))
    prefix_length = 1
    while len(tied) and prefix_length <= depth:
        suffixes = order[tied]
        keys = rank[suffixes] * len(words) + rank.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order
