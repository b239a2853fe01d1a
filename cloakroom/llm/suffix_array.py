"""Blockwise suffix sorting with a difference cover.

Follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only a sample
of the suffixes is ranked in advance. For any two suffixes, some offset smaller than the period
moves both to sampled positions, so comparing two ranks breaks a tie of any length. Sort keys are
materialized for one bucket of suffixes at a time.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cloakroom.llm.arrays import find_run_bounds, mark_run_starts

# A perfect difference cover: each residue modulo the period is the difference of two members.
PERIOD = 73
COVER = (0, 1, 3, 7, 15, 31, 36, 54, 63)

_BUCKET_SUFFIXES = 1 << 15


class CoverSample:
    """Ranks of the suffixes that start at the positions sampled by the difference cover."""

    def __init__(self, text: np.ndarray):
        self._heads = sliding_window_view(
            np.append(text, np.zeros(PERIOD, np.uint8)), PERIOD
        )
        self._slot = np.searchsorted(COVER, np.arange(PERIOD))
        self._meeting_point = np.zeros(PERIOD, np.int64)
        for member in COVER:
            self._meeting_point[(np.array(COVER) - member) % PERIOD] = member
        starts = np.add.outer(np.arange(0, len(text), PERIOD), COVER).ravel()
        self._rank_by_doubling(self.heads(starts[starts < len(text)]))

    def heads(self, starts: np.ndarray, size: int = PERIOD) -> np.ndarray:
        """Return each suffix's first ``size`` bytes (at most one period) as a sortable string."""
        return self._heads[starts, :size].view(f"S{size}").ravel()

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes tied on their first period: -1 if ``left`` is smaller, 1 if larger."""
        offset = (self._meeting_point[(right - left) % PERIOD] - left) % PERIOD
        return np.sign(self._rank_at(left + offset) - self._rank_at(right + offset))

    def _rank_by_doubling(self, prefixes: np.ndarray) -> None:
        """Rank the sample by prefix doubling, starting from one period, until no ties remain."""
        size, step = len(prefixes), len(COVER)
        distinct, self._ranks = np.unique(prefixes, return_inverse=True)
        while len(distinct) < size:
            next_ranks = self._rank_of(np.arange(size) + step) + step
            pairs = self._ranks * (size + step) + next_ranks
            distinct, self._ranks = np.unique(pairs, return_inverse=True)
            step *= 2

    def _rank_at(self, starts: np.ndarray) -> np.ndarray:
        return self._rank_of(
            starts // PERIOD * len(COVER) + self._slot[starts % PERIOD]
        )

    def _rank_of(self, sample_idx: np.ndarray) -> np.ndarray:
        """Return sample ranks, negative past the end of the text so shorter suffixes sort first."""
        last = len(self._ranks) - 1
        return np.where(
            sample_idx <= last,
            self._ranks[np.minimum(sample_idx, last)],
            last - sample_idx,
        )


def iter_sorted_suffixes(
    text: np.ndarray, starts: np.ndarray, bucket_size: int = _BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield ``starts`` sorted by suffix, in buckets of about ``bucket_size``."""
    if not len(starts):
        return
    sample = CoverSample(text)
    prefixes = sample.heads(starts, 8).view(">u8").astype(np.uint64)
    splitters = np.unique(np.sort(prefixes)[::bucket_size])
    bucket_ids = np.searchsorted(splitters, prefixes, "right") - 1
    for bucket in range(len(splitters)):
        yield _sort_bucket(sample, starts[bucket_ids == bucket])


def mark_repeated_starts(
    text: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the ``starts`` whose first ``width`` bytes also occur at another start.

    Matching suffixes are adjacent in the suffix array and are compared byte for byte.
    """
    is_repeated = np.zeros(len(text), bool)
    previous_start = starts[:0]
    for bucket in iter_sorted_suffixes(text, starts):
        windows = sliding_window_view(text, width)
        for offset in range(0, len(bucket), _BUCKET_SUFFIXES):
            order = np.append(
                previous_start, bucket[offset : offset + _BUCKET_SUFFIXES]
            )
            prefixes = windows[order]
            is_equal = (prefixes[1:] == prefixes[:-1]).all(axis=1)
            is_repeated[order[1:][is_equal]] = is_repeated[order[:-1][is_equal]] = True
            previous_start = order[-1:]
    return is_repeated[starts]


def _sort_bucket(sample: CoverSample, starts: np.ndarray) -> np.ndarray:
    """Sort by the first ``PERIOD`` bytes, then quicksort all tied groups at once by sample rank."""
    prefixes = sample.heads(starts)
    prefix_order = np.argsort(prefixes, kind="stable")
    order = starts[prefix_order]
    is_group_start = mark_run_starts(prefixes[prefix_order])
    positions = np.arange(len(starts))
    while (is_tied := ~(is_group_start & np.append(is_group_start[1:], True))).any():
        positions = positions[is_tied]
        is_group_start = is_group_start[is_tied]
        tied = order[positions]
        group_ids = np.cumsum(is_group_start) - 1
        first, last = find_run_bounds(is_group_start)
        partition_ids = 3 * group_ids + sample.compare(
            tied, tied[(first + last) // 2][group_ids]
        )
        partition_order = np.argsort(partition_ids, kind="stable")
        order[positions], is_group_start = tied[partition_order], mark_run_starts(
            partition_ids[partition_order]
        )
    return order
