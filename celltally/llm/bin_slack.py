"""Minimum bin slack packing (Gupta and Ho; Fleszar and Hindi) on a histogram of item lengths.

Runtime depends only on the capacity, not on the item count, because each pattern is repeated as often as the remaining
items allow. That either exhausts a length or leaves less than half of its items, so there are at most about
`capacity * log2(capacity)` patterns.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A pattern of `counts[length]` items of each length, repeated across `windows` context windows."""

    counts: Mapping[int, int]
    windows: int

    @property
    def tokens(self) -> int:
        """The number of tokens per window."""
        return sum(length * count for length, count in self.counts.items())


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns until all items are packed, greedily minimizing the slack in each window."""
    available = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while available:
        counts = find_min_slack_pattern(available, capacity)
        num_windows = min(
            available[length] // count for length, count in counts.items()
        )
        for length, count in counts.items():
            available[length] -= num_windows * count
            if not available[length]:
                del available[length]
        yield PackingPattern(counts, num_windows)


def find_min_slack_pattern(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the minimum-slack pattern that includes the first available item, which must be the longest.

    Solves subset sum with a bitset: bit `s` of `sums` is set if some of the bundles seen so far add up to `s`. Long
    items are tried first and the search stops at an exact fit, which saves short items for windows that need them.
    """
    max_length = next(iter(available))
    free_capacity = capacity - max_length
    sums = 1
    capacity_mask = (2 << free_capacity) - 1
    steps = []
    for length, count in available.items():
        if sums >> free_capacity:
            break
        if length <= free_capacity:
            for bundle_size in _binary_split(
                min(count - (length == max_length), free_capacity // length)
            ):
                steps.append((length, bundle_size, sums))
                sums = (sums | sums << bundle_size * length) & capacity_mask
    counts = Counter({max_length: 1})
    remaining_sum = sums.bit_length() - 1
    for length, bundle_size, prev_sums in reversed(steps):
        if not prev_sums >> remaining_sum & 1:
            counts[length] += bundle_size
            remaining_sum -= bundle_size * length
    return counts


def _binary_split(count: int) -> Iterator[int]:
    """Yield bundle sizes 1, 2, 4, ... and a remainder, whose subset sums cover every integer up to `count`."""
    bundle_size = 1
    while count > 0:
        yield min(bundle_size, count)
        count -= bundle_size
        bundle_size *= 2
