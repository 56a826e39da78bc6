"""Bin packing for training sequences, planned from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so a plan maps each pattern, e.g. ``(1500, 500, 48)``,
to a bin count. Plan size and cost scale with the bin capacity, not the number of documents.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice

Pattern = tuple[int, ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    fixed_bins, remaining_items = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining_items, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Item set A dominates B if B can be partitioned into subsets that each weigh no more than a
    distinct item of A. A bin that dominates every bin with the same first item can be fixed in the
    solution (Martello and Toth, "Lower bounds and reduction procedures for the bin packing
    problem", 1990). Removing items only eliminates alternatives, so a dominating pattern is reused
    until its items run out. This can make other bins dominant, so the search repeats until it
    finds none.
    """
    pool, fixed_bins = _ItemPool(histogram), Counter()
    changed = True
    while changed:
        changed = False
        for length in reversed(pool.lengths.copy()):
            while pool.counts[length] and (
                pattern := _find_dominating_bin(pool, length, capacity)
            ):
                fixed_bins[tuple(sorted(pattern, reverse=True))] += pool.take_all(
                    pattern
                )
                changed = True
    return fixed_bins, {length: pool.counts[length] for length in pool.lengths}


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Pack items, longest first, into the fullest bin that fits, batching identical bins."""
    open_bins: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_open_bins(pattern: Pattern, num_bins: int) -> None:
        if num_bins:
            free_space = capacity - sum(pattern)
            insort(free_spaces, free_space)
            open_bins[free_space].append((pattern, num_bins))

    add_open_bins((), sum(histogram.values()))
    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while num_remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            pattern, num_bins = open_bins[free_space].pop()
            # A bin that receives an item stays the best fit for this length while it has space.
            items_per_bin = min(free_space // length, num_remaining)
            num_filled = min(num_bins, num_remaining // items_per_bin)
            add_open_bins(pattern, num_bins - num_filled)
            add_open_bins(pattern + (length,) * items_per_bin, num_filled)
            num_remaining -= items_per_bin * num_filled

    pattern_counts = Counter()
    for bin_groups in open_bins.values():
        for pattern, num_bins in bin_groups:
            pattern_counts[pattern] += num_bins
    del pattern_counts[()]
    return pattern_counts


class _ItemPool:
    """Multiset of unassigned items. Lookups exclude the items passed as ``reserved``."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def largest(self, limit: int, reserved: Pattern) -> int:
        """Return the largest available item length up to ``limit``, or 0 if there is none."""
        for index in reversed(range(bisect_right(self.lengths, limit))):
            if self._free(self.lengths[index], reserved):
                return self.lengths[index]
        return 0

    def ascending(self, reserved: Pattern, above: int = 0) -> Iterator[int]:
        for index in range(bisect_right(self.lengths, above), len(self.lengths)):
            for _ in range(self._free(self.lengths[index], reserved)):
                yield self.lengths[index]

    def fit_together(
        self, count: int, free_space: int, reserved: Pattern, above: int = 0
    ) -> bool:
        """Check whether some ``count`` items, each larger than ``above``, fit in ``free_space``."""
        smallest = list(islice(self.ascending(reserved, above), count))
        return len(smallest) == count and sum(smallest) <= free_space

    def take_all(self, pattern: Pattern) -> int:
        """Remove as many copies of ``pattern`` as possible and return the number removed."""
        num_bins = min(
            self.counts[length] // pattern.count(length) for length in pattern
        )
        for length in pattern:
            self.counts[length] -= num_bins
        for length in {length for length in pattern if not self.counts[length]}:
            self.lengths.remove(length)
        return num_bins

    def _free(self, length: int, reserved: Pattern) -> int:
        return self.counts[length] - reserved.count(length)


def _find_dominating_bin(pool: _ItemPool, item: int, capacity: int) -> Pattern | None:
    free_space = capacity - item
    second = pool.largest(free_space, (item,))
    if not second:
        return (item,)
    if second == free_space:
        return (item, second)
    if pool.fit_together(3, free_space, (item,)):
        return None

    # The only alternatives are single items, of which `second` is the largest, and pairs.
    third = pool.largest(free_space - second, (item, second))
    if third:
        has_undominated_pair = pool.fit_together(2, free_space, (item,), above=third)
        return None if has_undominated_pair else (item, second, third)
    for smaller in pool.lengths[: bisect_right(pool.lengths, free_space // 2)]:
        is_available = pool.largest(smaller, (item,)) == smaller
        if (
            is_available
            and smaller + pool.largest(free_space - smaller, (item, smaller)) > second
        ):
            return None
    return (item, second)
