"""Bin packing of a bounded collection of item lengths using bin completion (Korf, AAAI 2002)."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

BinContents = tuple[int, ...]

# Number of smallest lengths to track exact subset sums for. Beyond this, nearly every sum is reachable.
_TRACKED_LENGTHS = 48


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[BinContents]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    bins: list[list[int]] = []
    bins_by_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(bins_by_space, (length, 0))
        free_space, bin_index = (
            bins_by_space.pop(position)
            if position < len(bins_by_space)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        insort(bins_by_space, (free_space - length, bin_index))
    return list(map(tuple, bins))


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return the Martello-Toth lower bound, which counts space beside long items that short items cannot fill."""
    short_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carryover = 0
    for free_space in sorted(
        capacity - length for length in lengths if 2 * length > capacity
    ):
        while short_lengths and short_lengths[-1] <= free_space:
            carryover += short_lengths.pop()
        waste = waste + max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
    return -(-(sum(lengths) + waste) // capacity)


def complete_bins(
    lengths: Sequence[int], capacity: int, max_steps: int
) -> list[BinContents]:
    """Return the best packing found by branch and bound. It is optimal unless ``max_steps`` is exhausted.

    Best-fit decreasing provides the initial incumbent. Each search level completes one bin containing the
    longest remaining item. A branch is pruned once its waste rules out using fewer bins than the incumbent.
    If the step budget runs out, best-fit decreasing finishes the deepest branch, which may improve the result.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    total_length = sum(lengths)
    unpacked = _UnpackedItems(lengths, capacity, max_steps)
    current_bins: list[BinContents] = []
    deepest_branch: list[BinContents] = []
    branches, waste = [unpacked.fillings()], 0
    while branches and len(incumbent) > lower_bound:
        completion = next(branches[-1], None)
        if (
            completion
            and waste + capacity - sum(completion)
            <= (len(incumbent) - 1) * capacity - total_length
        ):
            unpacked.take(completion)
            current_bins.append(completion)
            waste += capacity - sum(completion)
            branches.append(unpacked.fillings())
            if not unpacked.lengths:
                incumbent = current_bins.copy()
            continue
        # Backtrack: completions are ordered by increasing waste, so the rest of this level cannot do better.
        branches.pop()
        if len(current_bins) > len(deepest_branch):
            deepest_branch = current_bins.copy()
        if current_bins:
            waste -= capacity - sum(current_bins[-1])
            unpacked.put_back(current_bins.pop())

    if deepest_branch and len(incumbent) > lower_bound:
        remaining = Counter(lengths) - Counter(
            length for completion in deepest_branch for length in completion
        )
        return min(
            incumbent,
            deepest_branch + best_fit_decreasing(remaining.elements(), capacity),
            key=len,
        )
    return incumbent


class _UnpackedItems:
    """Items not yet assigned to a bin. Sets of lengths and subset sums are stored as integer bitsets."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)
        self.present = sum(1 << length for length in self.lengths)

    def take(self, completion: BinContents) -> None:
        for length in completion:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
                self.present ^= 1 << length

    def put_back(self, completion: BinContents) -> None:
        for length in completion:
            if not self.counts[length]:
                insort(self.lengths, length)
                self.present ^= 1 << length
            self.counts[length] += 1

    def fillings(self) -> Iterator[BinContents]:
        """Yield undominated completions for the longest item, fullest first. Restore the items before resuming."""
        if not self.lengths:
            return
        longest = self.lengths[-1]
        free_space = self.capacity - longest
        subset_sums = self._sums_of_shortest(free_space)
        candidate_sums = subset_sums[-1]
        while candidate_sums and self.steps > 0:
            target_sum = candidate_sums.bit_length() - 1
            candidate_sums ^= 1 << target_sum
            for completion in self._adding_up(longest, target_sum, subset_sums):
                if not self._dominated(completion, free_space - target_sum):
                    yield completion

    def _sums_of_shortest(self, free_space: int) -> list[int]:
        """Return subset-sum bitsets. Entry ``n`` covers the ``n`` shortest lengths; the last also covers longer ones."""
        all_sums_mask = (2 << free_space) - 1
        subset_sums = [1]
        num_fitting = bisect_right(self.lengths, free_space)
        for length in self.lengths[: min(num_fitting, _TRACKED_LENGTHS)]:
            reachable = subset_sums[-1]
            for _ in range(min(self.counts[length], free_space // length)):
                reachable |= reachable << length
            subset_sums.append(reachable & all_sums_mask)
        self.steps -= len(subset_sums)
        return subset_sums + [all_sums_mask] * (num_fitting > _TRACKED_LENGTHS)

    def _adding_up(
        self, longest: int, target_sum: int, subset_sums: list[int]
    ) -> Iterator[BinContents]:
        """Yield completions that add ``target_sum`` to ``longest``. Try long items first to save short ones for later."""
        stack = [((longest,), target_sum, bisect_right(self.lengths, target_sum))]
        while stack and self.steps > 0:
            self.steps -= 1
            completion, remaining, num_candidates = stack.pop()
            if not remaining:
                yield completion
            elif (
                subset_sums[min(num_candidates, len(subset_sums) - 1)] >> remaining & 1
            ):
                length = self.lengths[num_candidates - 1]
                max_copies = min(
                    self.counts[length] - (length == longest), remaining // length
                )
                for copies in range(max_copies + 1):
                    next_remaining = remaining - copies * length
                    num_shorter = bisect_right(
                        self.lengths, next_remaining, 0, num_candidates - 1
                    )
                    stack.append(
                        (completion + (length,) * copies, next_remaining, num_shorter)
                    )

    def _dominated(self, completion: BinContents, waste: int) -> bool:
        """Return whether an excluded item could be added, or replace a shorter item or several no longer in total."""
        excluded = self.present
        for length, copies in Counter(completion).items():
            excluded ^= (copies == self.counts[length]) << length
        single_item_sums = multi_item_sums = 0
        for length in completion[1:]:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        subset_sums = multi_item_sums | single_item_sums | 1
        return bool(multi_item_sums & excluded) or any(
            subset_sums << gain & excluded for gain in range(1, waste + 1)
        )
