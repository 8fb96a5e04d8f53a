"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It
branches only on undominated completions, fullest first, and prunes a branch once it wastes too much
capacity to beat the incumbent. Best-fit decreasing provides the initial incumbent and completes
partial solutions, so the search can stop at any time with a packing that is at least as good.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(counts: Sequence[int]) -> list[Bin]:
    """Pack `counts[size]` items of each size by best-fit decreasing; capacity is `len(counts) - 1`."""
    capacity = len(counts) - 1
    bins_by_residual: list[list[list[int]]] = [[] for _ in counts]
    residual_mask = 1 << capacity
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            feasible_mask = residual_mask >> size
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_residual[residual].pop() if residual < capacity else []
            if residual < capacity and not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
            items.append(size)
            bins_by_residual[residual - size].append(items)
            residual_mask |= 1 << residual - size
    return [tuple(items) for bins in bins_by_residual for items in bins]


def bin_count_lower_bound(counts: Sequence[int]) -> int:
    """Return a lower bound on bins from item volume plus unavoidable waste in large items' bins."""
    capacity = len(counts) - 1
    counts = np.asarray(counts)
    sizes = np.arange(capacity + 1)
    small = slice((capacity + 1) // 2)
    cumulative_waste = np.cumsum(sizes[small] * (counts[::-1][small] - counts[small]))
    return -(-int(counts @ sizes + cumulative_waste.max()) // capacity)


def _extend_subset_sums(sums: int, size: int, copies: int) -> int:
    """Extend a bitset of reachable subset sums with up to `copies` items of the given size."""
    step = 1
    while copies > 0:
        sums |= sums << size * min(step, copies)
        copies, step = copies - step, 2 * step
    return sums


class _BinCompletionSearch:
    def __init__(self, counts: Sequence[int], max_steps: float):
        self.capacity = len(counts) - 1
        self.counts = list(counts)
        self.sizes_left = sum(1 << size for size, count in enumerate(counts) if count)
        self.items_left = sum(counts)
        self.volume_left = sum(size * count for size, count in enumerate(counts))
        self.steps_left = max_steps
        self.closed: list[Bin] = []
        self.incumbent = best_fit_decreasing(counts)

    def _add(self, sizes: Bin, delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            if self.counts[size] == (delta > 0):
                self.sizes_left ^= 1 << size
        self.items_left += delta * len(sizes)
        self.volume_left += delta * sum(sizes)

    def _sizes_down_from(self, max_size: int) -> Iterator[int]:
        size_mask = self.sizes_left & (2 << max_size) - 1
        while size_mask:
            self.steps_left -= 1
            yield (size := size_mask.bit_length() - 1)
            size_mask ^= 1 << size

    def _least_filling(self) -> int:
        """Return the minimum volume to add to the open bin to beat the incumbent (the waste bound)."""
        return (
            self.volume_left
            - (len(self.incumbent) - len(self.closed) - 2) * self.capacity
        )

    def _is_dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether an excluded item could be added, or replace a subset no larger than itself."""
        self.steps_left -= len(completion)
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        dominating_sizes = multi_item_sums
        if slack:
            dominating_sizes |= _extend_subset_sums(
                (multi_item_sums | single_item_sums | 1) << 1, 1, slack - 1
            )
        exhausted_sizes = sum(
            1 << size
            for size, n in Counter(completion).items()
            if n == self.counts[size]
        )
        return bool(dominating_sizes & self.sizes_left & ~exhausted_sizes)

    def _subsets(
        self, target: int, sizes: list[int], sums: list[int], end: int
    ) -> Iterator[Bin]:
        """Yield the multisets of `sizes[:end]` that sum to `target`.

        `sums[i]` is the bitset of sums reachable using `sizes[:i]`.
        """
        if not target:
            yield ()
        for index in reversed(range(bisect_right(sizes, target, hi=end))):
            self.steps_left -= 1
            if not sums[index + 1] >> target & 1 or self.steps_left < 0:
                return
            size = sizes[index]
            for copies in range(min(self.counts[size], target // size), 0, -1):
                if sums[index] >> target - copies * size & 1:
                    for rest in self._subsets(
                        target - copies * size, sizes, sums, index
                    ):
                        yield (size,) * copies + rest

    def _fillings(self, residual: int) -> Iterator[Bin]:
        """Yield the undominated completions that can still beat the incumbent, fullest first."""
        counts = self.counts
        if residual < self._least_filling():
            return
        if counts[residual]:
            yield (residual,)
            return
        # Exact pairs need no subset-sum table. Try the most balanced first to conserve small items.
        for size in self._sizes_down_from(residual // 2):
            if counts[residual - size] > (2 * size == residual):
                yield residual - size, size

        sizes = sorted(self._sizes_down_from(residual))
        sums = [1]
        for size in sizes:
            reachable_sums = _extend_subset_sums(
                sums[-1], size, min(counts[size], residual // size)
            )
            sums.append(reachable_sums & (2 << residual) - 1)
        totals = sums[-1]
        while totals and (total := totals.bit_length() - 1) >= self._least_filling():
            totals ^= 1 << total
            for completion in self._subsets(total, sizes, sums, len(sizes)):
                is_exact_pair = total == residual and len(completion) == 2
                if not is_exact_pair and not self._is_dominated(
                    completion, residual - total
                ):
                    yield completion

    def _branches(self) -> Iterator[bool]:
        """Apply each completion of the largest item's bin in turn, restoring state on backtrack."""
        largest = self.sizes_left.bit_length() - 1
        self._add((largest,), -1)
        for completion in self._fillings(self.capacity - largest):
            self._add(completion, -1)
            self.closed.append((largest, *completion))
            yield True
            self.closed.pop()
            self._add(completion, 1)
        self._add((largest,), 1)

    def _finish_by_best_fit(self) -> None:
        self.incumbent = min(
            self.incumbent, self.closed + best_fit_decreasing(self.counts), key=len
        )

    def run(self) -> list[Bin]:
        lower_bound = bin_count_lower_bound(self.counts)
        best_fit_threshold = self.items_left // 2
        stack = [self._branches()]
        while stack and len(self.incumbent) > lower_bound and self.steps_left > 0:
            self.steps_left -= 1
            if not next(stack[-1], False):
                stack.pop()
                continue
            if self.items_left <= best_fit_threshold:
                best_fit_threshold = self.items_left // 2
                self._finish_by_best_fit()
            if self.items_left:
                stack.append(self._branches())
        self._finish_by_best_fit()
        return self.incumbent


def complete_bins(counts: Sequence[int], max_steps: float = float("inf")) -> list[Bin]:
    """Pack `counts[size]` items of each positive size into bins of capacity `len(counts) - 1`.

    The packing always includes every item, and is optimal unless the search reaches `max_steps`.
    """
    return _BinCompletionSearch(counts, max_steps).run()
