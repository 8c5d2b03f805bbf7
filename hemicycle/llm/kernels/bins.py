"""Variable-sized bin packing of the items in one pool, using best-fit decreasing."""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence


def best_fit_decreasing(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items into bins and return each bin's capacity and item indices.

    ``costs`` maps each capacity to its cost. Items are placed longest first, each in the open bin
    with the tightest fit. If none fits, a new bin is opened at the capacity with the lowest cost
    per token, given the tokens left to pack. Finally, each bin is resized to the cheapest capacity
    that holds its contents. Ties go to the earlier item, the earlier bin and the smaller capacity.
    """

    def find_cheapest_capacity(min_capacity: int, max_load: int) -> int:
        capacities = (
            capacity for capacity in sorted(costs) if capacity >= min_capacity
        )
        return min(
            capacities, key=lambda capacity: costs[capacity] / min(capacity, max_load)
        )

    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(lengths)
    for item_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item_idx]
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        else:
            free_space = find_cheapest_capacity(length, remaining_tokens)
            bin_idx = len(bins)
            bins.append([])
        bins[bin_idx].append(item_idx)
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    loads = [sum(lengths[item_idx] for item_idx in items) for items in bins]
    return [
        (find_cheapest_capacity(load, load), items) for load, items in zip(loads, bins)
    ]
