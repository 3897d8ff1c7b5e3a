"""Plan sequence packing using only the histogram of chunk lengths.

A configuration is a list of lengths that fit in one sequence. The linear program minimizes the
number of sequences, allowing fractional configuration counts, subject to covering every length. Its
size depends on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from math import exp

import numpy as np

# (length, number of copies) pairs.
type Configuration = tuple[tuple[int, int], ...]

# The maximum fraction of a length's chunks covered per step, the rate at which coverage lowers its
# price, and the relative gap to the best value within which a configuration needs no repricing.
_STEP_SIZE = 0.2
_PRICE_DECAY = 0.03
_SLACK = 0.006


def plan_packing(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the sequence count per configuration that packs exactly the chunks in `histogram`."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    plan, remaining = _round_down_solution(
        solve_relaxation(histogram, capacity), histogram
    )
    return _pack_best_fit(plan, remaining, capacity)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation with the multiplicative weights method.

    Each length has a price. A knapsack solver finds the highest-value configurations, which are added
    incrementally. Prices decay exponentially with the fraction covered, so under-covered lengths
    are preferred next (Young, "Sequential and Parallel Algorithms for Mixed Packing and
    Covering", 2001). Fully covered lengths are excluded from later iterations.
    """
    prices = {length: length / capacity for length in histogram}
    uncovered = {length: float(count) for length, count in histogram.items() if count}
    solution = defaultdict(float)
    while uncovered:
        candidates = _best_configurations(
            {n: prices[n] for n in uncovered}, histogram, capacity
        )
        min_value = (1 - _SLACK) * max(
            _value(candidate, prices) for candidate in candidates
        )
        for candidate in candidates:
            if (
                all(n in uncovered for n, _ in candidate)
                and _value(candidate, prices) >= min_value
            ):
                amount = min(
                    min(_STEP_SIZE * histogram[n], uncovered[n]) / k
                    for n, k in candidate
                )
                solution[candidate] += amount
                for length, copies in candidate:
                    prices[length] *= exp(
                        -_PRICE_DECAY * amount * copies / histogram[length]
                    )
                    uncovered[length] -= amount * copies
                    if uncovered[length] <= 1e-9 * histogram[length]:
                        del uncovered[length]
    return solution


def _value(configuration: Configuration, prices: Mapping[int, float]) -> float:
    return sum(prices[length] * copies for length, copies in configuration)


def _best_configurations(
    prices: Mapping[int, float], histogram: Mapping[int, int], capacity: int
) -> list[Configuration]:
    """Solve the bounded knapsack and return the best configuration for each shortest length."""
    best_values = np.zeros(capacity + 1)
    bundles = []
    backpointers = []
    last_bundle = np.full(capacity + 1, -1, np.int32)
    for length in sorted(prices, reverse=True):
        max_copies = min(histogram[length], capacity // length)
        # Binary decomposition: bundles of 1, 2, 4, ... copies can sum to any allowed count.
        for power in range(max_copies.bit_length()):
            copies = min(2**power, max_copies - 2**power + 1)
            size = length * copies
            bundles.append((length, copies))
            backpointers.append(last_bundle.copy())
            new_values = best_values[: capacity + 1 - size] + prices[length] * copies
            np.putmask(
                last_bundle[size:],
                new_values > best_values[size:] + 1e-12,
                len(bundles) - 1,
            )
            np.maximum(best_values[size:], new_values, out=best_values[size:])
    candidates = []
    for bundle_idx in range(len(bundles)):
        selected, free_space = {}, capacity
        while bundle_idx >= 0:
            length, copies = bundles[bundle_idx]
            selected[length] = selected.get(length, 0) + copies
            free_space -= length * copies
            bundle_idx = backpointers[bundle_idx].item(free_space)
        candidates.append(tuple(reversed(selected.items())))
    return candidates


def _round_down_solution(
    solution: Mapping[Configuration, float], histogram: Mapping[int, int]
) -> tuple[Counter, Counter]:
    """Round the fractional solution down and return the integer plan and the unassigned chunks."""
    plan, remaining = Counter(), Counter(histogram)
    for configuration, amount in solution.items():
        if count := min(
            int(amount + 1e-6), *(remaining[n] // k for n, k in configuration)
        ):
            plan[configuration] = count
            remaining.subtract(
                {length: copies * count for length, copies in configuration}
            )
    return plan, +remaining


def _pack_best_fit(
    plan: Counter, remaining: Counter, capacity: int
) -> dict[Configuration, int]:
    """Pack the remaining chunks into the plan using best-fit decreasing."""
    by_free_space = defaultdict(list)
    for configuration, count in plan.items():
        by_free_space[capacity - sum(n * k for n, k in configuration)].append(
            (configuration, count)
        )
    by_free_space[capacity].append(((), remaining.total()))
    free_spaces = sorted(by_free_space)
    for length, num_pending in sorted(remaining.items(), reverse=True):
        while num_pending:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            configuration, count = by_free_space[free_space].pop()
            copies = min(free_space // length, num_pending)
            num_filled = min(count, num_pending // copies)
            num_pending -= num_filled * copies
            if num_filled < count:
                by_free_space[free_space].append((configuration, count - num_filled))
            elif not by_free_space[free_space]:
                free_spaces.remove(free_space)
            if not by_free_space[new_free_space := free_space - length * copies]:
                insort(free_spaces, new_free_space)
            by_free_space[new_free_space].append(
                ((*configuration, (length, copies)), num_filled)
            )
    packed = Counter()
    for groups in by_free_space.values():
        for configuration, count in groups:
            packed[configuration] += count
    del packed[()]
    return dict(packed)
