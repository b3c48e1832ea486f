"""Bin packing over a length histogram using the configuration linear program (LP).

A configuration lists the item lengths in one bin. The LP minimizes the number of bins needed to
cover the demand for each length, allowing fractional configuration counts (Gilmore and Gomory,
1961). Its size depends only on bin capacity, so the cost does not grow with the corpus.

``demand`` is an array of item counts indexed by length, from 0 to the capacity.
"""

import math
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

_PHASE_COUNTS = (8, 32)
_MAX_APPROXIMATION_RATIO = 1.001
_PRICE_UPDATE_RATE = 0.1
_MIN_KNAPSACK_TABLE_USES = 128
_ROUNDING_SCALES = (1.0, 0.97, 0.9, 0.8, 0.6)


def plan_bins(demand: np.ndarray) -> Counter[Configuration]:
    """Return integer configuration counts that exactly satisfy the demand.

    A coarse LP solution is rounded at several scales. The LP is solved again with more phases
    only if every plan exceeds the volume lower bound by more than the allowed ratio.
    """
    lower_bound = -(-int(demand @ np.arange(len(demand))) // (len(demand) - 1))
    plans = []
    for n_phases in _PHASE_COUNTS:
        solution = solve_relaxation(demand, n_phases)
        for scale in _ROUNDING_SCALES:
            plans.append(round_solution(solution, demand, scale))
            if plans[-1].total() == lower_bound:
                break
        if min(map(Counter.total, plans)) <= _MAX_APPROXIMATION_RATIO * lower_bound:
            break
    return min(plans, key=Counter.total)


def round_solution(
    solution: dict[Configuration, float], demand: np.ndarray, scale: float
) -> Counter[Configuration]:
    """Round the LP solution down, fullest bins first and capped by demand, then pack the remainder.

    A ``scale`` below 1 leaves more small items available to fill gaps.
    """
    remaining = demand.tolist()
    plan = Counter()
    carry = Counter()
    for config in sorted(
        solution, key=lambda lengths: (sum(lengths), lengths), reverse=True
    ):
        # Carry the remainder over to the next configuration with the same longest item.
        carry[config[0]] += scale * solution[config]
        max_bins = min(
            remaining[length] // count for length, count in Counter(config).items()
        )
        plan[config] = min(int(carry[config[0]] + 1e-6), max_bins)
        carry[config[0]] -= plan[config]
        for length in config:
            remaining[length] -= plan[config]
    return best_fit_decreasing(np.array(remaining), +plan)


def solve_relaxation(
    demand: np.ndarray, n_phases: int = 8
) -> dict[Configuration, float]:
    """Find fractional configuration counts that cover the demand, using multiplicative weights.

    Each item's price starts at its length. Following Garg and Könemann (1998), each phase covers
    another fraction of each length's demand with the highest-value configurations containing it.
    Prices decay as demand is covered, which reserves scarce lengths for the bins that need them.
    Since prices only decrease, the knapsack table is reused until it overestimates the value.
    """
    capacity = len(demand) - 1
    counts = demand.tolist()
    coverage = [0.0] * len(demand)
    solution = Counter()
    prices = np.where(demand > 0, np.arange(len(demand)), 0.0)
    table, n_uses = knapsack_table(prices), 0
    for phase in range(1, n_phases + 1):
        for length in np.flatnonzero(demand)[::-1].tolist():
            while (deficit := phase / n_phases - coverage[length]) > 1e-9:
                fill_items = backtrack_knapsack(capacity - length, prices, table)
                is_stale = prices[fill_items].sum() < table[capacity - length] - 1
                if is_stale and n_uses >= _MIN_KNAPSACK_TABLE_USES:
                    table, n_uses = knapsack_table(prices), 0
                    continue
                rates = {
                    n: count / counts[n]
                    for n, count in Counter([length, *fill_items]).items()
                }
                step = min(deficit / rates[length], 1 / n_phases / max(rates.values()))
                solution[tuple(sorted([length, *fill_items], reverse=True))] += step
                for n, rate in rates.items():
                    coverage[n] += step * rate
                    prices[n] *= math.exp(-_PRICE_UPDATE_RATE * step * rate) * (
                        coverage[n] < 1
                    )
                n_uses += 1
    return solution


def knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Build the unbounded knapsack table: the maximum total price for each capacity."""
    table = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        table[capacity] = (prices[capacity:0:-1] + table[:capacity]).max()
    return table


def backtrack_knapsack(
    capacity: int, prices: np.ndarray, table: np.ndarray
) -> list[int]:
    """Backtrack through the table to find the best positive-price lengths that fit ``capacity``."""
    selected = []
    masked_prices = np.where(prices > 0, prices, -np.inf)
    while capacity:
        length = capacity - int(
            (masked_prices[capacity:0:-1] + table[:capacity]).argmax()
        )
        if not prices[length]:
            break
        selected.append(length)
        capacity -= length
    return selected


def best_fit_decreasing(
    demand: np.ndarray, plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Return ``plan`` with items added longest first to the fullest bin they fit, or a new bin."""
    capacity = len(demand) - 1
    bins_by_slack = [Counter() for _ in demand]
    for config, n_bins in [*plan.items(), ((), int(demand.sum()))]:
        bins_by_slack[capacity - sum(config)][config] = n_bins
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            slack = next(
                slack for slack in range(length, capacity + 1) if bins_by_slack[slack]
            )
            config, n_bins = bins_by_slack[slack].popitem()
            n_per_bin = min(slack // length, remaining)
            n_filled = min(n_bins, remaining // n_per_bin)
            if n_filled < n_bins:
                bins_by_slack[slack][config] = n_bins - n_filled
            bins_by_slack[slack - n_per_bin * length][
                config + (length,) * n_per_bin
            ] += n_filled
            remaining -= n_filled * n_per_bin
    return Counter(
        {bin_: n for bins in bins_by_slack[:capacity] for bin_, n in bins.items()}
    )
