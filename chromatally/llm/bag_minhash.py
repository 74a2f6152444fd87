"""BagMinHash (Ertl, 2018): signatures whose slots match with probability equal to the weighted Jaccard similarity.

Weights are counts, so integer discretisation is exact. Each unit of an element's weight has a Poisson process whose
points are assigned to random slots, and each slot keeps its minimum arrival time. Rather than simulating every unit,
one process covers each of the intervals (0, 1], (1, 2], (2, 4], (4, 8], ..., at a rate equal to the interval's width.
Random bits assign each point to a unit within its interval, and the point is accepted if that unit is within the
element's weight. Points are generated in time order, so a process stops once it exceeds the signature's maximum.
"""

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def compute_bag_signatures(
    bags: list[tuple[np.ndarray, np.ndarray]], num_slots: int
) -> np.ndarray:
    """Return one signature of 32-bit values per bag. A bag is a pair of distinct 64-bit elements and their counts."""
    elements, weights = map(np.concatenate, zip(*bags))
    num_intervals = np.frexp(weights - 1)[1] + 1
    level = positions_in_runs(num_intervals)
    lower_bound = (1 << level) >> 1
    width, unit_limit = (
        np.maximum(lower_bound, 1),
        np.repeat(weights, num_intervals) - lower_bound,
    )
    bag_id = np.repeat(
        np.repeat(np.arange(len(bags)), [len(counts) for _, counts in bags]),
        num_intervals,
    )
    state = np.repeat(elements, num_intervals) ^ mix64(level.astype(np.uint64))
    time = np.zeros(len(state))

    signatures = np.full((len(bags), num_slots), np.inf)
    max_time = np.full(len(bags), np.inf)
    while len(state):
        state += _INCREMENT
        time_bits = mix64(state)
        time -= np.log(((time_bits >> 11) + 1) * 2.0**-53) / width
        random_bits = mix64(time_bits)
        slot = ((random_bits >> 32) * num_slots >> 32).view(np.int64)
        unit = random_bits.view(np.int64) & (width - 1)
        np.minimum.at(
            signatures.reshape(-1),
            bag_id * num_slots + slot,
            np.where(unit < unit_limit, time, np.inf),
        )
        active_bags = bag_id[np.flatnonzero(np.diff(bag_id, prepend=-1))]
        max_time[active_bags] = signatures[active_bags].max(axis=1)
        active = np.flatnonzero(time < max_time[bag_id])
        if len(active) < len(state):
            state, time, bag_id, width, unit_limit = (
                values[active] for values in (state, time, bag_id, width, unit_limit)
            )
    # Round to float32 to discard the low bits of the logarithm, which can differ between processors.
    return signatures.astype(np.float32).view(np.uint32)
