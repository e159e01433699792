"""Galloping (exponential) search of one sorted array in another (Bentley and Yao, 1976).

Each search starts where the previous one ended, doubles its stride until it reaches its target, and
then binary searches the last stride. Finding m values among n takes about m * log(n / m) probes.
"""

import numpy as np

# Targets are split into lanes of this length. Searches run sequentially within a lane and are
# vectorised across lanes.
LANE_LENGTH = 32


def _search_from(
    starts: np.ndarray, targets: np.ndarray, sorted_values: np.ndarray
) -> np.ndarray:
    low = starts.copy()
    high = starts.copy()
    stride = 1
    active = np.flatnonzero(sorted_values[starts] < targets)
    while len(active):
        prev_high = high[active]
        low[active] = prev_high + 1
        high[active] = probes = np.minimum(prev_high + stride, len(sorted_values) - 1)
        active = active[sorted_values[probes] < targets[active]]
        stride = 2 * stride

    unresolved = np.flatnonzero(low < high)
    while len(unresolved):
        probes = (low[unresolved] + high[unresolved]) // 2
        is_below_target = sorted_values[probes] < targets[unresolved]
        low[unresolved[is_below_target]] = probes[is_below_target] + 1
        high[unresolved[~is_below_target]] = probes[~is_below_target]
        unresolved = unresolved[low[unresolved] < high[unresolved]]
    return low


def galloping_search(targets: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return each target's rank: the number of smaller elements in `sorted_values`.

    Both arrays must be in ascending order, and no target may exceed the last of `sorted_values`.
    """
    if not len(targets):
        return np.zeros(0, np.int64)
    if not len(sorted_values) or targets[-1] > sorted_values[-1]:
        raise ValueError("a wanted value lies beyond the end of the list")
    lanes = np.pad(targets, (0, -len(targets) % LANE_LENGTH), "edge").reshape(
        -1, LANE_LENGTH
    )
    positions = (
        galloping_search(lanes[:, 0], sorted_values)
        if len(lanes) > 1
        else np.zeros(1, np.int64)
    )
    ranks = np.empty((LANE_LENGTH, len(lanes)), np.int64)
    for step, step_targets in enumerate(np.ascontiguousarray(lanes.T)):
        ranks[step] = positions = _search_from(positions, step_targets, sorted_values)
    return ranks.T.ravel()[: len(targets)]
