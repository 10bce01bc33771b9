"""Level shifts: the cut of a series into stretches of steady level that explains it best."""

from __future__ import annotations

import numpy as np

NEAR = 1e-9  # totals within this share of each other count as equal


def level_starts(values: np.ndarray) -> list[int]:
    """Where the segments of a series start.

    The sum of squared differences from the segments' means, plus a penalty per segment, is least.
    The penalty is twice the noise times ln(n), the noise being half the mean squared difference of
    neighbours. Of equal cuts the one with fewest segments wins, then the earliest last start. The
    best cut up to each place extends an earlier one. Starts that are already beaten by a later
    one stay beaten, so they are dropped, and on series with shifts the work stays near linear."""
    n = len(values)
    penalty = float(np.mean(np.diff(values) ** 2)) * np.log(n) if n > 1 else 0.0
    level = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(level)])
    squares = np.concatenate([[0.0], np.cumsum(level ** 2)])
    best, parts, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    open_starts = np.array([0])
    for end in range(1, n + 1):
        inside = squares[end] - squares[open_starts] - (
            sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        without = best[open_starts] + np.maximum(inside, 0.0)
        total = without + penalty
        equal = np.flatnonzero(total <= total.min() * (1 + NEAR))
        pick = equal[np.argmin(parts[open_starts[equal]])]
        start[end], best[end] = open_starts[pick], total[pick]
        parts[end] = parts[start[end]] + 1
        open_starts = np.append(open_starts[without <= best[end] * (1 + 2 * NEAR)], end)
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]
