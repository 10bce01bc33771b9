"""Split of a daily series into trend, season and rest that single odd days do not move."""

from __future__ import annotations

import numpy as np

WEEKS = 13  # neighbouring weeks whose median stands for a weekday
YEAR = 364  # whole weeks, so that weekdays meet


def usual_days(values: np.ndarray) -> np.ndarray:
    """For each day the median of the same weekday in the weeks around it."""
    out = np.empty(len(values))
    for weekday in range(min(7, len(values))):
        same = values[weekday::7]
        size = min(WEEKS, len(same))
        medians = np.median(np.lib.stride_tricks.sliding_window_view(same, size), axis=1)
        out[weekday::7] = medians[np.clip(np.arange(len(same)) - size // 2, 0, len(medians) - 1)]
    return out


def split_seasons(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, season and rest of a series of days; they add up to it.

    Medians over the same weekday give each day's usual value, which one changed day leaves as it
    is. Its mean over the seven days around is the level, and what differs from that is the weekly
    swing. With two years or more, the yearly swing is what the level, less its mean over a year,
    has in common on the same days of all years; the trend is the level without it."""
    usual = usual_days(values)
    n, size = len(values), min(7, len(values))
    sums = np.convolve(usual, np.ones(size), "valid") / size
    level = sums[np.clip(np.arange(n) - size // 2, 0, len(sums) - 1)]
    yearly = np.zeros(n)
    if n >= 2 * YEAR:
        over = np.convolve(level, np.ones(YEAR), "valid") / YEAR
        off = level - over[np.clip(np.arange(n) - YEAR // 2, 0, len(over) - 1)]
        day = np.arange(n) % YEAR
        swing = np.bincount(day, off) / np.bincount(day)
        yearly = (swing - swing.mean())[day]
    trend = level - yearly
    return trend, usual - trend, values - usual
