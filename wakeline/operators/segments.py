"""Cutting series into stretches around a steady level."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks run functions of this module; ship them along, so that executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Costs that differ by less are equal; then the fewest cuts win.
EQUAL = 1e-9


def steady_stretches(values: np.ndarray, n: np.ndarray, penalty: float) -> np.ndarray:
    """Where the stretches of each series begin, as a table of flags.

    ``values`` has one series a row, of which the first ``n`` entries count.  The squared
    deviations from each stretch's mean plus ``penalty`` per cut are as small as they can be.
    All rows are solved together: step by step, each prefix of the series is
    cut in the best way, given the best cuts of all shorter ones.
    """
    rows, longest = values.shape
    centred = np.where(np.arange(longest) < n[:, None], values - values[:, :1], 0.0).T
    # One row for each step, as whole steps are read below.
    sums = np.zeros((2, longest + 1, rows))
    np.cumsum([centred, centred ** 2], axis=1, out=sums[:, 1:])
    cost = np.full((longest + 1, rows), -penalty)
    cuts = np.full((longest + 1, rows), -1)
    begin = np.zeros((longest + 1, rows), dtype=np.int64)
    for end in range(1, longest + 1):
        starts = np.arange(end)[:, None]
        total, squares = (s[end] - s[:end] for s in sums)
        whole = cost[:end] + np.maximum(squares - total ** 2 / (end - starts), 0.0) + penalty
        least = whole.min(axis=0)
        fewest = np.where(whole <= least + EQUAL, cuts[:end] + 1, longest)
        begin[end] = fewest.argmin(axis=0)
        cost[end] = whole[begin[end], np.arange(rows)]
        cuts[end] = fewest.min(axis=0)
    opens = np.zeros((rows, longest), dtype=bool)
    at, row = n.copy(), np.arange(rows)
    while len(row):
        at[row] = begin[at[row], row]
        opens[row, at[row]] = True
        row = row[at[row] > 0]
    return opens
