"""The weights of a weighted mean that predict a known value best."""

from __future__ import annotations

from itertools import combinations

import numpy as np


def best_weights(errors: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The weights w, at least 0 and with sum 1, for which ``w @ errors @ w`` is least.

    ``errors[i, j]`` is the mean product of the errors of predictors i and j. As the weights sum
    to 1, ``w @ errors @ w`` is the mean squared error of the weighted prediction. The best set
    gives some of the predictors a weight above 0, and for known ones the weights follow from linear
    equations: with a handful of predictors every choice can be tried. ``start`` stays if no set
    is better.
    """
    best, least = start, start @ errors @ start
    for size in range(1, len(errors) + 1):
        for used in map(list, combinations(range(len(errors)), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = errors[np.ix_(used, used)], 0
            solved = np.linalg.lstsq(system, np.append(np.zeros(size), 1.0), rcond=None)[0][:size]
            if (solved >= 0).all() and solved.any():
                weights = np.zeros(len(errors))
                weights[used] = solved / solved.sum()
                error = weights @ errors @ weights
                if error < least:
                    best, least = weights, error
    return best
