"""Exact binomial tail probabilities and confidence bounds."""

import math

import numpy as np

# By Hoeffding's inequality, terms this many multiples of sqrt(n) from the mean underflow a double.
_TAIL_SIGMAS = 20
_BISECTIONS = 50


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return P(X <= `successes`). `probability` must be strictly between 0 and 1."""
    mean = trials * probability
    radius = _TAIL_SIGMAS * math.sqrt(trials)
    first = max(math.floor(mean - radius), 0)
    last = min(math.ceil(mean + radius), successes, trials)
    if last < first:
        return 0.0
    log_odds = math.log(probability) - math.log1p(-probability)
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(first + 1)
        - math.lgamma(trials - first + 1)
    )
    log_first = log_comb + first * log_odds + trials * math.log1p(-probability)
    counts = np.arange(first, last)
    log_terms = np.cumsum(
        np.append(log_first, np.log((trials - counts) / (counts + 1)) + log_odds)
    )
    return min(float(np.exp(log_terms).sum()), 1.0)


def upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at confidence level `1 - alpha`."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        if binomial_cdf(successes, trials, mid) > alpha:
            low = mid
        else:
            high = mid
    return high
