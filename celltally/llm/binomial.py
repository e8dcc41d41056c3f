"""Exact binomial tail probabilities and confidence bounds."""

import numpy as np


def compute_cdf(successes: int, trials: int, rate: float) -> np.ndarray:
    """Return the binomial CDF at 0, 1, ..., `successes`. `rate` must be strictly between 0 and 1."""
    counts = np.arange(successes + 1)
    log_coeffs = np.concatenate(
        [[0.0], np.cumsum(np.log(trials - counts[:-1]) - np.log(counts[1:]))]
    )
    return np.exp(
        np.logaddexp.accumulate(
            log_coeffs + counts * np.log(rate) + (trials - counts) * np.log1p(-rate)
        )
    )


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate, at confidence level `1 - alpha`."""
    if successes >= trials:
        return 1.0
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if compute_cdf(successes, trials, mid)[-1] > alpha
            else (low, mid)
        )
    return high
