"""Deterministic bootstrap sampling: each row's counts can be recomputed from its key on any executor."""

import math

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_BITS = 16


def _mix64(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_FIRST)
    return (x ^ (x >> np.uint64(27))) * np.uint64(_SECOND)


def bootstrap_draws(row_keys: np.ndarray, n_samples: int, seed: int) -> np.ndarray:
    """Return each row's draw count in each bootstrap sample, with shape ``(n_samples, len(row_keys))``.

    When sampling n rows from n with replacement, a row's count converges to Poisson(1).
    """
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    bucket_widths = np.diff(np.rint(poisson_cdf * 2**_BITS).astype(int), prepend=0)
    count_lookup = np.arange(len(bucket_widths), dtype=np.int8).repeat(bucket_widths)
    initial_state = _mix64(row_keys.view(np.uint64) + np.uint64(seed))
    states = (
        initial_state + np.uint64(sample * _STEP % 2**64) for sample in range(n_samples)
    )
    return np.array(
        [
            count_lookup[(_mix64(state) >> np.uint64(64 - _BITS)).view(np.int64)]
            for state in states
        ]
    )
