"""Brute-force reference implementations of the statistics, for small inputs."""

from fractions import Fraction

import numpy as np


def finite(values) -> np.ndarray:
    values = np.array(values, dtype=float)
    return values[np.isfinite(values)]


def _ecdf_differences(a, b) -> tuple[np.ndarray, np.ndarray]:
    points = np.unique(np.r_[a, b])
    ecdf_a, ecdf_b = (
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (a, b)
    )
    return points, np.abs(ecdf_a - ecdf_b)


def ks_distance(a, b) -> float | None:
    return float(_ecdf_differences(a, b)[1].max()) if len(a) and len(b) else None


def wasserstein_distance(a, b) -> float:
    points, differences = _ecdf_differences(a, b)
    return float(np.diff(points) @ differences[:-1])


def area_under_curve(positives, negatives) -> float | None:
    if not len(positives) or not len(negatives):
        return None
    return float((np.sign(np.subtract.outer(positives, negatives)) + 1).mean() / 2)


def largest_remainder(total: int, counts: list[int]) -> list[int]:
    quotas = [Fraction(total * count, sum(counts)) for count in counts]
    allocations = [int(quota) for quota in quotas]
    while sum(allocations) < total:
        allocations[
            max(range(len(counts)), key=lambda i: quotas[i] - allocations[i])
        ] += 1
    return allocations


def mixture_log_likelihood(samples: np.ndarray, weights, means, covs) -> float:
    weighted_log_probs = [
        np.log(weight)
        - np.linalg.slogdet(2 * np.pi * cov)[1] / 2
        - ((samples - mean) @ np.linalg.inv(cov) * (samples - mean)).sum(axis=1) / 2
        for weight, mean, cov in zip(weights, means, covs)
        if weight > 0
    ]
    return float(np.logaddexp.reduce(weighted_log_probs).mean())


def predict_tree(nodes: list[tuple], row: dict) -> list[float]:
    """Traverse a stored tree for one row and return the leaf's class probabilities."""
    feature, threshold, left, right, probabilities = nodes[0]
    while feature is not None:
        feature, threshold, left, right, probabilities = nodes[
            left if row[feature] <= threshold else right
        ]
    return probabilities
