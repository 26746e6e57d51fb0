"""Fit a single Gaussian or a Gaussian mixture model to each class.

Mixtures are fitted by expectation-maximisation (Dempster, Laird and Rubin 1977). All classes and restarts
are updated in the same pass over the data: tasks emit weighted moments, Spark aggregates them, and
only the sums are collected. A weak prior keeps a component from collapsing onto rows with identical values.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop

from coppice.models.arrays import stack_columns
from coppice.problem import Problem
from coppice.support.bounded import collect_bounded, create_local_df

MIXTURE_SCHEMA = (
    "label int, component int, n bigint, weight double, mean array<double>, cov array<array<double>>, "
    "log_likelihood double"
)
# Classes with fewer usable rows than this are skipped.
MIN_CLASS_ROWS = 10
# The prior acts as one pseudo-observation whose scatter is this fraction of the class covariance.
PRIOR_SCATTER = 0.1
# Variance floor in any direction, relative to the data's variance, to keep covariances invertible.
MIN_VARIANCE = 1e-9
# A fit has converged when no restart's mean log-likelihood changes by more than this.
TOLERANCE = 1e-3
# Process this many rows at a time so that their densities fit in the CPU cache.
ROWS_PER_STEP = 1500


@dataclass(frozen=True)
class MixtureSettings:
    n_components: int = 10
    n_starts: int = 10
    max_iterations: int = 20
    seed: int = 0


@dataclass(frozen=True)
class Gaussian:
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def factor(self, min_variance: float = 0.0) -> np.ndarray:
        """Return a matrix ``A`` with ``A @ A.T == cov``. Unlike Cholesky, this supports singular covariances."""
        std = np.sqrt(np.diag(self.cov))
        scale = np.where(std > 0, std, 1.0)
        eigenvalues, eigenvectors = np.linalg.eigh(self.cov / np.outer(scale, scale))
        return (
            scale[:, None]
            * (eigenvectors * np.sqrt(eigenvalues.clip(min_variance)))
            @ eigenvectors.T
        )


def compute_class_moments(df: DataFrame, problem: Problem) -> DataFrame:
    """Compute the count ``n``, ``mean`` and population covariance ``cov`` of each class's usable rows."""
    features = problem.features
    cov = array(
        *(array(*(covar_pop(*sorted((a, b))) for b in features)) for a in features)
    )
    by_class = df.where(problem.is_usable()).groupBy(
        col(problem.label).cast("int").alias("label")
    )
    return by_class.agg(
        count("*").alias("n"),
        array(*map(avg, features)).alias("mean"),
        cov.alias("cov"),
    )


def fit_gaussians(df: DataFrame, problem: Problem) -> dict[int, Gaussian]:
    """Fit one Gaussian to each class that has enough usable rows."""
    moments = compute_class_moments(df, problem).where(col("n") >= MIN_CLASS_ROWS)
    rows = sorted(collect_bounded(moments, "classes", len(problem.classes)))
    return {
        row.label: Gaussian(row.n, np.array(row.mean), np.array(row.cov))
        for row in rows
    }


def fit_mixtures(
    df: DataFrame, problem: Problem, settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Fit a full-covariance mixture to each class with enough usable rows, ordering components by descending weight.

    Selects the restart with the highest likelihood, falling back to the class's single Gaussian if that fits better.
    """
    gaussians = fit_gaussians(df, problem)
    factors = {
        label: gaussian.factor(MIN_VARIANCE) for label, gaussian in gaussians.items()
    }
    whiteners = {
        label: (gaussians[label].mean, np.linalg.inv(factors[label]))
        for label in gaussians
    }
    feature_cols = (col(feature).cast("double") for feature in problem.features)
    points = df.where(problem.is_usable()).select(
        col(problem.label).cast("int").alias("_label"), *feature_cols
    )
    fits = {label: _Fits.start(settings, len(problem.features)) for label in gaussians}
    results = _expectation_step(points, whiteners, fits)
    for _ in range(settings.max_iterations):
        fits = {
            label: _Fits.from_moments(moments)
            for label, (_, moments) in results.items()
        }
        previous, results = results, _expectation_step(points, whiteners, fits)
        if all(
            np.abs(results[label][0] - previous[label][0]).max() < TOLERANCE
            for label in fits
        ):
            break
    rows = []
    for label, gaussian in gaussians.items():
        components = _select_best_components(
            fits[label], results[label][0], gaussian, factors[label]
        )
        rows += [
            (label, i, gaussian.n, *component) for i, component in enumerate(components)
        ]
    return create_local_df(df.sparkSession, rows, MIXTURE_SCHEMA)


@dataclass(frozen=True)
class _Fits:
    """One class's mixture parameters by restart and component, in whitened space (zero mean, identity covariance)."""

    weights: np.ndarray
    means: np.ndarray
    covs: np.ndarray

    @classmethod
    def start(cls, settings: MixtureSettings, n_features: int) -> "_Fits":
        shape = (settings.n_starts, settings.n_components)
        means = np.random.default_rng(settings.seed).normal(
            size=(*shape, n_features)
        ) * np.sqrt(0.5)
        return cls(
            np.full(shape, 1 / shape[1]),
            means,
            np.tile(np.eye(n_features) / 2, (*shape, 1, 1)),
        )

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> "_Fits":
        """Run the M-step, given each component's weighted sum of ``outer([1, *z], [1, *z])``."""
        counts = moments[..., 0, 0]
        sums = moments[..., 0, 1:]
        outer_sums = moments[..., 1:, 1:]
        means = sums / np.where(counts > 0, counts, 1)[..., None]
        scatter = outer_sums - sums[..., :, None] * means[..., None, :]
        identity = np.eye(means.shape[-1])
        covs = (scatter + PRIOR_SCATTER * identity) / (counts + 1)[
            ..., None, None
        ] + MIN_VARIANCE * identity
        return cls(counts / counts.sum(axis=1, keepdims=True), means, covs)

    @cached_property
    def forms(self) -> np.ndarray:
        """Each component's ``log(weight * density)``, as a quadratic form in ``[1, *z]``."""
        identity = np.broadcast_to(np.eye(self.means.shape[-1]), self.covs.shape)
        centering = np.concatenate([-self.means[..., None], identity], axis=-1)
        forms = -0.5 * centering.swapaxes(-1, -2) @ np.linalg.inv(self.covs) @ centering
        log_weights = np.log(self.weights.clip(np.finfo(float).tiny))
        forms[..., 0, 0] += (
            log_weights - 0.5 * np.linalg.slogdet(2 * np.pi * self.covs)[1]
        )
        return forms

    def sums(self, z: np.ndarray) -> np.ndarray:
        """Run the E-step on a batch. Return the row count, per-restart log-likelihoods and moments as a flat array."""
        augmented = np.vstack([np.ones(z.shape[1]), z])
        outer_products = (augmented[:, None] * augmented).reshape(
            len(augmented) ** 2, -1
        )
        log_likelihoods, moments = [], []
        for forms in self.forms:
            log_densities = forms.reshape(len(forms), -1) @ outer_products
            max_log_density = log_densities.max(axis=0)
            # Clamp densities to a negligible floor to avoid underflow, as subnormal arithmetic is slow.
            densities = np.exp(np.maximum(log_densities - max_log_density, -300))
            total = densities.sum(axis=0)
            log_likelihoods.append((max_log_density + np.log(total)).sum())
            moments.append((densities / total) @ outer_products.T)
        return np.r_[z.shape[1], log_likelihoods, np.ravel(moments)]


def _expectation_step(
    points: DataFrame, whiteners: Mapping, fits: Mapping[int, _Fits]
) -> dict[int, tuple]:
    """Compute each restart's mean log-likelihood and component moments, per class, in one pass over the data."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            labels = batch["_label"].to_numpy()
            columns = stack_columns(batch.columns[1:])
            for label in fits.keys() & np.unique(labels).tolist():
                mean, whitening_matrix = whiteners[label]
                z = whitening_matrix @ (columns[:, labels == label] - mean[:, None])
                for start in range(0, z.shape[1], ROWS_PER_STEP):
                    totals[label] += fits[label].sums(
                        z[:, start : start + ROWS_PER_STEP]
                    )
        for label, sums in totals.items():
            yield pa.record_batch(
                {
                    "label": np.full(len(sums), label),
                    "slot": np.arange(len(sums)),
                    "x": sums,
                }
            )

    partial_sums = points.mapInArrow(
        aggregate_partition, "label bigint, slot bigint, x double"
    )
    totals = (
        partial_sums.groupBy("label", "slot")
        .agg(F.sum("x").alias("x"))
        .toArrow()
        .sort_by("slot")
    )
    results = {}
    for label, fit in fits.items():
        sums = totals["x"].to_numpy()[totals["label"].to_numpy() == label]
        n, log_likelihoods, moments = np.split(sums, [1, 1 + len(fit.weights)])
        results[label] = (log_likelihoods / n, moments.reshape(fit.forms.shape))
    return results


def _select_best_components(
    fits: _Fits, log_likelihoods: np.ndarray, gaussian: Gaussian, factor: np.ndarray
) -> list:
    """Return ``(weight, mean, cov, log_likelihood)`` for each component of the best fit, in the original units."""
    best = log_likelihoods.argmax()
    n_features = len(gaussian.mean)
    weights, means, covs, log_likelihood = (
        fits.weights[best],
        fits.means[best],
        fits.covs[best],
        log_likelihoods[best],
    )
    mean_squared_norm = np.trace(
        np.linalg.solve(factor, np.linalg.solve(factor, gaussian.cov).T)
    )
    gaussian_log_likelihood = -0.5 * (
        n_features * np.log(2 * np.pi) + mean_squared_norm
    )
    if gaussian_log_likelihood > log_likelihood:
        weights, means, log_likelihood = (
            np.eye(len(weights))[0],
            0 * means,
            gaussian_log_likelihood,
        )
        covs = np.broadcast_to(np.eye(n_features), covs.shape)
    means, covs = gaussian.mean + means @ factor.T, factor @ covs @ factor.T
    log_likelihood = float(log_likelihood - np.linalg.slogdet(factor)[1])
    return [
        (
            float(weights[i]),
            means[i].tolist(),
            ((covs[i] + covs[i].T) / 2).tolist(),
            log_likelihood,
        )
        for i in np.argsort(-weights, kind="stable")
    ]
