"""Linear models over hashed features, trained on a bounded sample and applied on executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from coppice.functions.randomness import uniform
from coppice.llm.hashing import slice_batches

N_FEATURES = 1 << 12
N_STEPS = 600
BATCH_ROWS = 128
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-5

# Maps a batch of sampled rows to a feature matrix and one target per matrix row.
ExampleExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LinearModel:
    """One or more logistic regressions over the same features, each with a ``weights`` column and a ``bias``."""

    weights: np.ndarray
    bias: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum sums each row in a fixed order, so results do not depend on batching.
        return (
            np.einsum(
                "nf,kf->nk", features, np.ascontiguousarray(self.weights.T)
            ).astype(float)
            + self.bias
        )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return the square roots of each row's relative frequencies, giving a unit vector regardless of text length."""
    counts = counts.astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def sample_examples(
    df: DataFrame, fraction: Column, max_rows: int, extract_examples: ExampleExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and targets for a ``fraction`` of the distinct rows, sampled by a hash of ``text``.

    Texts stay on the executors. The driver collects at most ``max_rows`` examples, at two bytes per feature.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features, targets = extract_examples(batch)
            packed_rows = [row.tobytes() for row in features.astype(np.float16)]
            yield pa.record_batch(
                {"features": packed_rows, "target": targets.astype(float)}
            )

    sampled_rows = df.where(uniform("examples", "text") < fraction).distinct()
    encoded = sampled_rows.mapInArrow(encode, "features binary, target double")
    sample = encoded.orderBy(xxhash64("features"), "target").limit(max_rows).toArrow()
    features = np.empty((len(sample), N_FEATURES), np.float32)
    for row, packed in zip(features, sample["features"]):
        row[:] = np.frombuffer(packed.as_buffer(), np.float16)
    return features, sample["target"].to_numpy()


def fit_logistic(features: np.ndarray, targets: np.ndarray) -> LinearModel:
    """Fit a logistic regression per column of probabilities in ``targets`` using Adam. Empty input gives margins of 0."""
    weights = np.zeros((features.shape[1] + 1, targets.shape[1]), np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    rng = np.random.default_rng(0)
    for step in range(1, N_STEPS + 1) if len(features) else ():
        indices = rng.integers(len(features), size=BATCH_ROWS)
        batch = features[indices]
        errors = (
            sigmoid(batch @ weights[:-1] + weights[-1]) - targets[indices]
        ).astype(np.float32) / BATCH_ROWS
        gradient = (
            np.vstack([batch.T @ errors, errors.sum(axis=0)]) + WEIGHT_DECAY * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
        weights -= LEARNING_RATE * (1 - step / N_STEPS) * direction
    return LinearModel(weights[:-1], weights[-1])
