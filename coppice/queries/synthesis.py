"""Queries that fit per-species distributions and sample synthetic rows from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode

from coppice.models.mixtures import compute_class_moments, fit_gaussians
from coppice.models.sampling import sample_labels, repeat_labels, sample_gaussians
from coppice.operators.classes import class_sizes
from coppice.plans.synthesis import learn_mixtures, write_synthetic_dataset
from coppice.queries.inputs import read
from coppice.schemas import MEASUREMENTS, SPECIES_BY_FEATURES, SPECIES_BY_MEASUREMENTS
from coppice.workspace import Workspace


def weighted_draw(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one label per row with a known label, weighting each class by its frequency."""
    class_counts = class_sizes(read(spark, data_dir, "raw_labels"), SPECIES_BY_FEATURES)
    samples = sample_labels(spark, class_counts, sum(class_counts.values()), seed)
    return samples.select("draw", col("label").cast("bigint").alias("target"))


def class_gaussian_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species' means and covariances, with one row per pair of measurements."""
    moments = compute_class_moments(
        read(spark, data_dir, "specimens"), SPECIES_BY_MEASUREMENTS
    )
    cov_rows = moments.select("*", posexplode("cov").alias("a", "line"))
    measurement_names = lit(list(MEASUREMENTS))
    return cov_rows.select("*", posexplode("line").alias("b", "covariance")).select(
        "label",
        get(measurement_names, "a").alias("measurement_a"),
        get(measurement_names, "b").alias("measurement_b"),
        "n",
        get("mean", "a").alias("mean_a"),
        "covariance",
    )


def class_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ten-component Gaussian mixture for each species."""
    return learn_mixtures(Workspace.trial(spark, data_dir, "specimens"))


def gaussian_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one measurement vector per specimen from the Gaussian fitted to its species."""
    gaussians = fit_gaussians(
        read(spark, data_dir, "specimens"), SPECIES_BY_MEASUREMENTS
    )
    labels = repeat_labels(
        spark, {label: gaussian.n for label, gaussian in gaussians.items()}
    )
    return sample_gaussians(
        labels.select("label", "draw"), gaussians, MEASUREMENTS, seed
    )


def synthetic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a class-balanced synthetic dataset with as many rows as the specimens table."""
    workspace = Workspace.trial(spark, data_dir, "specimens")
    return write_synthetic_dataset(workspace, size=workspace.read("specimens").count())
