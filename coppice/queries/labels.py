"""Queries for joining observations with their labels and features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.classes import value_counts, with_balanced_weights
from coppice.operators.labelling import daily_coverage
from coppice.operators.lookups import build_training_set
from coppice.queries.inputs import labelled, read, with_stored_features
from coppice.schemas import KEY, MEASUREMENTS
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from coppice.workspace import SCALED_FEATURES


def label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observations with all matching labels and flag rows from the latest labelled day."""
    labelled_data = labelled(spark, data_dir)
    return labelled_data.pairs().withColumn("is_latest", labelled_data.is_newest())


def history_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled observations available for training, excluding the latest labelled day."""
    return labelled(spark, data_dir).history().pairs()


def latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest labelled day as scoring input, with the label column dropped."""
    return labelled(spark, data_dir).newest_day().pairs().drop(PROBLEM.label)


def latest_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled observations from the latest labelled hour, for hourly scoring."""
    return labelled(spark, data_dir).newest_hour().pairs()


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join observations with their stored features and flag whether a match was found."""
    return with_stored_features(
        read(spark, data_dir, "raw_data").select(*KEY, "date"), data_dir, found="found"
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set from the labelled history, keeping only the feature and target columns."""
    history = labelled(spark, data_dir).history()
    read_table = partial(read, spark, data_dir)
    exclude_columns = [*KEY, "date", *MEASUREMENTS]
    return build_training_set(
        history.pairs(),
        [SCALED_FEATURES],
        read_table,
        PROBLEM.label,
        exclude_columns,
        history.hot,
    )


def label_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations per day that have the labels and features required for training and scoring."""
    return daily_coverage(
        labelled(spark, data_dir), read(spark, data_dir, "feature_store"), PROBLEM
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of labels per class, including unknown classes."""
    counts = value_counts(read(spark, data_dir, "raw_labels"), "target")
    return counts.select(
        "target", PROBLEM.class_name("target").alias("species"), "n", "share"
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a balanced (inverse-frequency) class weight to each label row."""
    return with_balanced_weights(read(spark, data_dir, "raw_labels"), PROBLEM)
