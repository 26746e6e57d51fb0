"""Queries for shuffling and splitting datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.config import Config
from coppice.operators import splits
from coppice.operators.batches import union_with_source
from coppice.operators.ordering import shuffle_positions
from coppice.plans.datasets import (
    SPECIMEN_KEY,
    decode_specimen_labels,
    prepare_data,
    seed_datasets,
)
from coppice.plans.training import split_history
from coppice.queries.inputs import read
from coppice.workspace import Workspace


def _read_splits(
    workspace: Workspace, folder: str, split_names: tuple[str, ...]
) -> DataFrame:
    df = union_with_source(
        {name: workspace.read(f"{folder}/{name}") for name in split_names}, "split"
    )
    return df.select(*df.drop("split").columns, "split")


def seed_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the seed datasets: a stratified 70/30 split of shuffled specimens with species names."""
    workspace = Workspace.trial(spark, data_dir, "specimens")
    seed_datasets(workspace)
    return _read_splits(workspace, "datasets", ("train_val", "test"))


def data_prep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return stratified training and validation splits of the specimens."""
    workspace = Workspace.trial(
        spark, data_dir, inputs={"datasets/train_val": f"{data_dir}/specimens.parquet"}
    )
    prepare_data(workspace)
    return _read_splits(workspace, "datasets", ("train", "validation"))


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = Config.train_share,
    seed: int = Config.split_seed,
) -> DataFrame:
    """Write and return exact-size train and test splits of labelled history with its features."""
    tables = ("raw_data", "raw_labels", "feature_store")
    workspace = Workspace.trial(
        spark, data_dir, *tables, train_share=train_share, split_seed=seed
    )
    split_history(workspace)
    return _read_splits(workspace, "history", ("train", "test"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the specimens 70/30, stratified by label."""
    specimens = read(spark, data_dir, "specimens").select(*SPECIMEN_KEY, "label")
    return splits.two_way_split(
        specimens, SPECIMEN_KEY, Config.train_share, Config.split_seed, "label"
    )


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the specimens 49/21/30 into train, validation and test sets, stratified by label."""
    specimens = read(spark, data_dir, "specimens").select(*SPECIMEN_KEY, "label")
    return splits.three_way_split(
        specimens, SPECIMEN_KEY, Config.train_share, Config.split_seed, "label"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each specimen to a cross-validation fold, stratified by label."""
    specimens = read(spark, data_dir, "specimens").select(*SPECIMEN_KEY, "label")
    return splits.stratified_folds(
        specimens, SPECIMEN_KEY, "label", Config.n_folds, Config.model_seed
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens with their positions in a deterministic pseudo-random order."""
    return shuffle_positions(
        read(spark, data_dir, "specimens"), SPECIMEN_KEY, Config.split_seed
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens with measurements and label as doubles, plus the species name."""
    return decode_specimen_labels(read(spark, data_dir, "specimens"))


def class_filter(spark: SparkSession, data_dir: str, label: int = 0) -> DataFrame:
    """Return the specimens with the given class label."""
    return read(spark, data_dir, "specimens").where(col("label") == label)
