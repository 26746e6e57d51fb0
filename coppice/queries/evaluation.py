"""Queries for evaluating model versions and validating them against the accuracy threshold."""

from pyspark.sql import DataFrame, SparkSession

from coppice.operators import metrics, roc
from coppice.operators.versions import VERSION_KEY
from coppice.plans import validation
from coppice.queries.inputs import read
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from coppice.support.bounded import create_local_df
from coppice.workspace import Workspace

REGISTRY_TABLES = ("model_versions", "stage_events")
TESTING_TABLES = ("forest_trees", "dataset_snapshots")


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy for each model version."""
    return metrics.accuracy(
        read(spark, data_dir, "holdout_scores"), PROBLEM, VERSION_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows by model version, true class and predicted class."""
    return metrics.confusion_counts(
        read(spark, data_dir, "holdout_scores"), PROBLEM, VERSION_KEY
    ).drop("share")


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's confusion matrix, normalized by total count and labelled with species names."""
    return metrics.normalized_confusion_matrix(
        read(spark, data_dir, "holdout_scores"), PROBLEM, VERSION_KEY
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each model version, weighted by class support."""
    return metrics.weighted_scores(
        read(spark, data_dir, "holdout_scores"), PROBLEM, VERSION_KEY
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's log loss, which penalizes confident misclassifications."""
    return metrics.cross_entropy(
        read(spark, data_dir, "holdout_scores"), PROBLEM, VERSION_KEY
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ROC curve points for each model version and class."""
    return roc.roc_curves(read(spark, data_dir, "holdout_scores"), PROBLEM, VERSION_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model version and class."""
    return roc.roc_areas(read(spark, data_dir, "holdout_scores"), PROBLEM, VERSION_KEY)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC for each model version and class to within 0.005, without sorting the scores."""
    return roc.estimate_roc_areas(
        read(spark, data_dir, "holdout_scores"), PROBLEM, VERSION_KEY
    )


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every unstaged version using its stored holdout predictions and return the recorded results."""
    return validation.validate_from_stored_scores(
        Workspace.trial(spark, data_dir, "holdout_scores", *REGISTRY_TABLES)
    )


def validate_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each model's latest unstaged version on its own test snapshot and return the recorded results."""
    workspace = Workspace.trial(
        spark, data_dir, "run_log", *REGISTRY_TABLES, *TESTING_TABLES
    )
    return validation.validate_every_model(workspace)


def validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the configured model and return its confusion matrix and status (empty if it cannot be evaluated)."""
    result = validation.validate_newest(
        Workspace.trial(spark, data_dir, *REGISTRY_TABLES, *TESTING_TABLES)
    )
    rows = [
        (
            *cell,
            result.model.version,
            result.evaluation.accuracy,
            result.validation,
            result.stage,
        )
        for cell in (result.evaluation.cells if result else [])
    ]
    schema = f"{validation.CONFUSION_MATRIX_SCHEMA}, version bigint, accuracy double, validation string, stage string"
    return create_local_df(spark, rows, schema)


def best_run_evaluation_job(
    spark: SparkSession, data_dir: str, metric_key: str = "Accuracy"
) -> DataFrame:
    """Return the best run's confusion matrix on the current test set (empty if its model cannot be evaluated)."""
    result = validation.evaluate_best_run(
        Workspace.trial(spark, data_dir, "run_log", *TESTING_TABLES), metric_key
    )
    rows = [
        (*cell, result.run_id, result.accuracy)
        for cell in (result.cells if result else [])
    ]
    return create_local_df(
        spark,
        rows,
        f"{validation.CONFUSION_MATRIX_SCHEMA}, run_id string, accuracy double",
    )
