"""Queries on experiment runs, model versions and registry stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coppice.config import Config
from coppice.operators import runs
from coppice.operators.snapshots import training_lineage
from coppice.operators.versions import VERSION_KEY, get_latest_versions, with_stages
from coppice.plans.promotion import (
    compare_automated_runs,
    promote_every_model,
    register_finished_runs,
)
from coppice.queries.inputs import read
from coppice.workspace import Workspace


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest logged type, data versions, data paths and validation result."""
    return runs.get_run_lineage(read(spark, data_dir, "run_log"))


def best_run(
    spark: SparkSession, data_dir: str, metric_key: str = "Accuracy"
) -> DataFrame:
    """Return each experiment's best run by the given metric."""
    return runs.best_runs(read(spark, data_dir, "run_log"), metric_key).drop("source")


def best_qualified_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's most accurate automated run that meets the accuracy threshold."""
    return runs.best_qualified_runs(
        read(spark, data_dir, "run_log"), Config.min_accuracy
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate of each logged hyperparameter search, considering only candidates 0-9."""
    return runs.best_candidates(
        read(spark, data_dir, "run_log").where(col("key").rlike("^cv_[0-9]_"))
    )


def compare_runs(
    spark: SparkSession, data_dir: str, margin: float = Config.peer_margin
) -> DataFrame:
    """Compare each automated run with the best other run on its branch, tag it, and return the results."""
    return compare_automated_runs(
        Workspace.trial(spark, data_dir, "run_log", peer_margin=margin)
    )


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a model version for each finished run that has none, and return the new versions."""
    return register_finished_runs(
        Workspace.trial(spark, data_dir, "run_log", "model_versions")
    )


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata and stage of each registered model's latest version."""
    latest = get_latest_versions(
        read(spark, data_dir, "model_versions").drop("signature")
    )
    staged = with_stages(latest, read(spark, data_dir, "stage_events"))
    return staged.select(
        *VERSION_KEY,
        "n_versions",
        "run_id",
        "source",
        "created_at",
        "description",
        "stage"
    )


def latest_version_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version in each stage."""
    versions = read(spark, data_dir, "model_versions").select(
        *VERSION_KEY, "run_id", "source"
    )
    latest = get_latest_versions(
        with_stages(versions, read(spark, data_dir, "stage_events")), ["name", "stage"]
    )
    return latest.select("name", "stage", "version", "n_versions", "run_id", "source")


def model_data_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's training snapshot and whether it is still retained and current."""
    tables = ("model_versions", "run_log", "dataset_snapshots")
    return training_lineage(*(read(spark, data_dir, name) for name in tables))


def promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's latest Staging version and return every version's stage before and after."""
    workspace = Workspace.trial(spark, data_dir, "model_versions", "stage_events")
    stages_before = workspace.registry.staged().selectExpr(
        *VERSION_KEY, "stage AS stage_before"
    )
    promote_every_model(workspace)
    return with_stages(stages_before, workspace.read("stage_events")).withColumnRenamed(
        "stage", "stage_after"
    )
