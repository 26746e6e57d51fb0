"""Queries that run multi-task jobs end to end."""

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from coppice.config import Config
from coppice.functions.columns import typed_literals
from coppice.operators.batches import union_with_source
from coppice.operators.runs import artifact, metric, param
from coppice.plans import releases
from coppice.plans.branch_checks import check_branch
from coppice.plans.inference import SCORED_DAY_TABLE
from coppice.schemas import KEY, SPECIES_BY_MEASUREMENTS
from coppice.support import files
from coppice.support.bounded import create_local_df
from coppice.workspace import Workspace

RETRAINING_TABLES = (
    "raw_data",
    "raw_labels",
    "feature_store",
    "model_versions",
    "stage_events",
)
RELEASE_TABLES = (*RETRAINING_TABLES, "forest_trees", "run_log", "dataset_snapshots")
BRANCH_CHECK_SETTINGS = resources.files(__package__) / "branch_check.json"


def branch_check_job(
    spark: SparkSession,
    data_dir: str,
    experiment: str = Config.experiment,
    branch: str = "feature/deeper-trees",
    margin: float = Config.peer_margin,
    settings_file: str | None = None,
) -> DataFrame:
    """Run the pre-merge check and return each specimen's split and prediction with the best params and check result.

    The parameter grid, class weights and seed are read from the JSON ``settings_file``, which defaults to the
    bundled ``branch_check.json``.
    """
    settings = (
        files.read_json(spark, settings_file)
        if settings_file
        else json.loads(BRANCH_CHECK_SETTINGS.read_text())
    )
    inputs = {"datasets/train_val": f"{data_dir}/specimens.parquet"}
    workspace = Workspace.trial(spark, data_dir, "run_log", inputs=inputs, **settings)
    result = check_branch(workspace, "check", experiment, branch, margin)

    param_types = {"criterion": "string", "max_depth": "int", "n_estimators": "int"}
    run = workspace.runs.current(
        result["run_id"],
        source=artifact("model"),
        **{name: param(name) for name in param_types},
    )
    specimens = union_with_source(
        {
            split: workspace.read(f"datasets/{split}")
            for split in ("train", "validation")
        },
        "split",
    )
    return (
        workspace.models.of(SPECIES_BY_MEASUREMENTS)
        .predict(specimens, run["source"])
        .select(
            "specimen_id",
            col("label").cast("int"),
            "split",
            "prediction",
            *typed_literals(run, **param_types),
            *typed_literals(
                result,
                accuracy="double",
                n_peers="bigint",
                best_peer_accuracy="double",
                passed="boolean",
            ),
        )
    )


def train_and_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model version, validate it using the stored training outputs and return a one-row summary."""
    workspace = Workspace.trial(spark, data_dir, *RETRAINING_TABLES)
    result = releases.train_and_validate(workspace, "retraining")
    n_train = int(workspace.runs.current(result["run_id"], n=metric("n_train"))["n"])
    validation_values = (
        result[name]
        for name in ("n_test", "n_correct", "accuracy", "validation", "stage")
    )
    return create_local_df(
        spark,
        [(result["trained_version"], n_train, *validation_values)],
        "version bigint, n_train bigint, n_test bigint, n_correct bigint, accuracy double, "
        "validation string, stage string",
    )


def staging_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, validate, score and monitor, then return the new version's predictions for the latest labelled day."""
    workspace = Workspace.trial(spark, data_dir, *RETRAINING_TABLES)
    result = releases.release_to_staging(workspace, "staging")
    return workspace.read(SCORED_DAY_TABLE).select(
        *KEY,
        "date",
        "version",
        lit(result["accuracy"]).cast("double").alias("test_accuracy"),
        lit(result["stage"]).alias("stage"),
        "prediction",
    )


def production_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote, score and monitor, then return the day's hourly prediction counts (empty if no version is promoted)."""
    workspace = Workspace.trial(spark, data_dir, *RELEASE_TABLES)
    result = releases.release_to_production(workspace, "production")
    if result is None:
        schema = "hour int, prediction double, n bigint, promoted_version bigint, scored_version bigint"
        return create_local_df(spark, [], schema)
    counts = (
        workspace.read(SCORED_DAY_TABLE)
        .groupBy("hour", "prediction")
        .agg(count("*").alias("n"))
    )
    return counts.withColumns(
        {
            name: lit(result[name]).cast("bigint")
            for name in ("promoted_version", "scored_version")
        }
    )


def full_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full model lifecycle for each week with arrivals and return one row per week."""
    return releases.run_lifecycle(
        Workspace.trial(spark, data_dir, "arrivals", *RELEASE_TABLES)
    )
