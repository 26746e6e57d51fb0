"""Scoring queries for stored forests and custom Python models."""

import logging
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from coppice.config import Config
from coppice.functions.columns import typed_literals
from coppice.models.custom import predict_with_python_model, save_python_model
from coppice.operators.batches import union_by_name
from coppice.operators.signatures import check_signatures
from coppice.operators.skew import NO_HOT_KEYS
from coppice.operators.versions import PRODUCTION, VERSION_KEY, get_latest_versions
from coppice.plans.backtests import backtest_production, compare_staging_with_production
from coppice.plans.inference import (
    HISTORY_DRIFT_TABLE,
    SCORED_DAY_TABLE,
    rescore,
    run_inference,
    score_all_observations,
    get_scoring_model,
)
from coppice.plans.releases import release_python_model
from coppice.plans.training import register_python_model
from coppice.plans.validation import current_test_set, validate_model
from coppice.queries.inputs import read, with_stored_features
from coppice.schemas import FEATURES, KEY, SCHEMAS
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from coppice.stores.registry import ModelNotFoundError
from coppice.support.bounded import scalar, create_local_df
from coppice.support.scratch import scratch_path
from coppice.workspace import Workspace

logger = logging.getLogger(__name__)

SCORING_TABLES = ("feature_store", "model_versions", "forest_trees")
# Petal length thresholds between species. The unscaled ones (in centimetres) are wrong and fail the accuracy gate.
SCALED_LIMITS = (6.6, 10.6)
UNSCALED_LIMITS = (3.3, 5.3)


def petal_length_rule(
    features: pd.DataFrame, limits: tuple[float, float] = SCALED_LIMITS
) -> np.ndarray:
    """Predict the class from two thresholds on the scaled petal length. Serves as an example custom model."""
    return np.digitize(features["pl_norm"], limits)


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities and species for every feature store row using the latest model."""
    workspace = Workspace.trial(spark, data_dir, *SCORING_TABLES)
    model = get_scoring_model(workspace)
    return workspace.models.predict(
        workspace.features.read(), model and model.source
    ).select(
        *KEY,
        *(
            col("probability")[class_id].alias(f"p{class_id}")
            for class_id in PROBLEM.class_ids
        ),
        "prediction",
        PROBLEM.class_name("prediction").alias("species"),
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all observations with the Production model, looking up its features, and persist the predictions."""
    workspace = Workspace.trial(
        spark, data_dir, "raw_data", "stage_events", *SCORING_TABLES
    )
    return score_all_observations(workspace, stage=PRODUCTION)


def score_with_version(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Score all observations with the given model version.

    Defaults to the previous version, as after a rollback, or to the only version if there is just one.
    """
    workspace = Workspace.trial(spark, data_dir, "raw_data", *SCORING_TABLES)
    if version is None:
        versions = workspace.read("model_versions").where(
            col("name") == workspace.config.model_name
        )
        version = scalar(versions.orderBy(desc("version")).limit(2), F.min("version"))
    return score_all_observations(workspace, version=version)


def version_rescoring_job(
    spark: SparkSession,
    data_dir: str,
    model_name: str = Config.model_name,
    version: int | None = None,
) -> DataFrame:
    """Rescore all observations with the given model version, defaulting to the earliest.

    ``n_drifted`` counts the features that have drifted from that version's training snapshot. An unknown model name
    or version logs a warning and returns an empty DataFrame.
    """
    workspace = Workspace.trial(
        spark, data_dir, "raw_data", "run_log", "dataset_snapshots", *SCORING_TABLES
    )
    if version is None:
        version = scalar(
            workspace.read("model_versions").where(col("name") == model_name),
            F.min("version"),
        )
    try:
        scored = rescore(workspace, version, model_name)
    except ModelNotFoundError as exc:
        logger.warning("%s, so nothing is scored", exc)
        return create_local_df(spark, [], f"{SCHEMAS['scored_stream']}, n_drifted int")
    drift_report = (
        workspace.read(HISTORY_DRIFT_TABLE).select("n_drifted").first().asDict()
    )
    return scored.select(
        *KEY,
        "date",
        *FEATURES,
        "version",
        "prediction",
        *typed_literals(drift_report, n_drifted="int"),
    )


def inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run inference with drift monitoring and return the stored predictions for the latest labelled date."""
    tables = ("raw_data", "raw_labels", "run_log", "dataset_snapshots", *SCORING_TABLES)
    return run_inference(Workspace.trial(spark, data_dir, *tables))


def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Staging and Production models' predictions by date."""
    workspace = Workspace.trial(
        spark, data_dir, "raw_data", "stage_events", *SCORING_TABLES
    )
    return compare_staging_with_production(workspace)


def daily_accuracy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the Production model against the accuracy gate for each date."""
    workspace = Workspace.trial(
        spark, data_dir, "raw_data", "raw_labels", "stage_events", *SCORING_TABLES
    )
    return backtest_production(workspace)


def custom_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all snapshot rows with a custom Python model that the executors load from storage."""
    model_path = save_python_model(
        spark, petal_length_rule, scratch_path(spark, "models")
    )
    return predict_with_python_model(
        read(spark, data_dir, "dataset_snapshots"), model_path, FEATURES
    )


def custom_model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a custom Python model, validate it against the accuracy gate, and score all observations with it."""
    workspace = Workspace.trial(
        spark,
        data_dir,
        "raw_data",
        "dataset_snapshots",
        "feature_store",
        "model_versions",
    )
    model = register_python_model(workspace, petal_length_rule)
    validation = validate_model(workspace, model, current_test_set(workspace))
    return score_all_observations(workspace, version=model.version).select(
        *KEY,
        "date",
        "version",
        lit(validation and validation.evaluation.accuracy)
        .cast("double")
        .alias("test_accuracy"),
        lit(workspace.registry.stage_of(model)).alias("stage"),
        "prediction",
    )


def custom_model_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a correct Python model, then a faulty one; return their validation results and latest-day predictions."""
    tables = (
        "raw_data",
        "raw_labels",
        "feature_store",
        "dataset_snapshots",
        "model_versions",
        "stage_events",
    )
    workspace = Workspace.trial(spark, data_dir, *tables)
    results = []
    for name, limits in {"scaled": SCALED_LIMITS, "unscaled": UNSCALED_LIMITS}.items():
        release = release_python_model(
            workspace, partial(petal_length_rule, limits=limits), name
        )
        release_cols = typed_literals(
            release,
            n_test="bigint",
            accuracy="double",
            validation="string",
            stage="string",
        )
        scored = workspace.read(SCORED_DAY_TABLE)
        results.append(
            scored.select(
                "version", *release_cols, *KEY, "date", *FEATURES, "prediction"
            )
        )
    return union_by_name(results)


def signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the current scoring input against each signature field of each model's latest version."""
    versions = get_latest_versions(
        read(spark, data_dir, "model_versions").select(*VERSION_KEY, "signature")
    )
    inputs = with_stored_features(
        read(spark, data_dir, "raw_data").groupBy(*KEY).count(),
        data_dir,
        hot=NO_HOT_KEYS,
    )
    return check_signatures(versions, inputs.select(*FEATURES, "count"), weight="count")
