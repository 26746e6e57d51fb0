"""Queries that detect data drift against historical data or model training snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from coppice.operators import drift, snapshots
from coppice.operators.labelling import is_on_latest_date
from coppice.operators.skew import NO_HOT_KEYS
from coppice.operators.versions import (
    PRODUCTION,
    VERSION_KEY,
    get_latest_in_stage,
    with_stages,
)
from coppice.plans.inference import (
    report_drift,
    get_scoring_model,
    read_training_snapshot,
)
from coppice.queries.inputs import labelled, read, with_stored_features
from coppice.schemas import FEATURES
from coppice.support.scratch import materialize
from coppice.workspace import Workspace

MONITORED_TABLES = ("feature_store", "model_versions", "run_log", "dataset_snapshots")


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per feature, comparing the latest labelled day with labelled history."""
    labelled_df = with_stored_features(
        labelled(spark, data_dir).pair_counts(), data_dir, hot=NO_HOT_KEYS
    )
    labelled_df = materialize(labelled_df.select("date", *FEATURES, "n_pairs"), "pairs")
    return drift.ks_test(
        drift.split_sides(
            labelled_df, is_on_latest_date(labelled_df), weight="n_pairs"
        ),
        FEATURES,
    )


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dataset drift if at least half of the latest labelled day's features have drifted from history."""
    return drift.dataset_verdict(drift_ks(spark, data_dir))


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KS statistic per day and feature against all earlier days, to within 0.01."""
    return drift.ks_against_history(read(spark, data_dir, "feature_store"), FEATURES)


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance per feature between the feature table's latest day and its other rows."""
    features_df = read(spark, data_dir, "feature_store")
    return drift.wasserstein(features_df, is_on_latest_date(features_df), FEATURES)


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms per feature for the feature table's latest day and for its other rows."""
    features_df = read(spark, data_dir, "feature_store")
    return drift.histograms(
        drift.split_sides(features_df, is_on_latest_date(features_df)), FEATURES
    )


def drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest labelled day's drift report and return its test results with the dataset drift flag."""
    report = report_drift(
        Workspace.trial(spark, data_dir, "raw_data", "raw_labels", *MONITORED_TABLES)
    )
    return report.select(inline("metrics"), "n_drifted", "dataset_drift").drop(
        "histograms"
    )


def drift_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dataset drift per day against the latest model's training snapshot."""
    workspace = Workspace.trial(spark, data_dir, *MONITORED_TABLES)
    baseline = read_training_snapshot(workspace, get_scoring_model(workspace))
    samples = drift.two_sides(
        baseline, workspace.features.read().dropna(subset="date"), FEATURES, ["date"]
    )
    return drift.dataset_verdict(drift.ks_test(samples, FEATURES, ["date"]), ["date"])


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift per feature between consecutive versions of each stored dataset."""
    drift_df = snapshots.drift_between_versions(
        read(spark, data_dir, "dataset_snapshots"), FEATURES
    )
    key_columns = ("path", "version", "feature")
    return drift_df.select(*key_columns, *drift_df.drop(*key_columns).columns)


def production_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest day's features for drift against each Production model's training snapshot."""
    versions_df = with_stages(
        read(spark, data_dir, "model_versions"), read(spark, data_dir, "stage_events")
    )
    features_df = read(spark, data_dir, "feature_store")
    drift_df = snapshots.drift_from_training_data(
        get_latest_in_stage(versions_df, PRODUCTION),
        read(spark, data_dir, "run_log"),
        read(spark, data_dir, "dataset_snapshots"),
        features_df.where(is_on_latest_date(features_df)),
        FEATURES,
    )
    return drift_df.select(*VERSION_KEY, "n_tested", "n_drifted", "dataset_drift")
