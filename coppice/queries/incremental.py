"""Backfill queries that replay stored tables through the incremental jobs in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from coppice.plans.ingestion import prepare_arrivals, read_ingested_rows
from coppice.queries.inputs import table
from coppice.streaming import jobs
from coppice.streaming.feeds import replay_table
from coppice.workspace import Workspace


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all arrivals into empty raw, label and feature tables and return the joined rows."""
    workspace = Workspace.trial(spark, data_dir)
    arrivals = table(spark, data_dir, "arrivals")
    jobs.ingest_new_arrivals(workspace, replay_table(arrivals))
    return read_ingested_rows(
        workspace, prepare_arrivals(arrivals.read()), "arrival_id"
    )


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all observations into the feature table and return the updated table."""
    workspace = Workspace.trial(spark, data_dir, "feature_store")
    jobs.merge_new_features(workspace, replay_table(table(spark, data_dir, "raw_data")))
    return workspace.features.read()


def incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all observations, score them with the latest model and return the stored predictions."""
    workspace = Workspace.trial(
        spark, data_dir, "feature_store", "model_versions", "forest_trees"
    )
    return jobs.score_new_observations(
        workspace, replay_table(table(spark, data_dir, "raw_data"))
    )


def incremental_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all observations and labels and return the joined rows."""
    sources = (
        replay_table(table(spark, data_dir, name))
        for name in ("raw_data", "raw_labels")
    )
    return jobs.pair_new_rows(Workspace.trial(spark, data_dir), *sources)


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feature rows and return daily drift test results against the latest model's training snapshot."""
    workspace = Workspace.trial(
        spark, data_dir, "model_versions", "run_log", "dataset_snapshots"
    )
    return jobs.monitor_new_features(
        workspace, replay_table(table(spark, data_dir, "feature_store"))
    )
