"""Queries for computing features and maintaining the feature table."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, try_divide

from coppice.functions.dates import in_range
from coppice.functions.numeric import finite_or_null
from coppice.operators.batches import union_by_name
from coppice.operators.features import (
    apply_feature_function,
    min_max_scale,
    compute_value_ranges,
)
from coppice.operators.keys import find_key_violations
from coppice.plans import features as jobs
from coppice.queries.inputs import read
from coppice.schemas import FEATURES, KEY, SOURCE_COLUMN_TO_MEASUREMENT, MEASUREMENTS
from coppice.sources.feature_table import FeatureTable
from coppice.support.bounded import scalar
from coppice.workspace import Workspace

logger = logging.getLogger(__name__)

REFRESH_START = dt.date(2024, 3, 4)
REFRESH_END = dt.date(2024, 3, 11)


def shape_features(observations: DataFrame) -> DataFrame:
    """Compute sepal aspect ratio and petal area, as an example of a user-defined feature group."""
    return observations.select(
        *KEY,
        "date",
        try_divide(finite_or_null("sepal_length"), finite_or_null("sepal_width")).alias(
            "sepal_ratio"
        ),
        (finite_or_null("petal_length") * finite_or_null("petal_width")).alias(
            "petal_area"
        ),
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaled features for all observations."""
    return jobs.scale_measurements(read(spark, data_dir, "raw_data"))


def time_range_filter(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = REFRESH_START,
    end: dt.date | None = None,
) -> DataFrame:
    """Compute scaled features for observations in a date range. Either bound may be None (unbounded)."""
    return jobs.scale_measurements(
        read(spark, data_dir, "raw_data").where(in_range("date", start, end))
    )


def feature_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shape features for all observations by applying a user-defined feature function."""
    return apply_feature_function(
        read(spark, data_dir, "raw_data"), shape_features, KEY
    )


def feature_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, conflicting and duplicate observation keys that would violate the feature table's primary key."""
    return find_key_violations(read(spark, data_dir, "raw_data"), KEY)


def feature_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return a feature table from the observations that satisfy its primary key constraint."""
    workspace = Workspace.trial(spark, data_dir, "raw_data")
    jobs.create_features(workspace)
    return workspace.features.read()


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all observations and return the feature table with each row's merge action."""
    workspace = Workspace.trial(spark, data_dir, "raw_data", "feature_store")
    return workspace.features.changes(jobs.refresh_features(workspace))


def feature_range_refresh(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = REFRESH_START,
    end: dt.date | None = REFRESH_END,
) -> DataFrame:
    """Upsert the observations in a date range and return the feature table with refreshed rows flagged."""
    workspace = Workspace.trial(spark, data_dir, "raw_data", "feature_store")
    changes = workspace.features.changes(jobs.refresh_features(workspace, start, end))
    return changes.withColumn("refreshed", col("action") != "kept").drop("action")


def current_feature_view(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | None = REFRESH_START,
    end: dt.date | None = REFRESH_END,
) -> DataFrame:
    """Publish the feature table as a SQL view, refresh a date range, then read the view."""
    workspace = Workspace.trial(spark, data_dir, "raw_data", "feature_store")
    jobs.publish_feature_view(workspace)
    jobs.refresh_features(workspace, start, end)
    return spark.table(workspace.features.view)


def catalog_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a backfill, then the latest day, into a catalog feature table and return a snapshot after each merge.

    The backfill (batch 1) contains all observations outside the latest day, including those with a null date.
    """
    workspace = Workspace.trial(spark, data_dir, "raw_data", "feature_store")
    table_name = jobs.create_named_features(workspace)
    observations = workspace.read("raw_data")
    is_latest = (col("date") == lit(scalar(observations, F.max("date")))).eqNullSafe(
        True
    )
    snapshots = []
    for batch_number, batch_filter in enumerate((~is_latest, is_latest), 1):
        jobs.merge_observations(
            FeatureTable.named(spark, table_name), observations.where(batch_filter)
        )
        snapshots.append(
            spark.table(table_name).select(
                lit(batch_number).alias("after_batch"), *KEY, "date", *FEATURES
            )
        )
    logger.info(
        "Versions of %s: %s",
        table_name,
        FeatureTable.named(spark, table_name).storage.versions(),
    )
    return union_by_name(snapshots)


def feature_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill observations in weekly batches and return the feature table's version history."""
    workspace = Workspace.trial(spark, data_dir, "raw_data", "feature_store")
    week_starts = jobs.backfill_weeks(workspace)
    week_start_by_version = lit(
        [week_starts.get(version) for version in range(len(week_starts) + 1)]
    ).cast("array<date>")
    week_start = get(week_start_by_version, col("version").cast("int")).alias(
        "week_start"
    )
    history = jobs.feature_history(workspace)
    return history.select(
        "version", week_start, "n_inserted", "n_updated", "n_rows", "is_latest"
    )


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of each measurement across all observations."""
    return compute_value_ranges(read(spark, data_dir, "raw_data"), MEASUREMENTS)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered reading, scaled to between 0 and 1 by the ranges of its own batch."""
    arrivals = read(spark, data_dir, "arrivals").select(
        "arrival_id", "batch_id", *SOURCE_COLUMN_TO_MEASUREMENT
    )
    column_mapping = dict(zip(SOURCE_COLUMN_TO_MEASUREMENT, FEATURES))
    return min_max_scale(
        arrivals.distinct(),
        column_mapping,
        keep=["arrival_id", "batch_id"],
        by=["batch_id"],
    )
