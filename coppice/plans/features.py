"""Jobs that build and refresh the scaled feature table."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from coppice.functions.columns import all_present
from coppice.functions.dates import in_range, week_start
from coppice.operators.batches import union_by_name
from coppice.operators.features import scale_features
from coppice.operators.keys import get_top_row_per_key
from coppice.schemas import MEASUREMENT_TO_FEATURE, KEY, MEASUREMENTS
from coppice.sources.catalog import ensure_schema, publish
from coppice.sources.feature_table import FeatureTable
from coppice.sources.versioned import VersionedTable
from coppice.support.bounded import collect_distinct_values
from coppice.workspace import Workspace

# Multiplier that converts a measurement to its scaled feature.
SCALE_FACTOR = 2.0
# Deduplication order: for each key, keep the observation that sorts highest by these columns.
OBSERVATION_ORDER = ("date", *MEASUREMENTS)


def scale_measurements(observations: DataFrame, *also_keep: str) -> DataFrame:
    """Return the scaled feature group: key, date, and each measurement multiplied by ``SCALE_FACTOR``."""
    return scale_features(
        observations,
        MEASUREMENT_TO_FEATURE,
        SCALE_FACTOR,
        keep=[*KEY, "date", *also_keep],
    )


def create_features(workspace: Workspace) -> bool:
    """Create the feature table from all observations, unless it exists; return whether it was created."""
    return workspace.features.create(workspace.read("raw_data"), scale_measurements)


def refresh_features(
    workspace: Workspace,
    start: dt.date | None = None,
    end: dt.date | None = None,
    name: str | None = None,
) -> int:
    """Recompute features for observations in the date range ``[start, end)`` and return the new table version.

    Features are upserted into the catalog table ``name``, or the workspace's feature table by default.
    """
    table = (
        workspace.features
        if name is None
        else FeatureTable.named(workspace.spark, name)
    )
    return merge_observations(
        table, workspace.read("raw_data").where(in_range("date", start, end))
    )


def merge_observations(table: FeatureTable, observations: DataFrame) -> int:
    """Deduplicate observations by key and upsert their features, skipping null keys; return the new version."""
    return table.merge(
        scale_measurements(get_top_row_per_key(observations, KEY, OBSERVATION_ORDER))
    )


def ensure_feature_schema(workspace: Workspace) -> None:
    """Create the feature table's catalog schema, located in the table's parent directory, unless it exists."""
    ensure_schema(
        workspace.spark, workspace.config.feature_schema, workspace.config.root
    )


def publish_features(workspace: Workspace, table: str = "scaled_features") -> DataFrame:
    """Publish a static copy of the features to the catalog, unless the table exists, and read it back by name."""
    ensure_feature_schema(workspace)
    features = workspace.features.read()
    return publish(
        features, f"{workspace.config.feature_schema}.{table}", "date"
    ).select(*features.columns)


def publish_feature_view(workspace: Workspace) -> DataFrame:
    """Publish the feature table as a catalog view that reflects every merge, and read it back by name."""
    ensure_feature_schema(workspace)
    return workspace.features.publish()


def create_named_features(workspace: Workspace, table: str = "scaled_features") -> str:
    """Create a catalog feature table from the current features, unless it exists; return its qualified name.

    The table is partitioned by date and versioned independently. It can be read or merged into by name alone.
    """
    ensure_feature_schema(workspace)
    name = f"{workspace.config.feature_schema}.{table}"
    source = workspace.features
    if not workspace.spark.catalog.tableExists(name):
        storage = VersionedTable(
            workspace.spark,
            workspace.path(f"named_features/{table}"),
            partition_by="date",
        )
        feature_table = FeatureTable(storage, source.keys, source.description, name)
        feature_table.create(source.read())
        feature_table.publish()
    return name


def named_feature_versions(workspace: Workspace, name: str) -> DataFrame:
    """Return the version history of the catalog feature table ``name``, one row per write, newest first."""
    return FeatureTable.named(workspace.spark, name).storage.history()


def backfill_weeks(workspace: Workspace) -> dict[int, dt.date]:
    """Backfill features one week at a time, oldest first; return each new version's week start (Monday)."""
    valid_df = workspace.read("raw_data").where(all_present([*KEY, "date"]))
    week_starts = collect_distinct_values(valid_df, week_start("date"), "weeks")
    return {
        refresh_features(workspace, start, start + dt.timedelta(weeks=1)): start
        for start in week_starts
    }


def feature_history(workspace: Workspace) -> DataFrame:
    """Read every version of the feature table and return its inserted, updated and total row counts."""
    table = workspace.features
    versions = table.storage.versions()
    return union_by_name(
        table.changes(version).agg(
            lit(version).cast("bigint").alias("version"),
            count_if(col("action") == "inserted").alias("n_inserted"),
            count_if(col("action") == "updated").alias("n_updated"),
            count("*").alias("n_rows"),
            lit(version == versions[-1]).alias("is_latest"),
        )
        for version in versions
    )
