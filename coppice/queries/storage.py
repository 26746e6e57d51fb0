"""Queries that write, version, publish and inspect tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from coppice.config import Config
from coppice.operators import snapshots
from coppice.operators.batches import union_with_source
from coppice.operators.labelling import is_on_latest_date
from coppice.operators.ordering import preview
from coppice.plans.features import publish_features
from coppice.queries.inputs import read
from coppice.schemas import KEY, SOURCE_COLUMN_TO_MEASUREMENT, MEASUREMENTS, SCHEMAS
from coppice.sources.tables import Table
from coppice.sources.versioned import VersionedTable
from coppice.support.bounded import collect_distinct_values
from coppice.support.scratch import scratch_path
from coppice.workspace import Workspace


def overwrite_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, overwrite and read back the observations in each of Parquet, ORC and JSON."""
    observations = read(spark, data_dir, "raw_data")
    dfs_by_format = {}
    for file_format in ("parquet", "orc", "json"):
        table = Table(
            spark, scratch_path(spark, file_format), SCHEMAS["raw_data"], file_format
        )
        table.append(observations)
        table.overwrite(observations)
        dfs_by_format[file_format] = table.read()
    return union_with_source(dfs_by_format, "format")


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history, then the latest day twice to simulate a retry, and count rows per date and hour."""
    observations = read(spark, data_dir, "raw_data")
    is_latest = is_on_latest_date(observations)
    table = Table(spark, scratch_path(spark, "appended"), SCHEMAS["raw_data"])
    for batch_filter in (~is_latest, is_latest, is_latest):
        table.append(observations.where(batch_filter))
    return table.read().groupBy("date", "hour").agg(count("*").alias("n"))


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training dataset's snapshots as versions of one table, then time travel to the previous version."""
    dataset = (
        read(spark, data_dir, "dataset_snapshots")
        .where(col("path") == Config.train_dataset)
        .drop("path")
    )
    table = VersionedTable(spark, scratch_path(spark, "dataset"))
    versions = [
        table.overwrite(dataset.where(col("version") == snapshot_version))
        for snapshot_version in collect_distinct_values(dataset, "version", "versions")
    ]
    table_version, df = (
        (versions[-2], table.read(versions[-2]))
        if len(versions) > 1
        else (None, dataset.limit(0))
    )
    return df.select(lit(table_version).cast("bigint").alias("table_version"), "*")


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's retained versions with their row counts and recency ranks."""
    return snapshots.history(read(spark, data_dir, "dataset_snapshots"))


def snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's latest version, which a new run would pin, and its row count."""
    return (
        snapshot_history(spark, data_dir)
        .where("recency = 1")
        .select("path", "version", "n_rows")
    )


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table twice and read it from the catalog. Publishing is idempotent."""
    workspace = Workspace.trial(spark, data_dir, "feature_store")
    publish_features(workspace)
    return publish_features(workspace)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union observations, arrivals and specimens by column name, tagging each row with its source table."""
    batches = {
        "raw_data": read(spark, data_dir, "raw_data"),
        "arrivals": read(spark, data_dir, "arrivals").withColumnsRenamed(
            SOURCE_COLUMN_TO_MEASUREMENT
        ),
        "specimens": read(spark, data_dir, "specimens").withColumnRenamed(
            "label", "target"
        ),
    }
    id_cols = (
        "id",
        "date",
        "hour",
        "arrival_id",
        "batch_id",
        "arrived_at",
        "specimen_id",
    )
    return union_with_source(batches, "origin").select(
        "origin", *id_cols, *MEASUREMENTS, "target"
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five observations in a deterministic order."""
    return preview(read(spark, data_dir, "raw_data"), [*KEY, "date", *MEASUREMENTS], 5)


def table_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest date of the raw and feature tables, to check that the last load reached both."""
    tables = {
        name: read(spark, data_dir, name) for name in ("raw_data", "feature_store")
    }
    agg_exprs = (count("*").alias("n_rows"), F.max("date").alias("newest_date"))
    return union_with_source(
        {name: table.agg(*agg_exprs) for name, table in tables.items()}, "table_name"
    )
