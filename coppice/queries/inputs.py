"""Helpers for reading the Iris input tables, each stored as ``<name>.parquet`` in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.operators.labelling import LabelledData
from coppice.operators.lookups import join_features
from coppice.operators.skew import SaltCounts
from coppice.schemas import KEY, SCHEMAS
from coppice.sources.tables import Table
from coppice.workspace import SCALED_FEATURES


def table(spark: SparkSession, data_dir: str, name: str) -> Table:
    return Table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table(spark, data_dir, name).read()


def labelled(spark: SparkSession, data_dir: str) -> LabelledData:
    return LabelledData(
        read(spark, data_dir, "raw_data"),
        read(spark, data_dir, "raw_labels"),
        KEY,
        "target",
    )


def with_stored_features(
    df: DataFrame,
    data_dir: str,
    found: str | None = None,
    hot: SaltCounts | None = None,
) -> DataFrame:
    return join_features(
        df, [SCALED_FEATURES], partial(read, df.sparkSession, data_dir), found, hot
    )
