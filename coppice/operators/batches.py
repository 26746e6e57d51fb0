"""Transformations that prepare batches for loading into tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, lit

from coppice.functions.columns import ColumnOrName, as_column
from coppice.functions.randomness import deterministic_uuid
from coppice.problem import Problem


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply ``union_by_name``, prepending a column with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def with_date_and_hour(df: DataFrame, timestamp: ColumnOrName) -> DataFrame:
    """Add ``date`` and ``hour`` columns derived from a timestamp."""
    return df.withColumns(
        {"date": as_column(timestamp).cast("date"), "hour": hour(timestamp)}
    )


def with_ids(df: DataFrame, namespace: str, keys: Sequence[str]) -> DataFrame:
    """Add a deterministic UUID ``id`` derived from the keys, so it is stable across tables and retries."""
    return df.withColumn("id", deterministic_uuid(namespace, *keys))


def as_dataset(
    df: DataFrame, problem: Problem, keep: Sequence[str], class_name_col: str
) -> DataFrame:
    """Select the ``keep`` columns, the features and label cast to double, and the class name of each row's label."""
    numeric_cols = (
        col(column).cast("double") for column in (*problem.features, problem.label)
    )
    return df.select(
        *keep, *numeric_cols, problem.class_name(problem.label).alias(class_name_col)
    )
