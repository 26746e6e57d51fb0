"""Joins on skewed keys."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from coppice.functions.columns import unique_column_name
from coppice.support.bounded import can_broadcast
from coppice.support.session import parallelism

SAMPLES_PER_TASK = 100
SAMPLES_PER_SALT = 5

# Maps each hot key's hash to its number of salt values.
SaltCounts = Mapping[int, int]
# For input that is already aggregated by key and therefore has no skew.
NO_HOT_KEYS: SaltCounts = MappingProxyType({})


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> SaltCounts:
    """Return salt counts for keys too large for one shuffle task. There is at most about one such key per task.

    Hot keys are detected from the key hashes of a fixed-size sample. Sampling only affects how a join is balanced,
    never its result. The key columns are scanned twice, so they should be cheap to compute.
    """
    n_rows = df.count()
    if n_rows <= SAMPLES_PER_TASK:
        return {}
    fraction = min(1.0, SAMPLES_PER_TASK * parallelism(df.sparkSession) / n_rows)
    sample = df.select(*keys).sample(fraction, seed=0).select(xxhash64(*keys)).toArrow()
    counts = Counter(sample[0].to_pylist())
    return {
        key: math.ceil(count / SAMPLES_PER_SALT)
        for key, count in counts.items()
        if count > SAMPLES_PER_TASK
    }


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    hot: SaltCounts | None = None,
    hot_in_table: SaltCounts | None = None,
) -> DataFrame:
    """Return ``df.join(table, keys, how)``, salting each ``hot`` key to spread its rows across tasks.

    The salt is derived from the partition id and the ``spread_by`` columns, so it is stable across task retries.
    Matching rows in ``table`` are replicated for every salt value. ``hot`` defaults to the result of
    ``find_hot_keys``. Inner joins can also salt keys that are skewed in ``table``, given as ``hot_in_table``.
    """
    if how not in (
        ("inner",) if hot_in_table else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"A {how} join would repeat the copied rows")
    left_salt, right_salt = (
        unique_column_name(name, df.columns + table.columns)
        for name in ("_lane", "_table_lane")
    )
    if hot := find_hot_keys(df, keys) if hot is None else hot:
        df, table = _add_salt(df, table, keys, hot, left_salt, spread_by)
    if hot_in_table:
        table, df = _add_salt(table, df, keys, hot_in_table, right_salt, table.columns)
    salt_columns = [
        column for column in (left_salt, right_salt) if column in df.columns
    ]
    return df.join(table, [*keys, *salt_columns], how).drop(*salt_columns)


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    no_longer_than: DataFrame,
    spread_by: Sequence[str] = (),
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join with a narrow ``table``, using a broadcast join if possible and a salted join otherwise.

    ``no_longer_than`` is a stored table with at least as many rows as ``table``; its size decides whether to
    broadcast. For the salted join, hot keys are detected in ``sampled``, which defaults to ``df``.
    """
    if can_broadcast(no_longer_than):
        return df.join(broadcast(table), list(keys), how)
    hot = find_hot_keys(df if sampled is None else sampled, keys)
    return salted_join(df, table, keys, how, spread_by=spread_by, hot=hot)


def _add_salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: SaltCounts,
    salt_name: str,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    n_salts = _salt_count_column(
        [col(key).cast(skewed.schema[key].dataType) for key in keys], hot
    )
    # Cast to string so that columns of any type can be hashed.
    row_hash = F.hash(
        spark_partition_id(), *(col(column).cast("string") for column in spread_by)
    )
    return (
        skewed.withColumn(
            salt_name, when(n_salts > 1, pmod(row_hash, n_salts)).otherwise(0)
        ),
        other.withColumn(salt_name, explode(sequence(lit(0), n_salts - 1))),
    )


def _salt_count_column(keys: Sequence[Column], hot: SaltCounts) -> Column:
    salt_counts = expr(
        f"map({', '.join(f'{key}L, {n_salts}' for key, n_salts in sorted(hot.items()))})"
    )
    return coalesce(try_element_at(salt_counts, xxhash64(*keys)), lit(1))
