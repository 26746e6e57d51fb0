"""Running totals and row numbers within groups of any size.

A window partitioned by class, feature or model sends each group to a single task. To avoid this, each group is
range-partitioned into buckets, and only the per-bucket totals go through a single task. Each bucket then gets
an offset row holding the sum of the preceding buckets, and its running totals are computed independently.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    first,
    isnull,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    xxhash64,
)

from coppice.functions.columns import double_array_literal
from coppice.functions.randomness import Seed, random_bits
from coppice.support.bounded import scalar
from coppice.support.session import parallelism

BUCKET = "_bucket"
BUCKETS_PER_TASK = 4
SAMPLES_PER_BUCKET = 50
_BUCKET_OFFSET = "_carry"


def with_quantile_buckets(
    df: DataFrame, column: str, min_buckets: int = 0, n_rows: int | None = None
) -> DataFrame:
    """Assign rows to ascending, approximate quantile buckets of a numeric, non-null column."""
    return bucketize(
        df, column, estimate_bucket_boundaries(df, column, min_buckets, n_rows)
    )


def estimate_bucket_boundaries(
    df: DataFrame, column: str, min_buckets: int = 0, n_rows: int | None = None
) -> list[float]:
    """Estimate boundaries that split a numeric, non-null column into buckets of roughly equal size.

    As in Spark's range partitioning, boundaries come from a fixed-size sample. They affect only task balance,
    never results. Pass ``n_rows`` if the row count is available more cheaply than through ``df.count()``.
    """
    n_rows = max(df.count() if n_rows is None else n_rows, 1)
    n_buckets = max(
        2,
        min_buckets,
        min(BUCKETS_PER_TASK * parallelism(df.sparkSession), math.isqrt(n_rows)),
    )
    sample = df.select(column).sample(
        min(1.0, SAMPLES_PER_BUCKET * n_buckets / n_rows), seed=0
    )
    quantiles = double_array_literal(i / n_buckets for i in range(1, n_buckets))
    return scalar(
        sample, percentile_approx(col(column) + 0.0, quantiles, 4 * n_buckets)
    ) or [0.0]


def bucketize(df: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    # Add zero to normalize -0.0 to 0.0, since Bucketizer treats them as different values.
    normalized = df.withColumn("_x", col(column) + 0.0)
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, *boundaries, math.inf}),
        inputCol="_x",
        outputCol=BUCKET,
    )
    return (
        bucketizer.transform(normalized)
        .withColumn(BUCKET, col(BUCKET).cast("int"))
        .drop("_x")
    )


def running_totals(
    bucketed: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Compute cumulative sums of the weight columns within each group, in ascending order.

    Requires a bucket column that increases with ``order_by[0]``, such as from ``with_quantile_buckets``. For each
    weight ``w``, adds ``w_upto``, the sum up to and including the row, and ``w_total``, the group total.
    """
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals = bucketed.groupBy(*by, BUCKET).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = bucket_totals.select(
        *by,
        BUCKET,
        lit(True).alias(_BUCKET_OFFSET),
        *(
            F.sum(weight).over(group_window).alias(f"{weight}_total")
            for weight in weights
        ),
        *(F.sum(weight).over(preceding_window).alias(weight) for weight in weights),
    )
    # An offset row has nulls in the sort columns, so it sorts first within its bucket.
    running_window = (
        Window.partitionBy(*by, BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        f"{weight}_upto": F.sum(weight).over(running_window) for weight in weights
    }
    totals |= {
        f"{weight}_total": first(f"{weight}_total").over(running_window)
        for weight in weights
    }
    summed = bucketed.unionByName(offsets, allowMissingColumns=True).withColumns(totals)
    return summed.where(isnull(_BUCKET_OFFSET)).drop(_BUCKET_OFFSET)


def row_numbers(
    bucketed: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 1. Requires a bucket column, as in ``running_totals``."""
    numbered = running_totals(
        bucketed.withColumn("_one", lit(1).cast("bigint")), by, order_by, ["_one"]
    )
    return numbered.select(
        *bucketed.drop(BUCKET).columns, col("_one_upto").alias(output_col)
    )


def shuffle_positions(
    df: DataFrame, keys: Sequence[str], seed: Seed, output_col: str = "position"
) -> DataFrame:
    """Add each row's 1-based position in a pseudo-random permutation determined only by the keys and seed."""
    bucket_bits = (BUCKETS_PER_TASK * parallelism(df.sparkSession)).bit_length()
    bucketed = df.withColumn("_ticket", random_bits(f"shuffle/{seed}", *keys))
    bucketed = bucketed.withColumn(BUCKET, shiftright("_ticket", 64 - bucket_bits))
    return row_numbers(bucketed, [], ["_ticket", *keys], output_col).drop("_ticket")


def with_sequence_numbers(df: DataFrame, output_col: str, after: int) -> DataFrame:
    """Add unique, deterministic sequence numbers greater than ``after``. The sequence may have gaps."""
    n_buckets = parallelism(df.sparkSession)
    bucket = pmod(xxhash64(*df.columns), lit(n_buckets))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*df.columns))
        .cast("bigint")
    )
    return df.withColumn(
        output_col, (row_number - 1) * n_buckets + bucket + (after + 1)
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order with nulls last, numbered in ``position``.

    Each task keeps only its local top ``n`` rows, which avoids a full sort.
    """
    sort_cols = [asc_nulls_last(column) for column in order_by]
    position = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        df.orderBy(*sort_cols).limit(n).select(position.alias("position"), *df.columns)
    )
