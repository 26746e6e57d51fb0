"""The Wasserstein distance: the area between two empirical CDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lit,
    sqrt,
    try_divide,
    when,
)

from coppice.operators.drift.sides import (
    bucketize_values,
    feature_name,
    gap,
    split_sides,
    sum_weights,
)
from coppice.operators.keys import join_by_group
from coppice.operators.ordering import BUCKET
from coppice.support.scratch import materialize

# A feature has drifted if its distance is at least this many baseline standard deviations. The standard
# deviation is floored at MIN_STDDEV.
DRIFT_DISTANCE_THRESHOLD = 0.1
MIN_STDDEV = 0.001


def wasserstein(
    df: DataFrame, is_current: Column, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``distance`` per group and feature between rows matching ``is_current`` and the rest (baseline).

    ``normed`` is the distance in baseline standard deviations. Both are null if either sample is empty.
    """
    values = bucketize_values(split_sides(df, is_current), features, by)
    buckets = materialize(_bucket_areas(values, by), "buckets")
    areas = buckets.unionByName(
        _within_bucket_areas(values, buckets.where("is_open"), by),
        allowMissingColumns=True,
    )
    totals = areas.groupBy(*by, "feature").agg(
        *sum_weights(),
        F.sum("area").alias("distance"),
        F.sum("squares").alias("squares"),
    )
    stddev = greatest(sqrt(try_divide("squares", "n_ref")), lit(MIN_STDDEV))
    normalized_distance = (col("distance") / stddev).alias("normed")
    distances = totals.select(
        *by, feature_name(features), "n_ref", "n_cur", "distance", normalized_distance
    )
    return distances.withColumn("drifted", col("normed") >= DRIFT_DISTANCE_THRESHOLD)


def _bucket_areas(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each bucket's part of the baseline sum of ``squares``, and its ``area`` unless the CDFs could cross."""
    buckets = values.groupBy(*by, "feature", BUCKET).agg(
        *sum_weights(),
        expr("sum(n_ref * value) AS ref_sum"),
        expr("sum(n_cur * value) AS cur_sum"),
        expr("var_pop(value) FILTER (WHERE n_ref > 0) AS ref_variance"),
        F.min("value").alias("least"),
        F.max("value").alias("stop"),
    )
    feature_window = Window.partitionBy(*by, "feature")
    running_window = feature_window.orderBy(BUCKET)
    window_cols = {
        "start": coalesce(lag("stop").over(running_window), "least"),
        "ref_grand_sum": F.sum("ref_sum").over(feature_window),
    }
    for side in ("ref", "cur"):
        window_cols[f"{side}_before"] = F.sum(f"n_{side}").over(running_window) - col(
            f"n_{side}"
        )
        window_cols[f"{side}_total"] = F.sum(f"n_{side}").over(feature_window)
    could_cross = (gap("ref_before + n_ref", "cur_before") > 0) & (
        gap("ref_before", "cur_before + n_cur") < 0
    )
    # Where the CDFs cannot cross, the area between them is the difference of their integrals.
    integrals = (
        f"{side}_before * (stop - start) + (n_{side} * stop - {side}_sum)"
        for side in ("ref", "cur")
    )
    return buckets.withColumns(window_cols).select(
        "*",
        could_cross.alias("is_open"),
        when(~could_cross, F.abs(gap(*integrals))).alias("area"),
        expr(
            "n_ref * (ref_variance + pow(try_divide(ref_sum, n_ref) - try_divide(ref_grand_sum, ref_total), 2))"
        ).alias("squares"),
    )


def _within_bucket_areas(
    values: DataFrame, buckets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the ``area`` between the CDFs over the interval preceding each distinct value in the given buckets."""
    join_keys = [*by, "feature", BUCKET]
    offset_cols = ["start", "ref_before", "cur_before", "ref_total", "cur_total"]
    bucket_values = join_by_group(
        values, buckets.select(*join_keys, *offset_cols), join_keys
    )
    counts = bucket_values.groupBy(*join_keys, *offset_cols, "value").agg(
        *sum_weights()
    )
    running_window = Window.partitionBy(*join_keys).orderBy("value")
    cdf_steps = counts.select(
        "*",
        (col("value") - coalesce(lag("value").over(running_window), "start")).alias(
            "width"
        ),
        *(
            F.sum(f"n_{side}").over(running_window).alias(f"{side}_upto")
            for side in ("ref", "cur")
        ),
    )
    height = F.abs(
        gap("ref_before + ref_upto - n_ref", "cur_before + cur_upto - n_cur")
    )
    return cdf_steps.select(*by, "feature", (height * col("width")).alias("area"))
