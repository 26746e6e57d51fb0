"""Helpers for representing the baseline and current samples (the two sides of a comparison) in one DataFrame.

A *samples* DataFrame has the features, an ``is_current`` flag, and a ``weight``: how many rows each row represents.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, posexplode

from coppice.functions.numeric import is_finite
from coppice.operators.ordering import estimate_bucket_boundaries, bucketize

MAX_VALUE_BUCKETS = 8192


def split_sides(
    df: DataFrame, is_current: Column, weight: str | None = None
) -> DataFrame:
    """Mark rows matching ``is_current`` as the current sample and all other rows as the baseline."""
    return df.withColumns(
        {
            "is_current": is_current.eqNullSafe(True),
            "weight": col(weight) if weight else lit(1),
        }
    )


def two_sides(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Union the baseline and current samples. ``by`` and ``weight`` refer to columns of ``current_df``."""
    weighted_df = split_sides(current_df, lit(True), weight).select(
        *by, *features, "is_current", "weight"
    )
    return weighted_df.unionByName(
        split_sides(baseline_df.select(*features), lit(False)), allowMissingColumns=True
    )


def unpivot_features(features: Sequence[str]) -> Column:
    """Unpivot to one ``feature`` and ``value`` per row. ``feature`` is an index, cheaper to shuffle than a name."""
    return posexplode(
        array(*(col(feature).cast("double") for feature in features))
    ).alias("feature", "value")


def feature_name(features: Sequence[str]) -> Column:
    return get(lit(list(features)), "feature").alias("feature")


def bucketize_values(
    samples: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Return one row per value, with its bucket and its weight in each sample, ``n_ref`` and ``n_cur``.

    Non-finite values are replaced with zero and given zero weight, so that every group and feature keeps a row.
    """
    return bucketize(
        _weighted_values(samples, features, by),
        "value",
        edges or compute_bucket_edges(samples, features),
    )


def compute_bucket_edges(samples: DataFrame, features: Sequence[str]) -> list[float]:
    """Estimate bucket edges fine enough to resolve most CDF gaps due to sampling noise, about ``1 / sqrt(n)``."""
    n_rows = samples.count()
    values = samples.select(unpivot_features(features)).where(is_finite("value"))
    return estimate_bucket_boundaries(
        values,
        "value",
        min(math.isqrt(n_rows), MAX_VALUE_BUCKETS),
        n_rows * len(features),
    )


def _weighted_values(
    samples: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    if not by:
        placeholder_df = samples.sparkSession.range(1, numPartitions=1).select(
            lit(True).alias("is_current")
        )
        samples = samples.unionByName(placeholder_df, allowMissingColumns=True)
    values = samples.select(
        *by, "is_current", "weight", unpivot_features(features)
    ).withColumn("finite", is_finite("value"))
    cleaned_cols = {
        "value": expr("if(finite, value, 0)"),
        "n_ref": expr("if(finite AND NOT is_current, weight, 0)"),
        "n_cur": expr("if(finite AND is_current, weight, 0)"),
    }
    return values.withColumns(cleaned_cols)


def sum_weights() -> list[Column]:
    return [F.sum(weight).alias(weight) for weight in ("n_ref", "n_cur")]


def gap(ref_expr: str, cur_expr: str) -> Column:
    """Return the baseline CDF minus the current CDF, or null if either sample is empty.

    Takes each sample's cumulative weight as a SQL expression. Requires the ``ref_total`` and ``cur_total`` columns.
    """
    return expr(
        f"try_divide({ref_expr}, ref_total) - try_divide({cur_expr}, cur_total)"
    )
