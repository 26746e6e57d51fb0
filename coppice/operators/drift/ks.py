"""The two-sample Kolmogorov-Smirnov (KS) test: the maximum gap between two empirical CDFs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from coppice.functions.numeric import kolmogorov_tail
from coppice.operators.drift.sides import (
    bucketize_values,
    feature_name,
    gap,
    sum_weights,
)
from coppice.operators.keys import join_by_group
from coppice.operators.ordering import BUCKET
from coppice.support.scratch import materialize

# A feature has drifted if its p-value is below this threshold.
SIGNIFICANCE = 0.05


def ks_test(
    samples: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``ks``, asymptotic ``p_value`` and ``drifted`` per feature; null if either sample is empty.

    ``by`` divides the current rows into groups, each of which is tested against the whole baseline.
    """
    values = bucketize_values(samples, features, by)
    return ks_from_bucketed_values(values, values, features, by)


def ks_from_bucketed_values(
    values: DataFrame, totals: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Run the KS test on ``bucketize_values`` output. ``totals`` has the same bucket weights, optionally pre-aggregated."""
    buckets = materialize(_bucket_gaps(totals, by), "buckets")
    gaps = buckets.unionByName(
        _within_bucket_gaps(values, buckets.where("is_open"), by),
        allowMissingColumns=True,
    )
    results = gaps.groupBy(*by, "feature").agg(
        F.max("ref_total").alias("n_ref"),
        F.max("cur_total").alias("n_cur"),
        F.max("gap").alias("ks"),
    )
    p_value = kolmogorov_tail(
        expr("ks * sqrt(try_divide(double(n_ref) * n_cur, n_ref + n_cur))")
    )
    results = results.select(
        *by, feature_name(features), "n_ref", "n_cur", "ks", p_value.alias("p_value")
    )
    return results.withColumn("drifted", col("p_value") < SIGNIFICANCE)


def _bucket_gaps(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each test's maximum boundary ``gap``, keeping its last bucket and any that could contain a larger gap."""
    test_window = Window.partitionBy("feature", *by)
    counts = materialize(
        values.groupBy(*by, "is_current", "feature", BUCKET).agg(*sum_weights()),
        "counts",
    )
    current_counts = counts.where("is_current").drop("n_ref")
    boundary_gap = greatest(
        F.abs(gap("ref_before", "cur_before")), F.abs(gap("ref_upto", "cur_upto"))
    )
    buckets = (
        current_counts.join(_baseline_buckets(counts), ["feature", BUCKET])
        .withColumn("cur_upto", F.sum("n_cur").over(test_window.orderBy(BUCKET)))
        .withColumn("cur_total", F.sum("n_cur").over(test_window))
        .selectExpr(
            "*", "ref_upto - n_ref AS ref_before", "cur_upto - n_cur AS cur_before"
        )
        .withColumn("gap", F.max(boundary_gap).over(test_window))
    )
    # Within a bucket, the gap is largest when all of one sample's values precede the other's.
    gap_upper_bound = greatest(
        gap("ref_upto", "cur_before"), -gap("ref_before", "cur_upto")
    )
    return buckets.withColumn("is_open", gap_upper_bound > col("gap")).where(
        "is_open OR cur_upto = cur_total"
    )


def _baseline_buckets(counts: DataFrame) -> DataFrame:
    """Return baseline weights and running totals: one row per bucket in either sample, shared by all groups."""
    feature_window = Window.partitionBy("feature")
    weights = counts.groupBy("feature", BUCKET).agg(F.sum("n_ref").alias("n_ref"))
    running_total, total = (
        F.sum("n_ref").over(window)
        for window in (feature_window.orderBy(BUCKET), feature_window)
    )
    return weights.withColumns({"ref_upto": running_total, "ref_total": total})


def _within_bucket_gaps(
    values: DataFrame, buckets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the CDF ``gap`` around each current value in the given buckets.

    A group's CDF is constant between its values, so the maximum gap occurs at or just before one of them.
    """
    join_keys = [*by, "feature", BUCKET]
    current_buckets = buckets.select(*join_keys, lit(True).alias("is_current"))
    baseline_buckets = buckets.select("feature", BUCKET, lit(False).alias("is_current"))
    target_buckets = current_buckets.unionByName(
        baseline_buckets, allowMissingColumns=True
    )
    bucket_values = join_by_group(
        values, target_buckets, target_buckets.columns, "semi"
    )
    counts = bucket_values.groupBy(*target_buckets.columns, "value").agg(*sum_weights())
    offsets = buckets.select(
        *join_keys, "ref_before", "cur_before", "ref_total", "cur_total"
    )
    cdf_steps = join_by_group(_align_with_baseline(counts, by), offsets, join_keys)
    gap_at_value = gap("ref_before + ref_upto", "cur_before + cur_upto")
    gap_before_value = gap(
        "ref_before + ref_upto - n_ref", "cur_before + cur_upto - n_cur"
    )
    return cdf_steps.withColumn(
        "gap", greatest(F.abs(gap_at_value), F.abs(gap_before_value))
    )


def _align_with_baseline(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each current value with both samples' weights and running totals within its bucket.

    All groups share a single pass over the baseline, which is never duplicated per group.
    """
    bucket_keys = ["feature", BUCKET]
    baseline_window = Window.partitionBy(*bucket_keys).orderBy("value")
    group_window = Window.partitionBy(*bucket_keys, *by).orderBy("value")
    value_window = Window.partitionBy(*bucket_keys, "value")
    aligned_df = counts.withColumn(
        "ref_upto", F.sum("n_ref").over(baseline_window)
    ).withColumn("n_ref", F.sum("n_ref").over(value_window))
    return aligned_df.where("is_current").withColumn(
        "cur_upto", F.sum("n_cur").over(group_window)
    )
