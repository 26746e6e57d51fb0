"""Drift reports combining per-feature tests, histograms and dataset-level drift status."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from coppice.functions.numeric import is_finite
from coppice.operators.drift.ks import ks_test
from coppice.operators.drift.sides import feature_name, unpivot_features

# A dataset has drifted if at least this fraction of its features have drifted.
DRIFT_SHARE = 0.5
HISTOGRAM_BINS = 10


def histograms(
    samples: DataFrame, features: Sequence[str], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width density histograms per feature and sample, each over its own range, including empty bins."""
    group_keys = ["feature", "is_current"]
    values = samples.select("is_current", "weight", unpivot_features(features)).where(
        is_finite("value")
    )
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy(group_keys).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    bin_idx = expr(
        f"least(floor(try_divide({n_bins} * (value - low), high - low)), {n_bins - 1})"
    )
    # Safe to broadcast: the ranges have only two rows per feature.
    binned_df = values.join(broadcast(ranges), group_keys).withColumn("bin", bin_idx)
    bin_counts = binned_df.groupBy(group_keys).agg(
        F.max("low").alias("low"),
        ((F.max("high") - F.max("low")) / n_bins).alias("width"),
        F.sum("weight").alias("total"),
        array(*(expr(f"sum(if(bin = {i}, weight, 0))") for i in range(n_bins))).alias(
            "counts"
        ),
    )
    return bin_counts.select("*", posexplode("counts").alias("bin", "n")).select(
        feature_name(features),
        when(col("is_current"), "current").otherwise("reference").alias("side"),
        "bin",
        expr("low + bin * width AS lower_edge"),
        "width",
        "n",
        expr("try_divide(n, width * total) AS density"),
    )


def dataset_verdict(test_results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the tested and drifted features per group, and flag dataset-level drift."""
    counts = test_results.groupBy(*by).agg(
        count("drifted").cast("int").alias("n_tested"),
        count_if("drifted").cast("int").alias("n_drifted"),
    )
    counts = counts.withColumn("share_drifted", try_divide("n_drifted", "n_tested"))
    return counts.withColumn("dataset_drift", col("share_drifted") >= DRIFT_SHARE)


def drift_report(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row with the dataset drift status and each feature's test and histograms nested in ``metrics``.

    Dataset drift is computed over all features, so a feature that could not be tested counts as not drifted.
    """
    bins = sort_array(
        collect_list(struct("side", "bin", "lower_edge", "width", "n", "density"))
    )
    histograms_df = (
        histograms(samples, features).groupBy("feature").agg(bins.alias("histograms"))
    )
    # Both tables have one row per feature.
    report = (
        ks_test(samples, features)
        .join(broadcast(histograms_df), "feature", "left")
        .agg(
            count_if("drifted").cast("int").alias("n_drifted"),
            sort_array(collect_list(struct("*"))).alias("metrics"),
        )
    )
    share_drifted = col("n_drifted") / len(features)
    return report.select(
        lit(len(features)).alias("n_features"),
        "n_drifted",
        share_drifted.alias("share_drifted"),
        (share_drifted >= DRIFT_SHARE).alias("dataset_drift"),
        "metrics",
    )
