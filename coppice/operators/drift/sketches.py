"""Approximate drift of each day against all previous days, using quantile sketches built in a single pass."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    struct,
)

from coppice.functions.columns import double_array_literal
from coppice.functions.numeric import finite_or_null

# Spark merges all of a group's sketches in one task, so each day is salted into this many groups.
N_LANES = 64
SIDES = ("left", "right")


def ks_against_history(
    df: DataFrame, features: Sequence[str], date: str = "date", tolerance: float = 0.01
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from all earlier dates, per date and feature, to within ``tolerance``.

    Each day is reduced to evenly spaced quantiles, which approximate its CDF to within a third
    of the tolerance. History is a mixture of days, so it has the same error bound. Only these quantiles, a few
    hundred values per day regardless of row count, are sent to the task that compares them.
    """

    def compute_ks(table: pa.Table) -> pa.Table:
        table = table.sort_by(date)
        counts = table["n_cur"].to_numpy()
        distances = pa.array(
            _distances(counts, table["points"].to_pylist()), pa.float64()
        )
        table = table.drop_columns("points").append_column(
            "n_ref", pa.array(np.cumsum(counts) - counts)
        )
        return table.append_column("ks", distances)

    schema = f"{date} date, feature string, n_ref bigint, n_cur bigint, ks double"
    quantiles_df = _daily_quantiles(
        df.where(isnotnull(date)), features, date, n_points=math.ceil(4 / tolerance)
    )
    return quantiles_df.groupBy("feature").applyInArrow(compute_ks, schema)


def _daily_quantiles(
    df: DataFrame, features: Sequence[str], date: str, n_points: int
) -> DataFrame:
    """Compute the finite value count (``n_cur``) and evenly spaced quantiles (``points``) per date and feature."""
    probabilities = double_array_literal((i + 0.5) / n_points for i in range(n_points))
    sketches = (
        struct(
            lit(feature).alias("feature"),
            F.count(finite_or_null(feature)).alias("n_cur"),
            percentile_approx(
                finite_or_null(feature).cast("double"), probabilities, 5 * n_points
            ).alias("points"),
        )
        for feature in features
    )
    salted_groups = df.withColumn("_lane", spark_partition_id() % N_LANES).groupBy(
        date, "_lane"
    )
    partial_sketches = salted_groups.agg(array(*sketches).alias("sketches")).select(
        date, inline("sketches")
    )
    points = partial_sketches.select(
        "*", posexplode_outer("points").alias("position", "point")
    )
    return points.groupBy(date, "feature").agg(
        expr("sum(if(position = 0, n_cur, 0))").alias("n_cur"),
        percentile("point", probabilities, col("n_cur")).alias("points"),
    )


def _distances(
    counts: Sequence[int], quantiles: Sequence[list[float] | None]
) -> list[float | None]:
    """Compute each day's KS distance from history. Its CDF is stepwise, so the gap peaks at or just before a point."""
    history, distances = _HistorySketch(), []
    for count, points in zip(counts, quantiles):
        gaps = (
            np.searchsorted(points, points, side) / len(points)
            - history.shares(points, side)
            for side in SIDES
        )
        distances.append(
            min(max(np.abs(gap).max() for gap in gaps), 1)
            if count and history.runs
            else None
        )
        if count:
            history.add(np.array(points), np.full(len(points), count / len(points)))
    return distances


class _HistorySketch:
    """Weighted points in a few sorted runs with cumulative weights, compacted using binary-counter merging."""

    def __init__(self):
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, points: np.ndarray, weights: np.ndarray) -> None:
        while self.runs and len(self.runs[-1][0]) <= len(points):
            prev_points, cum_weights = self.runs.pop()
            points = np.r_[prev_points, points]
            weights = np.r_[np.diff(cum_weights), weights]
        order = points.argsort(kind="stable")
        self.runs.append((points[order], np.r_[0, weights[order].cumsum()]))

    def shares(self, values: Sequence[float], side: str) -> np.ndarray:
        """Return the fraction of total weight below each value, or at or below it if ``side`` is ``right``."""
        weight_below = sum(
            cum_weights[points.searchsorted(values, side)]
            for points, cum_weights in self.runs
        )
        return weight_below / sum(cum_weights[-1] for _, cum_weights in self.runs)
