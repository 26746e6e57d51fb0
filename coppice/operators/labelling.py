"""Join observations to their labels and split the result into history and the latest day."""

import datetime as dt
import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, date_sub, lit, when

from coppice.functions.columns import all_present
from coppice.functions.numeric import all_finite
from coppice.operators.narrowing import bloom_prefilter
from coppice.operators.skew import SaltCounts, find_hot_keys, salted_join
from coppice.problem import Problem
from coppice.support.bounded import scalar
from coppice.support.scratch import materialize

# Labels lag observations by hours or days, so search this lookback window for the latest labelled day first.
RECENT_DAYS = 4


def is_on_date(date: str, day: dt.date | None) -> Column:
    """Return a null-safe predicate for rows dated ``day``. Rows with a null date evaluate to false."""
    return lit(False) if day is None else col(date).eqNullSafe(day)


def is_on_latest_date(df: DataFrame, date: str = "date") -> Column:
    return is_on_date(date, scalar(df, F.max(date)))


@dataclass(frozen=True)
class LabelledData:
    """Dated observations and labels that share a join key. Null keys never match; duplicate keys fan out."""

    observations: DataFrame
    labels: DataFrame
    keys: Sequence[str]
    label: str
    date: str = "date"

    def pairs(self) -> DataFrame:
        """Return one row per matching observation and label, salting keys that are hot on either side."""
        df = self.observations
        labels = self.labels.select(*self.keys, self.label)
        observation_salts, label_salts = self._hot_by_side
        return salted_join(
            df,
            labels,
            self.keys,
            spread_by=df.columns,
            hot=observation_salts,
            hot_in_table=label_salts,
        )

    @property
    def hot(self) -> SaltCounts:
        """The hot keys of the joined rows, for salting downstream joins."""
        return operator.or_(*self._hot_by_side)

    def pair_counts(self) -> DataFrame:
        """Return ``n_pairs`` per key, date and label, for reports that only need counts.

        Both sides are aggregated before the join to avoid fan-out on duplicate keys.
        """
        observation_counts = self.observations.groupBy(*self.keys, self.date).agg(
            count("*").alias("_observed")
        )
        label_counts = self.labels.groupBy(*self.keys, self.label).agg(
            count("*").alias("_labelled")
        )
        n_pairs = (col("_observed") * col("_labelled")).alias("n_pairs")
        return observation_counts.join(label_counts, [*self.keys]).select(
            *self.keys, self.date, self.label, n_pairs
        )

    def where(self, condition: Column) -> "LabelledData":
        """Filter the observations, leaving the labels unchanged."""
        return replace(self, observations=self.observations.where(condition))

    def greatest(self, column: str):
        """Return the maximum value of a column among labelled observations.

        Uses a union and aggregation instead of a join, so hot keys are partially aggregated before the shuffle.
        """
        observed = self.observations.select(
            *self.keys, col(column).alias("_value"), lit(False).alias("_label")
        )
        unioned = observed.union(
            self.labels.select(*self.keys, lit(None), lit(True))
        ).where(all_present(self.keys))
        per_key = unioned.groupBy(*self.keys).agg(
            when(bool_or("_label"), F.max("_value")).alias("_value")
        )
        return scalar(per_key, F.max("_value"))

    @cached_property
    def newest_date(self) -> dt.date | None:
        """The latest labelled date, collected to the driver so that later scans can prune all other days."""
        return self._recent_date or self.greatest(self.date)

    def is_newest(self) -> Column:
        """Return a predicate for rows on the latest labelled date. Rows with a null date count as history."""
        return is_on_date(self.date, self.newest_date)

    def history(self) -> "LabelledData":
        """Return the training input: everything except the latest labelled day."""
        return self.where(~self.is_newest())

    def newest_day(self) -> "LabelledData":
        """Return the scoring input: the latest labelled day. If it is recent, older labels are never shuffled."""
        return (self._recent if self._recent_date else self).where(self.is_newest())

    def newest_hour(self, hour: str = "hour") -> "LabelledData":
        """Filter to the last labelled hour of the latest labelled day."""
        latest_day = self.newest_day()
        return latest_day.where(col(hour) == lit(latest_day.greatest(hour)))

    @cached_property
    def _hot_by_side(self) -> tuple[SaltCounts, SaltCounts]:
        return find_hot_keys(self.observations, self.keys), find_hot_keys(
            self.labels, self.keys
        )

    @cached_property
    def _recent(self) -> "LabelledData":
        """The observations in the lookback window, with their labels prefiltered and materialized in one scan."""
        max_date = scalar(self.observations, F.max(self.date))
        recent = self.where(col(self.date) > date_sub(lit(max_date), RECENT_DAYS))
        recent_labels = bloom_prefilter(
            self.labels.select(*self.keys, self.label), recent.observations, self.keys
        )
        return replace(recent, labels=materialize(recent_labels, "recent-labels"))

    @cached_property
    def _recent_date(self) -> dt.date | None:
        return self._recent.greatest(self.date)


def daily_coverage(
    data: LabelledData, features: DataFrame, problem: Problem
) -> DataFrame:
    """Count the observations per date that have labels, have conflicting labels, have features, or are trainable."""
    keys = [*data.keys]
    observation_counts = data.observations.groupBy(*keys, data.date).agg(
        count("*").alias("n")
    )
    label_flags = (
        data.labels.where(all_present(keys))
        .groupBy(*keys)
        .agg(
            lit(True).alias("labelled"),
            (F.min(data.label) < F.max(data.label)).alias("disputed"),
            bool_or(problem.is_class(data.label)).alias("has_class"),
        )
    )
    feature_flags = features.select(
        *keys,
        lit(True).alias("featured"),
        all_finite(problem.features).alias("complete"),
    )
    coverage = observation_counts.join(label_flags, keys, "left").join(
        feature_flags, keys, "left"
    )
    coverage = coverage.withColumn("trainable", col("has_class") & col("complete"))
    counts = (
        F.sum(when(col(flag), col("n")).otherwise(0)).alias(f"n_{flag}")
        for flag in ("labelled", "disputed", "featured", "trainable")
    )
    return coverage.groupBy(data.date).agg(F.sum("n").alias("n_rows"), *counts)
