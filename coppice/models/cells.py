"""Aggregate training rows into *cells*, the sufficient statistics for fitting a random forest.

Each feature is binned at per-class quantiles, so that a rare class gets as many bins as a common one.
A cell is one combination of bins and class, with the total bootstrap draw count of its rows for each tree.
The number of cells is bounded by the number of combinations, regardless of the row count.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    exists,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    when,
    xxhash64,
)

from coppice.functions.columns import double_array_literal, nested_int_array_literal
from coppice.models.arrays import stack_columns
from coppice.models.bootstrap import bootstrap_draws
from coppice.operators.keys import ROW_KEY
from coppice.operators.ordering import BUCKET, bucketize
from coppice.problem import Problem
from coppice.support.bounded import collect_bounded

# Quantiles are exact over all rows, for values rounded to this many significant bits. Rounding bounds the number of
# distinct values to count, and unlike a sketch it does not depend on how the rows are partitioned.
EDGE_BITS = 16
# For values far from every quantile only the count matters, so they are rounded to this many bits.
COARSE_BITS = 10
MAX_BIN_EDGE = 1e290
# Fraction of each class beyond its outermost quantiles, so that those quantiles are not wasted on a few outliers.
TAIL_FRACTION = 0.005

Parts = tuple[int, ...]


@dataclass(frozen=True)
class TrainingSet:
    """The numbered dataset parts, such as folds or weeks, used to train a forest.

    Bin edges are computed from the same parts, or only from ``binned_by`` if given. Training sets with the same
    binning share the aggregation work.
    """

    parts: Parts = (0,)
    binned_by: Parts | None = None

    @property
    def binning(self) -> Parts:
        return self.binned_by or self.parts


@dataclass(frozen=True)
class SplitDataset:
    """Valid rows with row keys, each assigned a zero-based ``part`` number."""

    rows: DataFrame
    problem: Problem
    part: Column

    @cached_property
    def sizes(self) -> dict[int, int]:
        return dict(collect_bounded(self._members.groupBy("part").count(), "parts"))

    def most_cells(self, parts: Parts, n_bins: int) -> int:
        n_combinations = len(self.problem.classes) * n_bins ** len(
            self.problem.features
        )
        return min(sum(self.sizes.get(part, 0) for part in parts), n_combinations)

    def edges(
        self, binnings: Collection[Parts], n_bins: int
    ) -> dict[Parts, np.ndarray]:
        """Compute per-feature upper bin edges for each group of parts, using exactly the rows in that group."""
        binnings = list(binnings)
        n_classes = len(self.problem.classes)
        levels = [
            *np.linspace(
                TAIL_FRACTION, 1 - TAIL_FRACTION, max(2, (n_bins - 1) // n_classes - 1)
            ),
            1.0,
        ]
        counts_by_class = self._value_counts(binnings, levels).groupBy(
            "binning", "feature", "label"
        )
        quantiles = counts_by_class.agg(
            percentile("value", double_array_literal(levels), col("count"))
        )
        edges = np.full(
            (len(binnings), len(self._inputs), n_classes, len(levels)), MAX_BIN_EDGE
        )
        for binning, feature, label, class_quantiles in collect_bounded(
            quantiles, "quantiles"
        ):
            edges[binning, feature, label] = class_quantiles
        # Shift the edges up so that a value that was rounded down to an edge still falls at or below it.
        edges += np.abs(edges) * 2.0**-EDGE_BITS
        return dict(
            zip(binnings, np.sort(edges.reshape(len(binnings), len(self._inputs), -1)))
        )

    def cells(
        self,
        training_sets: Sequence[TrainingSet],
        edges: Mapping[Parts, np.ndarray],
        n_trees: int,
        bootstrap_seed: int | None,
    ) -> DataFrame:
        """Sum each tree's ``draws`` by ``training_set`` (an index into ``training_sets``), ``label`` and ``bins``.

        Without a seed, every tree draws every row once. Each row is transferred to Python once and counted once per
        binning: parts used by the same training sets form a *block*, and a set's cells are summed from its blocks.
        Rows are clustered by cell and pre-aggregated per batch, so Python returns roughly one row per cell.
        """
        feature_names = self._inputs
        blocks = _group_parts_by_training_sets(training_sets)
        bin_names = [f"bin_{x}" for x in feature_names]
        draw_names = [f"draws_{tree}" for tree in range(n_trees)]
        output_names = ["block", "label", *bin_names, *draw_names]

        def bin_and_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = stack_columns(batch.select(feature_names).columns)
                labels = batch["label"].to_numpy()
                draws = np.ones((n_trees, len(batch)), np.int8)
                if bootstrap_seed is not None:
                    draws = bootstrap_draws(
                        batch[ROW_KEY].to_numpy(), n_trees, bootstrap_seed
                    )
                draws = draws.T.copy()
                part_ids = batch["part"].to_numpy()
                for block, (set_indices, parts) in enumerate(blocks.items()):
                    row_indices = np.flatnonzero(np.isin(part_ids, parts))
                    if len(row_indices):
                        bins = map(
                            np.searchsorted,
                            edges[training_sets[set_indices[0]].binning],
                            values.take(row_indices, axis=1),
                        )
                        keys = [
                            labels[row_indices],
                            *(feature_bins.astype(np.int16) for feature_bins in bins),
                        ]
                        keys, totals = _sum_by(keys, draws.take(row_indices, axis=0))
                        yield pa.record_batch(
                            [np.full(len(totals), block, np.int32), *keys, *totals.T],
                            output_names,
                        )

        output_types = [
            "int",
            "int",
            *["smallint"] * len(bin_names),
            *["bigint"] * n_trees,
        ]
        clustered_rows = self._gathered(
            edges[
                max((training_set.binning for training_set in training_sets), key=len)
            ]
        )
        partial_sums = clustered_rows.mapInArrow(
            bin_and_aggregate, ", ".join(map(" ".join, zip(output_names, output_types)))
        )
        sum_exprs = [expr(f"sum({name}) AS {name}") for name in draw_names]
        cells = partial_sums.groupBy("block", "label", *bin_names).agg(*sum_exprs)
        cells = cells.withColumn(
            "training_set", explode(get(nested_int_array_literal(blocks), "block"))
        )
        if sum(map(len, blocks)) > len(training_sets):
            cells = cells.groupBy("training_set", "label", *bin_names).agg(*sum_exprs)
        array_exprs = (
            f"array({', '.join(bin_names)}) AS bins",
            f"array({', '.join(draw_names)}) AS draws",
        )
        return cells.selectExpr("training_set", "label", *array_exprs)

    def _value_counts(
        self, binnings: Sequence[Parts], levels: Sequence[float]
    ) -> DataFrame:
        """Count the occurrences of each ``value`` by ``binning``, ``feature`` and ``label``.

        Values are first counted in coarse buckets, and only buckets containing a requested quantile's rank are refined.
        The others keep their sort position, so the quantiles at ``levels`` match those of the fully refined counts.
        """
        binnings_by_part = (
            [i for i, parts in enumerate(binnings) if part in parts]
            for part in range(max(self.sizes) + 1)
        )
        binning = explode(get(nested_int_array_literal(binnings_by_part), "part"))
        values = self._members.select(
            "part", "label", posexplode(array(*self._inputs)).alias("feature", "exact")
        )
        values = values.withColumn(
            "fine", _round_to_significant_bits("exact", EDGE_BITS)
        )
        values = values.withColumn(
            "coarse", _round_to_significant_bits("fine", COARSE_BITS)
        )

        def count_values(df: DataFrame, value: Column) -> DataFrame:
            return (
                df.groupBy("part", "label", "feature", value)
                .count()
                .withColumn("binning", binning)
            )

        class_window = Window.partitionBy("binning", "feature", "label")
        totals = {
            "upto": F.sum("count").over(class_window.orderBy("coarse")),
            "n": F.sum("count").over(class_window),
        }
        coarse_groups = count_values(values, col("coarse")).groupBy(
            "binning", "feature", "label", "coarse"
        )
        cumulative_counts = coarse_groups.agg(
            F.sum("count").alias("count")
        ).withColumns(totals)
        rank_bounds = (col("upto") - col("count") - 1, col("upto"))
        quantile_buckets = cumulative_counts.where(
            exists(
                double_array_literal(levels),
                lambda level: (level * (col("n") - 1)).between(*rank_bounds),
            )
        )
        quantile_buckets = quantile_buckets.select(
            "label", "feature", "coarse", lit(True).alias("is_near")
        ).distinct()
        flagged_values = values.join(
            broadcast(quantile_buckets), ["label", "feature", "coarse"], "left"
        )
        return count_values(
            flagged_values,
            when(col("is_near"), col("fine")).otherwise(col("coarse")).alias("value"),
        )

    def _gathered(self, edges: np.ndarray) -> DataFrame:
        """Range-partition and sort the rows by cell. Skewed cells are split across tasks by row key."""
        df = self._members
        bin_names = [f"bin_{x}" for x in self._inputs]
        for x, bin_name, feature_edges in zip(self._inputs, bin_names, edges):
            df = bucketize(df, x, feature_edges.tolist()).withColumnRenamed(
                BUCKET, bin_name
            )
        df = df.select(
            *self._members.columns, xxhash64("label", *bin_names).alias("cell")
        )
        return (
            df.repartitionByRange("cell", ROW_KEY)
            .sortWithinPartitions("cell")
            .drop("cell")
        )

    @property
    def _inputs(self) -> list[str]:
        return [f"x{i}" for i in range(len(self.problem.features))]

    @cached_property
    def _members(self) -> DataFrame:
        return self.rows.select(
            self.part.cast("int").alias("part"),
            col(self.problem.label).cast("int").alias("label"),
            ROW_KEY,
            *(
                col(feature).cast("double").alias(x)
                for feature, x in zip(self.problem.features, self._inputs)
            ),
        )


def _round_to_significant_bits(column: str, n_bits: int) -> Column:
    """Round a column to ``n_bits`` significant bits using Veltkamp splitting."""
    value = greatest(least(column, lit(MAX_BIN_EDGE)), lit(-MAX_BIN_EDGE))
    scaled = value * float(2 ** (53 - n_bits) + 1)
    return scaled - (scaled - value)


def _sum_by(
    keys: Sequence[np.ndarray], values: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group the rows of ``values`` by the key columns and return the distinct keys and per-group sums."""
    order = np.lexsort(keys)
    keys = [key[order] for key in keys]
    group_starts = np.flatnonzero(
        np.r_[True, np.any([key[1:] != key[:-1] for key in keys], axis=0)]
    )
    return [key[group_starts] for key in keys], np.add.reduceat(
        values.take(order, axis=0), group_starts, dtype=np.int64
    )


def _group_parts_by_training_sets(
    training_sets: Sequence[TrainingSet],
) -> dict[tuple[int, ...], list[int]]:
    """Within each binning, map tuples of training set indices to the parts used by exactly those sets."""
    sets_by_part = defaultdict(list)
    blocks = defaultdict(list)
    for set_index, training_set in enumerate(training_sets):
        for part in training_set.parts:
            sets_by_part[training_set.binning, part].append(set_index)
    for (_, part), set_indices in sets_by_part.items():
        blocks[tuple(set_indices)].append(part)
    return dict(blocks)
