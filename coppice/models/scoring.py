"""Batch inference with random forests.

Scoring adds ``probability``, the mean of the leaf class probabilities across trees, and ``prediction``, the most
probable class (the lowest on a tie). Both are null where a feature is not finite or the row has no forest.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    count,
    lit,
    posexplode,
    size,
)

from coppice.models.arrays import stack_columns, to_lists
from coppice.models.forest import Forest
from coppice.models.growing import MAX_NODES
from coppice.models.leaf_index import CellPredictionCache
from coppice.problem import Problem
from coppice.support.bounded import collect_bounded, batch_keys_by_size
from coppice.support.scratch import materialize

# Stored forests are sent to the tasks in batches of up to this many nodes (about 100 MB).
MAX_SHIPPED_NODES = 2_000_000
# Each task caches probabilities for up to this many cells across all of its forests (about 8 MB).
MAX_CACHED_CELLS = 250_000


def predict(rows: DataFrame, forest: Forest, problem: Problem) -> DataFrame:
    """Score every row with a single forest, without a shuffle."""
    return predict_each(rows, {0: forest}, lit(0), problem)


def predict_each(
    rows: DataFrame, forests: Mapping, choice: Column, problem: Problem
) -> DataFrame:
    """Score each row with the forest whose key matches the row's ``choice`` value."""
    n_classes, caches = len(problem.classes), {}

    @arrow_udf("array<double>")
    def predict_proba(forest_keys: pa.Array, *features: pa.Array) -> pa.Array:
        columns = stack_columns(features)
        all_finite = np.isfinite(columns).all(axis=0)
        result = np.full((len(forest_keys), n_classes), np.nan)
        for key in forests.keys() & forest_keys.unique().to_pylist():
            if key not in caches:
                caches[key] = CellPredictionCache(
                    forests[key], len(features), MAX_CACHED_CELLS // len(forests)
                )
            mask = all_finite & pc.equal(forest_keys, key).fill_null(False).to_numpy(
                zero_copy_only=False
            )
            result[mask] = caches[key].probabilities(columns.compress(mask, axis=1))
        return to_lists(result, is_null=np.isnan(result[:, 0]))

    feature_cols = (col(feature).cast("double") for feature in problem.features)
    return _with_prediction(
        rows.withColumn("probability", predict_proba(choice, *feature_cols))
    )


def predict_with_stored_trees(
    rows: DataFrame, trees: DataFrame, source: Column, problem: Problem
) -> DataFrame:
    """Score each row with the stored trees for its ``source``. Pass only the trees that may be needed.

    Forests are loaded in size-limited batches, and each row is scored once, in the batch containing its forest.
    """
    node_counts = dict(
        sorted(
            collect_bounded(
                trees.groupBy("source").agg(F.sum(size("nodes"))), "forests"
            )
        )
    )
    if oversized := [
        name for name, n_nodes in node_counts.items() if n_nodes > MAX_NODES
    ]:
        raise ValueError(f"The forests {oversized} each exceed {MAX_NODES:,} nodes")

    def score_batch(batch_df: DataFrame, sources: list[str]) -> DataFrame:
        return predict_each(
            batch_df,
            _load_forests(trees, sources, problem),
            source.cast("string"),
            problem,
        )

    *earlier_batches, last_batch = batch_keys_by_size(
        node_counts, MAX_SHIPPED_NODES
    ) or [[]]
    scored_dfs = [
        materialize(score_batch(rows.where(source.isin(batch)), batch), "scored")
        for batch in earlier_batches
    ]
    remaining_df = rows.where(
        source.isNull() | ~source.isin(list(chain(*earlier_batches)))
    )
    return reduce(DataFrame.union, scored_dfs, score_batch(remaining_df, last_batch))


def _load_forests(
    trees: DataFrame, sources: list[str], problem: Problem
) -> dict[str, Forest]:
    nodes = trees.where(col("source").isin(sources)).select(
        "*", posexplode("nodes").alias("position", "node")
    )
    node_table = nodes.select("source", "tree_id", "position", "node.*").toArrow()
    node_table = node_table.sort_by(
        [("tree_id", "ascending"), ("position", "ascending")]
    )
    forests = {}
    for name in node_table["source"].unique().to_pylist():
        (record_batch,) = (
            node_table.filter(pc.equal(node_table["source"], name))
            .combine_chunks()
            .to_batches()
        )
        forests[name] = Forest.from_stored(record_batch, problem)
    return forests


def merge_equivalent_rows(
    rows: DataFrame,
    forests: Mapping[int, Sequence[Forest]],
    group_col: str,
    problem: Problem,
) -> DataFrame:
    """Merge usable rows that are equivalent under all of their group's forests, counting them in ``n_alike``.

    Each value is rounded up to the next split threshold, which preserves predictions. Trained forests have few
    thresholds, so the cost of evaluating them on the merged rows is independent of the input row count.
    """
    n_features = len(problem.features)
    thresholds_by_group = {
        key: [
            np.unique(np.concatenate([forest.stops(f) for forest in group_forests]))
            for f in range(n_features)
        ]
        for key, group_forests in forests.items()
    }

    @arrow_udf("array<double>")
    def round_up_to_thresholds(group_keys: pa.Array, *features: pa.Array) -> pa.Array:
        columns = stack_columns(features).astype(float)
        for key, thresholds in thresholds_by_group.items():
            mask = group_keys.to_numpy() == key
            columns[:, mask] = [
                edges[edges.searchsorted(x)]
                for edges, x in zip(thresholds, columns[:, mask])
            ]
        return to_lists(columns.T)

    rounded_df = rows.withColumn(
        "_moved", round_up_to_thresholds(group_col, *problem.features)
    )
    feature_cols = (
        col("_moved")[i].alias(feature) for i, feature in enumerate(problem.features)
    )
    return rounded_df.groupBy(group_col, problem.label, *feature_cols).agg(
        count("*").alias("n_alike")
    )


def _with_prediction(rows: DataFrame) -> DataFrame:
    predicted_class = array_position("probability", array_max("probability")) - 1
    return rows.withColumn("prediction", predicted_class.cast("double"))
