"""Random forest training, hyperparameter tuning and evaluation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import reduce
from itertools import accumulate, product
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    avg,
    col,
    explode,
    isnotnull,
    lit,
)

from coppice.models.arrays import stack_columns
from coppice.models.bootstrap import bootstrap_draws
from coppice.models.cells import TrainingSet
from coppice.models.forest import Forest
from coppice.models.growing import (
    ForestRequest,
    ForestSettings,
    grow_forests,
    grow_forests_in_batches,
)
from coppice.models.scoring import merge_equivalent_rows, predict_each
from coppice.operators.keys import ROW_KEY, with_row_keys
from coppice.operators.metrics import accuracy
from coppice.operators.splits import stratified_folds
from coppice.problem import Problem
from coppice.support.bounded import collect_bounded, scalar, create_local_df
from coppice.support.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Grid:
    """A ``ForestSettings`` grid. Candidates are the Cartesian product, with the last field varying fastest."""

    criterion: Sequence[str] = ("gini", "entropy")
    max_depth: Sequence[int] = (3, 10)
    n_estimators: Sequence[int] = (30, 50)
    max_features: Sequence[str | int | float | None] = ("sqrt",)
    bootstrap: Sequence[bool] = (True,)
    n_bins: Sequence[int] = (32,)

    def candidates(self) -> list[ForestSettings]:
        return [ForestSettings(*values) for values in product(*astuple(self))]


@dataclass(frozen=True)
class GridSearchResult:
    """Grid search results: each candidate's accuracy per fold, and its forest fitted on all rows."""

    n_rows: int
    candidates: list[ForestSettings]
    fold_accuracies: list[list[float]]
    forests: list[Forest]

    @property
    def mean_accuracies(self) -> list[float]:
        return [fmean(accuracies) for accuracies in self.fold_accuracies]

    @property
    def best(self) -> int:
        """The index of the candidate with the highest mean accuracy (the first on a tie)."""
        return self.mean_accuracies.index(max(self.mean_accuracies))


def training_rows(df: DataFrame, problem: Problem) -> DataFrame:
    """Return the usable rows with row keys, materialized once as input for the other functions in this module."""
    return with_row_keys(df.where(problem.is_usable()))


def fit_forest(
    train_df: DataFrame,
    problem: Problem,
    settings: ForestSettings,
    seed: int,
    class_weights: Mapping[int, float] | None = None,
) -> Forest:
    (forest,) = grow_forests(
        train_df, problem, [ForestRequest(settings, class_weights=class_weights)], seed
    )
    return forest


def run_grid_search(
    train_df: DataFrame,
    problem: Problem,
    grid: Grid,
    n_folds: int,
    seed: int,
    class_weights: Mapping[int, float] | None = None,
) -> GridSearchResult:
    """Cross-validate every candidate on the same stratified folds, and fit it on all rows.

    A forest with fewer or shallower trees is identical to a truncated larger one. Among candidates that differ only
    in size, just the largest is trained, for every fold and for the full dataset in the same passes.
    """
    folds_df = stratified_folds(train_df, [ROW_KEY], problem.label, n_folds, seed)
    # Training set k excludes fold k. The last index matches no fold, so that set contains all rows.
    train_sets = [
        TrainingSet(tuple(fold for fold in range(n_folds) if fold != k))
        for k in range(n_folds + 1)
    ]
    candidates = grid.candidates()
    max_params = [
        replace(c, max_depth=max(grid.max_depth), n_estimators=max(grid.n_estimators))
        for c in candidates
    ]
    requests = {
        pair: ForestRequest(*pair, class_weights)
        for pair in product(max_params, train_sets)
    }
    with scratch_scope(train_df.sparkSession):
        folds_df = materialize(
            folds_df.select("fold", ROW_KEY, problem.label, *problem.features), "folds"
        )
        full_forests = dict(
            zip(
                requests,
                grow_forests(
                    folds_df, problem, list(requests.values()), seed, col("fold")
                ),
            )
        )
        *fold_forests, final_forests = (
            [
                full_forests[params, train_set].cut_back(c.n_estimators, c.max_depth)
                for c, params in zip(candidates, max_params)
            ]
            for train_set in train_sets
        )
        results = _evaluate_folds(folds_df, problem, fold_forests)
    return GridSearchResult(
        n_rows=sum(row.n for row in results if row.candidate == 0),
        candidates=candidates,
        fold_accuracies=[
            [row.accuracy for row in results if row.candidate == i]
            for i in range(len(candidates))
        ],
        forests=final_forests,
    )


def _evaluate_folds(
    folds_df: DataFrame, problem: Problem, fold_forests: Sequence[Sequence[Forest]]
) -> list[Row]:
    """Return the validation accuracy of each ``fold_forests[fold][candidate]``, sorted by candidate and fold."""
    validation_df = materialize(
        merge_equivalent_rows(folds_df, dict(enumerate(fold_forests)), "fold", problem),
        "held-out",
    )
    # The data is small but expensive to score: use all cores, and send each task the forests of only one fold.
    n_partitions = math.ceil(
        folds_df.sparkSession.sparkContext.defaultParallelism / len(fold_forests)
    )

    def score_fold(fold: int, forests: Sequence[Forest]) -> DataFrame:
        fold_df = validation_df.where(col("fold") == fold).repartition(n_partitions)
        candidates_df = fold_df.withColumn(
            "candidate", explode(lit(list(range(len(forests)))))
        )
        candidates_df = candidates_df.sortWithinPartitions("candidate")
        return predict_each(
            candidates_df, dict(enumerate(forests)), col("candidate"), problem
        )

    scored_df = reduce(
        DataFrame.union,
        (score_fold(fold, forests) for fold, forests in enumerate(fold_forests)),
    )
    return sorted(
        collect_bounded(
            accuracy(scored_df, problem, ["candidate", "fold"], weight="n_alike"),
            "folds",
        )
    )


def predict_out_of_bag(
    train_df: DataFrame, problem: Problem, forest: Forest, seed: int
) -> DataFrame:
    """Score each training row with its out-of-bag trees. Pass the rows and seed used for a bootstrapped fit.

    Adds ``oob_trees``, their ``oob_prediction`` (null if there are none), and the overall ``oob_accuracy``.
    """

    @arrow_udf("oob_trees int, oob_prediction double")
    def predict_oob(row_keys: pa.Array, *features: pa.Array) -> pa.Array:
        columns = stack_columns(features)
        oob_masks = bootstrap_draws(row_keys.to_numpy(), len(forest.roots), seed) == 0
        votes = np.zeros((len(row_keys), forest.shares.shape[1]))
        for tree, mask in enumerate(oob_masks):
            votes[mask] += forest.votes(tree, columns.compress(mask, axis=1))
        n_trees = oob_masks.sum(axis=0, dtype=np.int32)
        prediction = pa.array(votes.argmax(axis=1).astype(float), mask=n_trees == 0)
        return pa.StructArray.from_arrays(
            [pa.array(n_trees), prediction], ["oob_trees", "oob_prediction"]
        )

    scored_df = train_df.withColumn("_verdict", predict_oob(ROW_KEY, *problem.features))
    scored_df = materialize(
        scored_df.select(*train_df.drop(ROW_KEY).columns, "_verdict.*"), "out-of-bag"
    )
    oob_accuracy = scalar(
        scored_df, avg((col("oob_prediction") == col(problem.label)).cast("int"))
    )
    return scored_df.withColumn("oob_accuracy", lit(oob_accuracy).cast("double"))


def backtest_retraining(
    df: DataFrame, problem: Problem, period: Column, settings: ForestSettings, seed: int
) -> DataFrame:
    """Run an expanding-window backtest: for each period after the first, train on all earlier periods only.

    ``period`` is the start date of a row's period. Forests in a batch are trained in the same passes, then
    evaluated and released before the next batch.
    """
    periods_df = df.withColumn("period", period).where(isnotnull("period"))
    period_counts = dict(
        sorted(collect_bounded(periods_df.groupBy("period").count(), "periods"))
    )
    start_dates = lit(list(period_counts)).cast("array<date>")
    periods_df = periods_df.withColumn(
        "number", (array_position(start_dates, col("period")) - 1).cast("int")
    )
    n_train = list(accumulate(period_counts.values()))[:-1]
    requests = [
        ForestRequest(settings, train_set)
        for train_set in _build_expanding_windows(n_train)
    ]
    results = []
    for forests in grow_forests_in_batches(
        periods_df, problem, requests, seed, col("number")
    ):
        test_df = periods_df.withColumn("forest", col("number") - 1).where(
            col("forest").isin(list(forests))
        )
        metrics_df = accuracy(
            predict_each(test_df, forests, col("forest"), problem),
            problem,
            ["period", "forest"],
        )
        for row in collect_bounded(metrics_df, "periods"):
            results.append(
                (row.period, n_train[row.forest], row.n, row.n_correct, row.accuracy)
            )
    schema = (
        "period date, n_train bigint, n_test bigint, n_correct bigint, accuracy double"
    )
    return create_local_df(df.sparkSession, results, schema)


def _build_expanding_windows(n_rows: Sequence[int]) -> list[TrainingSet]:
    """Build training sets for the first period, the first two and so on, given their cumulative row counts.

    Bins are recomputed only when the training data has doubled. Until then, a period's cell counts are shared by
    all forests trained on it, so row processing scales linearly with history rather than quadratically.
    """
    train_sets, last_rebin_idx = [], 0
    for end_idx, size in enumerate(n_rows):
        if size >= 2 * n_rows[last_rebin_idx]:
            last_rebin_idx = end_idx
        train_sets.append(
            TrainingSet(tuple(range(end_idx + 1)), tuple(range(last_rebin_idx + 1)))
        )
    return train_sets
