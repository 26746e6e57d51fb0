import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, date_add, lit, pmod

from coppice.models import growing, leaf_index, scoring
from coppice.models.bootstrap import bootstrap_draws
from coppice.models.cells import SplitDataset, TrainingSet
from coppice.models.custom import predict_with_python_model, save_python_model
from coppice.models.growing import (
    ForestRequest,
    ForestSettings,
    NoTrainingRows,
    grow_forests,
)
from coppice.models.impurity import find_best_splits
from coppice.models.training import (
    Grid,
    fit_forest,
    predict_out_of_bag,
    backtest_retraining,
    run_grid_search,
    training_rows,
)
from coppice.operators.keys import ROW_KEY
from coppice.operators.metrics import accuracy
from coppice.problem import Problem
from coppice.schemas import FEATURES, SCHEMAS
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from tests.brute_force import predict_tree
from tests.building import INF, NAN, day, make_iris_rows, split_node, leaf
from tests.comparing import assert_rows_equal

LABELLED_SCHEMA = ", ".join(f"{name} double" for name in (*FEATURES, "target"))
SMALL_FOREST_SETTINGS = ForestSettings(max_depth=3, n_estimators=6)


@pytest.fixture(scope="module")
def overlapping(frame):
    return training_rows(
        frame(
            LABELLED_SCHEMA,
            [*make_iris_rows(900, spread=1.5), (NAN, 1, 1, 1, 0), (1, 1, 1, 1, 3)],
        ),
        PROBLEM,
    )


@pytest.fixture(scope="module")
def grown(overlapping):
    """Train a small forest, a larger forest, and the small forest with class 1 upweighted."""
    larger = ForestRequest(ForestSettings("gini", 5, 30))
    weighted = ForestRequest(SMALL_FOREST_SETTINGS, class_weights={1: 20.0})
    return grow_forests(
        overlapping,
        PROBLEM,
        [ForestRequest(SMALL_FOREST_SETTINGS), larger, weighted],
        seed=1,
    )


@pytest.fixture(scope="module")
def deep(overlapping):
    return fit_forest(overlapping, PROBLEM, ForestSettings(n_estimators=12), seed=1)


@pytest.fixture(scope="module")
def noise(frame):
    """Return training rows whose labels are independent of their features."""
    values = np.random.default_rng(0).random((150, 4)).tolist()
    return training_rows(
        frame(LABELLED_SCHEMA, [(*row, i % 3) for i, row in enumerate(values)]), PROBLEM
    )


def probabilities(forest, columns) -> np.ndarray:
    return sum(forest.votes(tree, columns) for tree in range(len(forest.roots))) / len(
        forest.roots
    )


def compute_accuracy(forest, rows) -> float:
    rows = np.array([row[:5] for row in rows])
    return (probabilities(forest, rows[:, :4].T).argmax(axis=1) == rows[:, 4]).mean()


def test_bootstrap_draws_are_independent_poisson_counts():
    draws = bootstrap_draws(np.arange(50_000), 4, seed=1)
    assert np.bincount(draws.ravel())[:3] / draws.size == pytest.approx(
        np.array([1, 1, 0.5]) / math.e, abs=0.005
    )
    assert np.cov(draws) == pytest.approx(np.eye(4), abs=0.03)
    assert (bootstrap_draws(np.arange(7, 9), 2, seed=1) == draws[:2, 7:9]).all()


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_best_split_minimizes_impurity(criterion):
    def weighted_impurity(counts):
        p = counts[counts > 0] / counts.sum()
        return counts.sum() * (
            1 - (p**2).sum() if criterion == "gini" else -(p * np.log(p)).sum()
        )

    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=200)
    bins = rng.integers(8, size=(2, 200))
    histogram = np.array(
        [[[np.bincount(b[labels == c], minlength=8) for b in bins]] for c in range(3)]
    )
    impurities = {
        (f, threshold): weighted_impurity(np.bincount(labels[bins[f] <= threshold]))
        + weighted_impurity(np.bincount(labels[bins[f] > threshold]))
        for f in range(2)
        for threshold in range(7)
    }
    is_split, candidate, last_bin, _, _ = find_best_splits(histogram, criterion, None)
    assert is_split[0] and (candidate[0], last_bin[0]) == min(
        impurities, key=impurities.get
    )


def test_leaf_probabilities_match_bootstrap_class_proportions(overlapping, grown):
    train_pdf = overlapping.toPandas()
    forest = grown[1]
    draws = bootstrap_draws(train_pdf[ROW_KEY].to_numpy(), len(forest.roots), seed=1)
    for tree, counts in enumerate(draws):
        leaves = forest.leaves(tree, train_pdf[list(FEATURES)].to_numpy().T)
        for node in set(leaves):
            class_counts = np.bincount(
                train_pdf.target[leaves == node].astype(int),
                counts[leaves == node],
                minlength=3,
            )
            assert forest.shares[node] == pytest.approx(
                class_counts / class_counts.sum()
            )


def test_holdout_accuracy_is_comparable_to_mllib(frame, overlapping, grown):
    holdout_rows = make_iris_rows(1500, seed=5, spread=1.5)
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform
    mllib_model = RandomForestClassifier(
        labelCol="target", maxDepth=5, numTrees=30, seed=1
    ).fit(assemble(overlapping))
    n_correct = (
        mllib_model.transform(assemble(frame(LABELLED_SCHEMA, holdout_rows)))
        .where("prediction = target")
        .count()
    )
    assert compute_accuracy(grown[1], holdout_rows) > max(
        0.8, n_correct / len(holdout_rows) - 0.02
    )


def test_truncated_forest_equals_smaller_forest(grown):
    assert grown[1].cut_back(6, 3).to_stored(FEATURES) == grown[0].to_stored(FEATURES)


@pytest.mark.parametrize("max_indexed_leaves", [0, 75, 256])
def test_leaf_index_matches_tree_traversal(deep, monkeypatch, max_indexed_leaves):
    monkeypatch.setattr(leaf_index, "MAX_INDEXED_LEAVES", max_indexed_leaves)
    monkeypatch.setattr(leaf_index, "WORDS_PER_BLOCK", 5)
    rng = np.random.default_rng(0)
    threshold_values = [rng.choice(deep.stops(feature), 700) for feature in range(4)]
    columns = np.c_[
        threshold_values, np.nextafter(threshold_values, 0), rng.normal(4, 3, (4, 700))
    ]
    assert leaf_index.LeafIndex(deep, 4).probabilities(columns) == pytest.approx(
        probabilities(deep, columns)
    )


def test_merging_equivalent_rows_preserves_accuracy(overlapping, grown):
    merged_df = scoring.merge_equivalent_rows(
        overlapping.withColumn("group", lit(0)), {0: grown[:1]}, "group", PROBLEM
    )
    unweighted_df, weighted_df = (
        scoring.predict(df, grown[0], PROBLEM) for df in (overlapping, merged_df)
    )
    assert merged_df.count() < overlapping.count()
    assert_rows_equal(
        accuracy(weighted_df, PROBLEM, ["prediction"], "n_alike"),
        accuracy(unweighted_df, PROBLEM, ["prediction"]),
    )


def test_upweighted_class_is_predicted_more_often(grown):
    columns = np.array(make_iris_rows(600, seed=5, spread=1.5))[:, :4].T
    n_unweighted, n_weighted = (
        (probabilities(forest, columns).argmax(axis=1) == 1).sum()
        for forest in (grown[0], grown[2])
    )
    assert n_weighted > 1.5 * n_unweighted


def test_forest_is_independent_of_partitioning_and_other_training_sets(
    overlapping, noise, grown, monkeypatch
):
    monkeypatch.setattr(growing, "MAX_CELLS_PER_TASK", 200)
    train_df = (
        overlapping.withColumn("own", lit(0))
        .union(noise.withColumn("own", lit(1)))
        .repartition(5)
    )
    requests = [
        ForestRequest(SMALL_FOREST_SETTINGS, TrainingSet((part,))) for part in (0, 1)
    ]
    forest, _ = grow_forests(train_df, PROBLEM, requests, seed=1, part=col("own"))
    assert forest.to_stored(FEATURES) == grown[0].to_stored(FEATURES)


def test_training_recovers_from_cache_and_shuffle_data_loss(
    spark, overlapping, grown, monkeypatch
):
    jsc = spark.sparkContext._jsc
    choose_splits = growing._choose_splits
    evicted_rdd_ids = []

    def choose_splits_after_data_loss(*args):
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
            jsc.sc().env().executorId()
        )
        return choose_splits(*args)

    monkeypatch.setattr(growing, "_choose_splits", choose_splits_after_data_loss)
    assert fit_forest(overlapping, PROBLEM, SMALL_FOREST_SETTINGS, seed=1).to_stored(
        FEATURES
    ) == grown[0].to_stored(FEATURES)
    assert evicted_rdd_ids


def test_overfitting_does_not_inflate_cross_validation_or_out_of_bag_accuracy(noise):
    search = run_grid_search(
        noise, PROBLEM, Grid(["gini"], [7], [25]), n_folds=3, seed=1
    )
    assert compute_accuracy(search.forests[0], noise.collect()) > 0.85
    assert search.n_rows == 150 and search.mean_accuracies[0] < 0.5
    assert (
        predict_out_of_bag(noise, PROBLEM, search.forests[0], seed=1)
        .first()
        .oob_accuracy
        < 0.5
    )


def test_row_sampled_by_every_tree_has_no_out_of_bag_prediction(overlapping, grown):
    oob_pdf = predict_out_of_bag(overlapping, PROBLEM, grown[0], seed=1).toPandas()
    assert (oob_pdf.oob_trees == 0).any() and (
        (oob_pdf.oob_trees == 0) == oob_pdf.oob_prediction.isna()
    ).all()


def test_fit_forest_handles_custom_problem_and_constant_features(frame):
    problem = Problem(("size",), "kind", ("small", "large"))
    train_df = training_rows(
        frame("size int, kind int", [(1, 0), (1, 0), (1, 0), (1, 1), (9, 1)] * 40),
        problem,
    )
    forest = fit_forest(
        train_df, problem, replace(SMALL_FOREST_SETTINGS, criterion="entropy"), seed=1
    )
    class_probs = probabilities(forest, np.array([[1.0, 9.0]]))
    assert class_probs == pytest.approx(np.array([[0.75, 0.25], [0, 1]]), abs=0.1)


def test_bin_edges_are_per_class_quantiles_of_full_dataset(spark):
    df = spark.range(1, 200_001).selectExpr(
        "double(id) AS x", "int(id > 199990) AS kind", f"id AS {ROW_KEY}"
    )
    (edges,) = SplitDataset(
        df, Problem(("x",), "kind", ("common", "rare")), lit(0)
    ).edges([(0,)], n_bins=9)[(0,)]
    levels = [0.005, 0.5, 0.995, 1]
    expected = [
        *np.quantile(np.arange(1, 199_991), levels),
        *np.quantile(np.arange(199_991, 200_001), levels),
    ]
    assert edges == pytest.approx(expected, rel=1e-4)


def test_separable_minority_class_has_high_recall(frame):
    values = np.random.default_rng(0).random((40_000, 4))
    labels = np.where(values[:, 0] > 0.99, 2, values[:, 1] > 0.5)
    rows = np.c_[values, labels]
    forest = fit_forest(
        training_rows(frame(LABELLED_SCHEMA, rows), PROBLEM),
        PROBLEM,
        ForestSettings(n_estimators=10),
        seed=1,
    )
    assert compute_accuracy(forest, rows[labels == 2]) >= 0.95


def test_trees_are_identical_without_bootstrap_or_feature_subsampling(overlapping):
    settings = replace(
        SMALL_FOREST_SETTINGS, max_features=None, bootstrap=False, n_bins=300
    )
    first_tree, *other_trees = fit_forest(
        overlapping, PROBLEM, settings, seed=1
    ).to_stored(FEATURES)
    assert len(first_tree) > 7 and all(tree == first_tree for tree in other_trees)


def test_param_grid_expansion_and_hyperparameter_validation():
    grid = Grid(
        max_depth=[3, 10],
        n_estimators=[30, 50],
        max_features=["auto"],
        criterion=["gini", "entropy"],
    )
    assert len(grid.candidates()) == 8
    assert (
        len(replace(grid, bootstrap=[True, False], n_bins=[8, 64]).candidates()) == 32
    )
    choices = ["auto", "sqrt", "log2", 3, 0.5, 0.001, 500, None]
    assert [
        ForestSettings(max_features=choice).n_candidates(100) for choice in choices
    ] == [10, 10, 6, 3, 50, 1, 100, 100]
    for invalid_params in (
        {"max_features": "most"},
        {"bootstrap": "False"},
        {"n_bins": 1},
    ):
        with pytest.raises(ValueError):
            ForestSettings(**invalid_params)


def test_batched_backtest_matches_single_batch(overlapping, monkeypatch):
    week = date_add(lit(day(4)), (7 * pmod(ROW_KEY, lit(8))).cast("int"))
    expected = backtest_retraining(
        overlapping, PROBLEM, week, SMALL_FOREST_SETTINGS, seed=1
    ).collect()
    batch_sizes, train_batch = [], growing._grow_wave
    monkeypatch.setattr(growing, "MAX_NODES", 400)
    monkeypatch.setattr(
        growing,
        "_grow_wave",
        lambda *args: batch_sizes.append(len(args[1])) or train_batch(*args),
    )
    assert_rows_equal(
        backtest_retraining(overlapping, PROBLEM, week, SMALL_FOREST_SETTINGS, seed=1),
        expected,
    )
    assert (
        batch_sizes == [4, 3]
        and max(row.n_train + row.n_test for row in expected) == 900
    )


def test_empty_training_set_and_invalid_criterion(noise):
    with pytest.raises(NoTrainingRows):
        fit_forest(noise.limit(0), PROBLEM, SMALL_FOREST_SETTINGS, seed=1)
    with pytest.raises(ValueError, match="criterion"):
        ForestSettings("variance")
    assert backtest_retraining(
        noise, PROBLEM, lit(day(4)), SMALL_FOREST_SETTINGS, seed=1
    ).isEmpty()


@pytest.mark.parametrize(
    "max_shipped_nodes", [scoring.MAX_SHIPPED_NODES, 3], ids=["together", "in turns"]
)
def test_stored_forest_predictions_match_reference(
    frame, monkeypatch, max_shipped_nodes
):
    monkeypatch.setattr(scoring, "MAX_SHIPPED_NODES", max_shipped_nodes)
    forests = {
        "deep": [
            [
                split_node("pl_norm", 2.0, 4, 1),
                split_node("sl_norm", 5.0, 2, 3),
                leaf(0, 1, 0),
                leaf(0, 0, 1),
                leaf(1, 0, 0),
            ],
            [leaf(0.25, 0.25, 0.5)],
        ],
        "tied": [[leaf(0, 0, 1)], [leaf(0, 1, 0)]],
    }
    trees = [(source, nodes) for source, forest in forests.items() for nodes in forest]
    scorable = [
        ("deep", 9, 0, 2, 0),
        ("deep", 5, 0, 3, 0),
        ("deep", 6, 0, 3, 0),
        ("tied", 0, 0, 0, 0),
    ] * 2
    unscorable = [
        ("deep", 1, NAN, 1, 1),
        ("deep", 1, 1, 1, None),
        ("tied", INF, 1, 1, 1),
        ("gone", 1, 1, 1, 1),
    ]
    expected = [(*row, None, None) for row in [*unscorable, (None, 1, 1, 1, 1)]]
    for source, *values in scorable:
        class_probs = np.mean(
            [
                predict_tree(nodes, dict(zip(FEATURES, values)))
                for nodes in forests[source]
            ],
            axis=0,
        )
        expected.append(
            (source, *values, class_probs.tolist(), float(class_probs.argmax()))
        )
    input_df = frame(
        "source string, " + LABELLED_SCHEMA.removesuffix(", target double"),
        [row[:5] for row in expected],
    )
    trees_df = frame(
        SCHEMAS["forest_trees"], [(i, *tree) for i, tree in enumerate(trees)]
    )
    assert_rows_equal(
        scoring.predict_with_stored_trees(input_df, trees_df, col("source"), PROBLEM),
        expected,
    )

    invalid_tree_df = frame(
        SCHEMAS["forest_trees"],
        [(9, "deep", [split_node("colour", 1.0, 1, 2), leaf(1, 0, 0), leaf(0, 1, 0)])],
    )
    with pytest.raises(ValueError, match="tests features other than"):
        scoring.predict_with_stored_trees(
            input_df, trees_df.union(invalid_tree_df), col("source"), PROBLEM
        )


def test_python_model_receives_only_rows_with_finite_features(spark, frame, tmp_path):
    class InputValidatingModel:
        def predict(self, inputs):
            if (
                list(inputs.columns) != ["b", "a"]
                or not np.isfinite(inputs.to_numpy()).all()
            ):
                raise ValueError(inputs)
            return (inputs.a - inputs.b).astype(int)

    input_df = frame(
        "a double, b double", [(5.0, 2.0), (NAN, 1.0), (1.0, None), (INF, 1.0)]
    )
    scored_df = predict_with_python_model(
        input_df,
        save_python_model(spark, InputValidatingModel(), str(tmp_path)),
        ["b", "a"],
    )
    assert [row.prediction for row in scored_df.collect()] == [3.0, None, None, None]
