"""Test that Python worker memory does not accumulate across trees or folds during training and evaluation."""

import tracemalloc

import numpy as np
import pytest

from coppice.models import training
from coppice.models.growing import ForestSettings
from coppice.problem import Problem

PROBLEM = Problem(("x", "y"), "kind", ("a", "b", "c"))


@pytest.fixture(scope="module")
def noise(frame):
    rows = [
        (*values, i % 3)
        for i, values in enumerate(np.random.default_rng(0).random((900, 2)).tolist())
    ]
    return training.training_rows(frame("x double, y double, kind int", rows), PROBLEM)


def test_task_does_not_hold_all_tree_histograms_in_memory(noise, monkeypatch):
    calls, map_in_arrow = [], type(noise).mapInArrow
    monkeypatch.setattr(
        type(noise),
        "mapInArrow",
        lambda *args: calls.append(args) or map_in_arrow(*args),
    )
    training.fit_forest(
        noise,
        PROBLEM,
        ForestSettings(max_depth=4, n_estimators=100, n_bins=900),
        seed=1,
    )
    cells_df, count_fn, _ = [call for call in calls if call[1].__name__ == "count"][-1]
    batches = cells_df.toArrow().to_batches()
    tracemalloc.start()
    try:
        dense_bytes = sum(
            8 * np.prod(shape)
            for batch in count_fn(batches)
            for shape in batch["shape"].to_pylist()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < dense_bytes / 4


def test_task_receives_forests_for_only_one_fold(noise, monkeypatch):
    forest_counts = []
    predict_each = training.predict_each
    monkeypatch.setattr(
        training,
        "predict_each",
        lambda *args: forest_counts.append(len(args[1])) or predict_each(*args),
    )
    result = training.run_grid_search(
        noise, PROBLEM, training.Grid(["gini"], [1, 2], [3]), n_folds=3, seed=1
    )
    assert forest_counts == [2, 2, 2]
    assert result.n_rows == 900 and np.shape(result.fold_accuracies) == (2, 3)
