"""Test that retraining runs expensive operations per cell rather than per row, with no single-task bottleneck."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from coppice.models import cells, leaf_index
from coppice.models.bootstrap import bootstrap_draws
from coppice.models.cells import SplitDataset, TrainingSet
from coppice.models.growing import ForestSettings
from coppice.models.training import fit_forest, training_rows
from coppice.operators.keys import ROW_KEY
from coppice.problem import Problem
from coppice.schemas import FEATURES, SPECIES_BY_FEATURES
from tests.building import make_iris_rows
from tests.comparing import assert_rows_equal

PROBLEM = Problem(("x",), "kind", ("small", "large"))


def test_snapshot_writes_one_file_per_input_partition(spark, make_workspace):
    snapshots = make_workspace().snapshots
    df = spark.range(400, numPartitions=4).selectExpr(
        *(f"double(id) AS {name}" for name in (*FEATURES, "target"))
    )
    snapshot_df = snapshots.read("train", snapshots.write("train", df))
    assert len(snapshot_df.inputFiles()) == 4
    assert_rows_equal(snapshot_df, df)


def test_bootstrap_draws_are_preaggregated_by_cell_in_python_worker(spark, monkeypatch):
    df = spark.range(6000).selectExpr(
        "double(id % 3) AS x", "int(id % 3 = 2) AS kind", f"id AS {ROW_KEY}"
    )
    outputs, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda *args: outputs.append(map_in_arrow(*args)) or outputs[-1],
    )
    edges = {(0,): np.array([[0.5]]), (0, 1): np.array([[1.5]])}
    cells_df = SplitDataset(df, PROBLEM, col(ROW_KEY) % 2).cells(
        [*map(TrainingSet, edges)], edges, 4, bootstrap_seed=1
    )

    def sum_draws(*remainders):
        keys = np.flatnonzero(np.isin(np.arange(6000) % 6, remainders))
        return bootstrap_draws(keys, 4, seed=1).sum(axis=1).tolist()

    even_key_cells = [
        (0, 0, [0], sum_draws(0)),
        (0, 0, [1], sum_draws(4)),
        (0, 1, [1], sum_draws(2)),
    ]
    assert_rows_equal(
        cells_df,
        [
            *even_key_cells,
            (1, 0, [0], sum_draws(0, 1, 3, 4)),
            (1, 1, [1], sum_draws(2, 5)),
        ],
    )
    assert outputs[0].count() < 100


def test_coarse_value_counts_preserve_exact_bin_edges(frame, monkeypatch):
    values = [
        *np.random.default_rng(0).normal(1, 1, 100_000),
        *[1.5] * 3000,
        0.0,
        -0.0,
        5e-324,
        1e308,
        -1e308,
    ]
    df = frame(
        f"x double, kind int, {ROW_KEY} bigint",
        [(x, int(i % 7 == 0), i) for i, x in enumerate(values)],
    )
    dataset = SplitDataset(df, PROBLEM, col(ROW_KEY) % 2)
    binnings = [(0,), (1,), (0, 1)]
    edges = dataset.edges(binnings, 32)
    n_coarse_rows = dataset._value_counts(binnings, [0.5]).count()
    monkeypatch.setattr(cells, "COARSE_BITS", cells.EDGE_BITS)
    assert all(
        (edges[parts] == exact_edges).all()
        for parts, exact_edges in dataset.edges(binnings, 32).items()
    )
    assert 3 * n_coarse_rows < dataset._value_counts(binnings, [0.5]).count()


@pytest.fixture(scope="module")
def forest(frame):
    df = frame(
        ", ".join(f"{name} double" for name in (*FEATURES, "target")),
        make_iris_rows(300, spread=1.5),
    )
    params = ForestSettings(max_depth=3, n_estimators=6)
    return fit_forest(
        training_rows(df, SPECIES_BY_FEATURES), SPECIES_BY_FEATURES, params, seed=1
    )


@pytest.mark.parametrize("capacity", [0, 50, 10_000])
def test_cached_cell_predictions_are_not_recomputed(forest, monkeypatch, capacity):
    rng = np.random.default_rng(0)
    threshold_values = [rng.choice(forest.stops(feature), 500) for feature in range(4)]
    columns = np.c_[
        threshold_values,
        np.nextafter(threshold_values, 1e308),
        rng.normal(4, 3, (4, 500)),
    ]
    cache = leaf_index.CellPredictionCache(forest, 4, capacity)
    miss_counts = []
    predict_uncached = cache.index.probabilities
    monkeypatch.setattr(
        cache.index,
        "probabilities",
        lambda x: miss_counts.append(x.shape[1]) or predict_uncached(x),
    )
    for batch in (columns[:, :0], columns[:, ::2], columns, columns[:, ::-1]):
        assert (cache.probabilities(batch) == predict_uncached(batch)).all()
    assert len(cache.cells) == min(capacity, sum(miss_counts))
    assert len(miss_counts) == (2 if capacity > columns.shape[1] else 3)
