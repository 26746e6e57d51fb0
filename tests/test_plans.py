"""Physical plan tests covering predicate pushdown, column and partition pruning, and shuffles."""

import re

import pytest

from coppice.queries import datasets, evaluation, features, labels, scoring
from coppice.schemas import SCHEMAS
from tests.building import day, observation
from tests.comparing import physical_plan


def test_latest_date_filter_is_pushed_down(spark, data_dir):
    assert re.search(
        r"PushedFilters: \[.*EqualNullSafe\(date,",
        physical_plan(labels.latest_window(spark, data_dir)),
    )


def test_training_set_prunes_measurement_columns(spark, data_dir):
    assert "sepal" not in physical_plan(labels.training_set(spark, data_dir))


def test_snapshot_filters_are_pushed_down(make_workspace):
    plan = physical_plan(
        make_workspace({"dataset_snapshots": []}).snapshots.read("train", 7)
    )
    assert "EqualTo(path,train)" in plan and "EqualTo(version,7)" in plan


def test_date_filter_prunes_workspace_table_partitions(make_workspace, frame):
    table = make_workspace().table("raw_data")
    table.append(
        frame(SCHEMAS["raw_data"], [observation("a", day(1)), observation("b", day(2))])
    )
    assert re.search(
        r"PartitionFilters: \[.*2024-03-02",
        physical_plan(table.read().where("date = '2024-03-02'")),
    )
    assert len(table.read_partitions([day(2)]).inputFiles()) == 1


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (features.scaled_features, 0),
        (datasets.stratified_folds, 0),
        (scoring.forest_predict, 0),
        (evaluation.confusion_normalized, 1),
        (evaluation.weighted_metrics, 1),
    ],
)
def test_no_unnecessary_shuffles(spark, data_dir, query, n_shuffles):
    assert physical_plan(query(spark, data_dir)).count(") Exchange") == n_shuffles


@pytest.mark.parametrize(
    "query",
    [scoring.forest_predict, scoring.shadow_scoring, scoring.daily_accuracy_backtest],
)
def test_scoring_plan_has_single_arrow_udf_node(spark, data_dir, query):
    assert physical_plan(query(spark, data_dir)).count(") ArrowEvalPython") == 1


def test_roc_points_avoids_single_partition_sort(spark, data_dir):
    plan = physical_plan(evaluation.roc_points(spark, data_dir))
    score_windows = [
        window
        for window in re.findall(r"windowspecdefinition\([^(]*", plan)
        if "score" in window
    ]
    assert score_windows and all("_bucket" in window for window in score_windows)
    assert "SinglePartition" not in plan
