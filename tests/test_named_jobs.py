"""Tests for jobs that reference a table, model version or branch by name, using small synthetic tables with edge cases."""

import json

import numpy as np
import pytest

from coppice.operators.runs import TEST_ACCURACY, metric, param, tag
from coppice.plans import branch_checks, features, inference, promotion, releases
from coppice.queries import features as feature_queries
from coppice.queries import releases as release_queries
from coppice.queries import scoring
from coppice.sources.feature_table import FeatureTable
from coppice.stores.registry import ModelNotFoundError
from tests.building import (
    NAN,
    TREES,
    SimulatedCrash,
    day,
    stage_event,
    feature_row,
    make_iris_rows,
    history,
    log,
    observation,
    stop,
    version,
    write_table,
)
from tests.comparing import assert_rows_equal

SPECIMENS = [
    *(
        (specimen_id, *iris_row)
        for specimen_id, iris_row in enumerate(make_iris_rows(90))
    ),
    (90, NAN, 2.0, 2.0, 2.0, 0),
    (91, 2.0, 2.0, 2.0, 2.0, None),
    (92, 6.0, 6.0, 6.0, 6.0, 7),
]


def write_tables(base_dir, **tables):
    for name, rows in tables.items():
        write_table(base_dir / f"{name}.parquet", name, rows)
    return str(base_dir)


def test_named_table_is_created_once_and_upserted_by_name(spark, make_workspace):
    existing_rows = [feature_row("a", day(1)), feature_row("b", None)]
    workspace = make_workspace(
        {"feature_store": existing_rows, "raw_data": [observation("b", day(2), 3.0)]}
    )
    name = features.create_named_features(workspace)
    features.refresh_features(workspace, name=name)
    features.refresh_features(workspace, start=day(9), name=name)
    assert features.create_named_features(workspace) == name

    assert_rows_equal(
        spark.table(name), [existing_rows[0], feature_row("b", day(2), 6.0)]
    )
    assert_rows_equal(workspace.features.read(), existing_rows)
    assert [
        row.version
        for row in features.named_feature_versions(workspace, name).collect()
    ] == [2, 1, 0]
    table = FeatureTable.named(spark, name)
    assert (table.keys, spark.catalog.getTable(name).description) == (
        ["id", "hour"],
        "Scaled flower measurements",
    )
    assert {
        partition_dir.rpartition("=")[2]
        for partition_dir in table.storage.describe().folders
    } == {str(day(1)), str(day(2))}


def test_observations_with_null_dates_are_treated_as_backfill(spark, tmp_path):
    rows = [
        observation("a", None, NAN),
        observation("a", None, 5.0),
        observation(None, None),
    ]
    merged_df = feature_queries.catalog_merge_job(
        spark, write_tables(tmp_path, raw_data=rows, feature_store=[])
    )
    assert_rows_equal(
        merged_df, [(batch, *feature_row("a", None, NAN)) for batch in (1, 2)]
    )


def test_rescoring_uses_requested_version_and_its_training_snapshot(make_workspace):
    tables = history(30) | {
        "forest_trees": TREES,
        "model_versions": [
            version(3),
            version(3, "poor", "old", name="other"),
            version(4, name="other"),
        ],
        "run_log": log(
            ("old", "tag", "train_dataset_path", "p"),
            ("old", "tag", "train_dataset_version", "1"),
        ),
        "dataset_snapshots": [("p", 1, 99.0, 99.0, NAN, None, 0.0)] * 30
        + [("p", 2, 99.0, 99.0, 99.0, 99.0, 0.0)] * 30,
    }
    workspace = make_workspace(tables)
    with pytest.raises(ModelNotFoundError, match="no version 5"):
        inference.rescore(workspace, 5, "other")
    with pytest.raises(ModelNotFoundError, match="No model is named Other"):
        inference.rescore(workspace, 3, "Other")
    assert not workspace.table(inference.SCORED_HISTORY_TABLE).exists()

    assert_rows_equal(
        inference.rescore(workspace, 3, "other").select("version", "prediction"),
        [(3, 0.0)] * 30,
    )
    assert_rows_equal(
        workspace.read(inference.HISTORY_DRIFT_TABLE).select(
            "name", "version", "n_drifted"
        ),
        [("other", 3, 2)],
    )


def test_rescoring_does_not_fall_back_when_model_is_unknown(spark, tmp_path, caplog):
    rescored_df = scoring.version_rescoring_job(
        spark, write_tables(tmp_path, model_versions=[version(1, name="other")])
    )
    assert rescored_df.collect() == [] and "No model is named" in caplog.text


def test_python_model_staging_requires_validation_and_counts_unknown_classes_as_errors(
    make_workspace,
):
    test_rows = [
        ("prod/test_dataset", 0, 1.0, 1.0, 4.0 + 4 * target, 1.0, float(target))
        for target in (0, 0, 1, 2)
    ]
    registry_tables = {
        "model_versions": [version(7)],
        "stage_events": [stage_event(1, 9, "Production")],
    }
    workspace = make_workspace(
        history(12) | registry_tables | {"dataset_snapshots": test_rows}
    )
    models = {
        "sound": scoring.petal_length_rule,
        "strange": lambda inputs: np.where(inputs.pl_norm < 6, 0, 9),
    }
    results = [
        releases.release_python_model(workspace, model, name)
        for name, model in models.items()
    ]

    logged = [
        workspace.runs.current(
            result["run_id"], a=metric(TEST_ACCURACY), v=tag("validation")
        )
        for result in results
    ]
    assert logged == [{"a": 1.0, "v": "passed"}, {"a": 0.5, "v": "failed"}]
    assert releases.release_python_model(workspace, stop, "sound") == results[0]
    assert_rows_equal(
        workspace.registry.staged().select("version", "stage"),
        [(7, "None"), (8, "Staging"), (9, "None")],
    )
    scored_df = workspace.read(inference.SCORED_DAY_TABLE).select(
        "id", "version", "prediction"
    )
    assert_rows_equal(scored_df, [("k3", 9, 0.0), ("k7", 9, 9.0), ("k11", 9, 9.0)])


def test_interrupted_branch_check_resumes_without_retraining(
    make_workspace, monkeypatch
):
    peer_accuracies = {"best": 1.5, "unmeasured": NAN, "moved": 2.0}
    entries = [(run_id, "tag", "branch", "b") for run_id in peer_accuracies]
    entries += [
        (run_id, "metric", "accuracy", value)
        for run_id, value in peer_accuracies.items()
    ]
    workspace = make_workspace(
        {
            "specimens": SPECIMENS,
            "run_log": log(*entries, ("moved", "tag", "branch", "B")),
        }
    )
    workspace.table("datasets/train_val").overwrite(workspace.read("specimens"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(branch_checks, "compare_with_branch", stop)
        branch_checks.check_branch(workspace, "first", branch="b")
    monkeypatch.setattr(branch_checks, "train_for_branch", stop)
    result = branch_checks.check_branch(workspace, "first", branch="b")

    assert (result["n_peers"], result["best_peer_accuracy"], result["passed"]) == (
        1,
        1.5,
        False,
    )
    logged = workspace.runs.current(
        result["run_id"], t=tag("type"), c=tag("comparison"), s=param("model_seed")
    )
    assert logged == {"t": "CI run", "c": "failed", "s": "21"}
    assert {row.run_id for row in workspace.read("confusion_matrices").collect()} == {
        result["run_id"]
    }
    assert (
        promotion.register_finished_runs(workspace).isEmpty()
        and workspace.read("model_versions").isEmpty()
    )


def test_branch_check_applies_settings_file_and_preserves_all_specimens(
    spark, tmp_path
):
    settings = {
        "grid": {
            "criterion": ["entropy"],
            "max_depth": [2],
            "n_estimators": [4],
            "bootstrap": [False],
        }
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings | {"n_folds": 2}))
    input_dir = write_tables(tmp_path, specimens=SPECIMENS, run_log=[])
    rows = release_queries.branch_check_job(
        spark, input_dir, settings_file=str(tmp_path / "settings.json")
    ).collect()

    assert_rows_equal(
        [row[:2] for row in rows],
        [(specimen[0], specimen[-1]) for specimen in SPECIMENS],
    )
    assert sum(row.split == "train" for row in rows) == 65
    assert [row.specimen_id for row in rows if row.prediction is None] == [90]
    is_correct = [
        row.prediction == row.label
        for row in rows
        if row.split == "validation" and row.specimen_id < 90
    ]
    assert {row[4:] for row in rows} == {
        ("entropy", 2, 4, sum(is_correct) / len(is_correct), 0, None, True)
    }
    assert rows[0].accuracy >= 0.8
