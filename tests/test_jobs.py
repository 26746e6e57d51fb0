import datetime as dt
import json
from dataclasses import asdict
from pathlib import Path

import pytest

from coppice import cli
from coppice.config import Config
from coppice.operators.runs import get_run_lineage, metric, param, tag, best_candidates
from coppice.plans import datasets, inference, ingestion, releases, training, validation
from coppice.schemas import SCHEMAS
from coppice.sources.feature_table import FeatureTable
from coppice.sources.versioned import read_location
from coppice.support import files
from tests.building import (
    MODEL,
    NAN,
    NOON,
    TREES,
    SimulatedCrash,
    arrival,
    day,
    stage_event,
    feature_row,
    make_iris_rows,
    history,
    observation,
    stop,
    version,
)
from tests.comparing import assert_rows_equal

INGESTED_TABLES = ("raw_data", "raw_labels", "feature_store")


def get_stages_by_version(workspace):
    return {
        row.version: row.stage for row in workspace.registry.staged(MODEL).collect()
    }


def fail_before_journal_write(patch, step):
    """Simulate a crash after the step runs but before its journal entry is written."""
    original_write_json = files.write_json

    def write_or_fail(spark, path, value):
        return (
            stop()
            if path.endswith(f"/{step}.json")
            else original_write_json(spark, path, value)
        )

    patch.setattr(files, "write_json", write_or_fail)


def test_prepare_data_cli_splits_seeded_dataset(make_workspace, tmp_path):
    workspace = make_workspace(
        {
            "specimens": [
                (i, *iris_row) for i, iris_row in enumerate(make_iris_rows(15_000))
            ]
        }
    )
    settings = asdict(workspace.config) | {
        "root": "unused",
        "environments": {"dev": {"root": workspace.config.root}},
    }
    (tmp_path / "conf.json").write_text(json.dumps(settings))
    datasets.seed_datasets(workspace)
    cli.main(
        [
            "prepare-data",
            "--conf-file",
            str(tmp_path / "conf.json"),
            "--environment",
            "dev",
        ]
    )
    splits = [
        workspace.read(f"datasets/{split}").collect()
        for split in ("train", "validation", "test")
    ]
    assert [len(rows) for rows in splits] == [7349, 3151, 4500]
    assert len({row.specimen_id for rows in splits for row in rows}) == 15_000


def test_config_validation_and_cli_parsing():
    example_config = json.loads(
        (Path(__file__).parents[1] / "conf/example.json").read_text()
    )
    assert Config.from_dict(example_config, "prod").scoring_stage == "Production"
    with pytest.raises(ValueError, match="environment"):
        Config.from_dict(example_config, "moon")
    with pytest.raises(TypeError, match="min_acuracy"):
        Config.from_dict(example_config | {"min_acuracy": 0.9})
    options = cli.build_parser().parse_args(
        ["refresh-features", "--conf-file", "x", "--start", "2024-03-04"]
    )
    assert (options.start, options.end) == (day(4), None)
    assert all(task in cli.build_parser().format_help() for task in cli.TASKS)


def test_ingestion_recovers_from_partial_write_without_loss_or_duplicates(
    make_workspace, monkeypatch
):
    arrivals = [
        arrival(1, NOON),
        arrival(1, NOON),
        arrival(2, NOON),
        arrival(3, NOON, NAN, None),
    ]
    workspace = make_workspace({"arrivals": arrivals, **history(4)})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FeatureTable, "merge", stop)
        ingestion.ingest_arrivals(workspace)
    ingestion.ingest_arrivals(workspace)
    ingestion.ingest_arrivals(workspace)
    raw_keys, label_keys, feature_keys = (
        sorted(workspace.read(name).select("id", "hour").collect())
        for name in INGESTED_TABLES
    )
    assert raw_keys == label_keys == feature_keys and len(set(raw_keys)) == 7


@pytest.mark.parametrize("stored_date", [None, day(20)])
def test_ingestion_upserts_feature_row_across_date_partitions(
    make_workspace, frame, stored_date
):
    workspace = make_workspace({"arrivals": [arrival(1, NOON)]})
    incoming_row = ingestion.prepare_arrivals(workspace.read("arrivals")).first()
    workspace.features.merge(
        frame(
            SCHEMAS["feature_store"],
            [feature_row(incoming_row.id, stored_date, 9.0, incoming_row.hour)],
        )
    )
    ingestion.ingest_arrivals(workspace)
    assert_rows_equal(
        workspace.features.read(),
        [feature_row(incoming_row.id, day(1), 2.0, incoming_row.hour)],
    )


def test_synthetic_ingestion_writes_one_distinct_batch_per_run_time(make_workspace):
    specimens = [(i, *iris_row) for i, iris_row in enumerate(make_iris_rows(29))]
    workspace = make_workspace({"specimens": specimens}, synthetic_rows_per_class=4)
    for run_time in (NOON, NOON, NOON + dt.timedelta(minutes=30)):
        ingestion.ingest_synthetic_batch(workspace, run_time)
    assert_rows_equal(
        workspace.read("raw_labels").groupBy("target").count(), [(0, 8), (1, 8)]
    )
    assert workspace.read("raw_data").select("sepal_length").distinct().count() == 16


def test_validation_records_failure_and_skips_untestable_version(make_workspace):
    test_rows = [
        (Config.test_dataset, 1, *(2 * x for x in iris_row[:4]), iris_row[4])
        for iris_row in make_iris_rows(9)
    ]
    tables = {
        "model_versions": [version(1), version(2, "poor", "r")],
        "dataset_snapshots": test_rows,
    }
    workspace = make_workspace({"forest_trees": TREES, **tables})
    assert not validation.validate_newest(workspace).passed
    logged = workspace.runs.current(
        "r", accuracy=metric("accuracy_TEST"), verdict=tag("validation")
    )
    assert logged == {"accuracy": 1 / 3, "verdict": "failed"}
    assert workspace.read("stage_events").isEmpty()
    workspace.registry.register(MODEL, "treeless", "gone", [])
    assert validation.validate_newest(workspace) is None
    assert [
        row.run_id
        for row in workspace.read(validation.CONFUSION_MATRIX_TABLE).collect()
    ] == ["r"] * 9


def test_scoring_preserves_all_rows_without_model(make_workspace):
    tables = history(4)
    workspace = make_workspace(
        tables | {"raw_data": [*tables["raw_data"], observation(None, None)]}
    )
    assert_rows_equal(
        inference.score_all_observations(workspace).select("version", "prediction"),
        [(None, None)] * 5,
    )


def test_scoring_uses_requested_version_instead_of_latest(make_workspace):
    versions = [version(1), version(2, "poor")]
    workspace = make_workspace(
        {**history(6), "model_versions": versions, "forest_trees": TREES}
    )
    scored_df = inference.score_all_observations(workspace, version=1)
    assert_rows_equal(
        scored_df.select("id", "version", "prediction"),
        [(f"k{i}", 1, i % 3) for i in range(6)],
    )
    with pytest.raises(LookupError, match="no version 3"):
        inference.run_inference(workspace, version=3)


def test_custom_model_is_validated_promoted_and_scored_by_key(make_workspace):
    test_rows = [
        (Config.test_dataset, 1, *(2 * x for x in iris_row[:4]), iris_row[4])
        for iris_row in make_iris_rows(9)
    ]
    workspace = make_workspace(
        {**history(12), "dataset_snapshots": test_rows}, scoring_stage="Production"
    )
    for model in (
        lambda inputs: (inputs.pl_norm - 2) // 4,
        lambda inputs: 0 * inputs.pl_norm,
    ):
        training.register_python_model(workspace, model)
        validation.validate_newest(workspace)
    releases.release_to_production(workspace, "one")
    assert get_stages_by_version(workspace) == {1: "Production", 2: "None"}
    scored_df = workspace.read(inference.SCORED_DAY_TABLE).select(
        "id", "version", "prediction"
    )
    assert_rows_equal(scored_df, [("k3", 1, 0.0), ("k7", 1, 1.0), ("k11", 1, 2.0)])


def test_model_rejects_inputs_that_violate_signature(make_workspace, frame):
    invalid_df = frame(
        SCHEMAS["feature_store"].replace("pl_norm double", "pl_norm string"), []
    )
    with pytest.raises(ValueError, match="pl_norm double"):
        make_workspace({"forest_trees": TREES}).models.predict(invalid_df, "good")


def test_holdout_training_registers_under_separate_model_name(make_workspace):
    workspace = make_workspace(history(), balance_classes=True)
    run = training.train_with_holdout(workspace)
    assert (run.metrics["n_train"], run.metrics["n_test"]) == (67, 23) and run.metrics[
        "accuracy"
    ] >= 0.8
    assert run.model.name != MODEL and workspace.registry.latest(MODEL) is None
    assert validation.current_test_set(workspace).isEmpty()


def test_staging_release_resumes_without_retraining(make_workspace, monkeypatch):
    tables = history()
    tables["raw_labels"].append(("k0", 0, 3))
    workspace = make_workspace(tables | {"model_versions": [version(4)]})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_before_journal_write(patch, "train")
        releases.release_to_staging(workspace, "one")
    assert get_stages_by_version(workspace) == {4: "None", 5: "None"}

    monkeypatch.setattr(releases, "train_model", stop)
    result = releases.release_to_staging(workspace, "one")
    assert get_stages_by_version(workspace) == {4: "None", 5: "Staging"}
    assert (result["n_test"], result["scored_version"], result["n_scored"]) == (
        28,
        5,
        30,
    )
    assert releases.release_to_staging(workspace, "one") == result

    (run,) = get_run_lineage(workspace.runs.read()).collect()
    assert_rows_equal(
        read_location(workspace.spark, run.raw_data_path), tables["raw_data"]
    )
    assert_rows_equal(
        read_location(workspace.spark, run.raw_labels_path), tables["raw_labels"]
    )
    paths = (
        Config.train_dataset,
        Config.test_dataset,
        *map(workspace.config.inputs.get, INGESTED_TABLES[:2]),
    )
    assert run[2:] == ("CI run", "0", "0", "0", *paths, "passed", result["accuracy"])
    logged = workspace.runs.current(
        run.run_id, unusable=metric("n_unusable"), depth=param("max_depth")
    )
    assert logged == {"unusable": 1, "depth": "3"}
    assert best_candidates(workspace.runs.read(), n_folds=2).first().candidate == 1
    (report,) = workspace.read(inference.MONITORING_TABLE).collect()
    assert (report.version, report.date, report.dataset_drift) == (5, day(4), False)
    assert {(drift_test.n_ref, drift_test.n_cur) for drift_test in report.metrics} == {
        (62, 30)
    }


def test_restarted_production_release_promotes_only_one_version(
    make_workspace, monkeypatch
):
    registry_tables = {
        "model_versions": [version(1), version(2), version(3, "poor")],
        "stage_events": [stage_event(1, 1, "Staging"), stage_event(2, 2, "Staging")],
    }
    workspace = make_workspace(
        {**history(12), **registry_tables, "forest_trees": TREES}
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_before_journal_write(patch, "promote")
        releases.release_to_production(workspace, "one")
    assert not workspace.table(inference.SCORED_DAY_TABLE).exists()
    result = releases.release_to_production(workspace, "one")
    assert (result["promoted_version"], result["scored_version"]) == (2, 3)
    assert get_stages_by_version(workspace) == {
        1: "Staging",
        2: "Production",
        3: "None",
    }
    assert workspace.read("stage_events").count() == 3


def test_production_release_skips_scoring_without_promotable_version(make_workspace):
    workspace = make_workspace({"model_versions": [version(1)]})
    assert releases.release_to_production(workspace, "one") is None
    assert not workspace.table(inference.SCORED_DAY_TABLE).exists()


def test_lifecycle_handles_cold_start_and_resumes_after_crash(
    make_workspace, monkeypatch
):
    # The first week has only one day of data, so there is no history to train on.
    timestamps = [NOON, NOON + dt.timedelta(days=4), NOON + dt.timedelta(days=5)]
    arrivals = [
        (i, 1, timestamps[i // 30], *iris_row)
        for i, iris_row in enumerate(make_iris_rows(90))
    ]
    workspace = make_workspace({"arrivals": arrivals}, scoring_stage="Production")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_before_journal_write(patch, "validate")
        releases.run_lifecycle(workspace)
    first_week, second_week = releases.run_lifecycle(workspace).collect()
    assert (
        first_week.n_arrivals,
        first_week.validation,
        first_week.scored_date,
        first_week.n_scored,
    ) == (30, "skipped", day(1), 0)
    assert (
        second_week.period_start,
        second_week.n_arrivals,
        second_week.validation,
    ) == (day(4), 60, "passed")
    assert (
        second_week.promoted_version,
        second_week.scored_version,
        second_week.scored_date,
        second_week.n_scored,
    ) == (1, 1, day(6), 30)
    assert (
        get_stages_by_version(workspace) == {1: "Production"}
        and workspace.read("raw_data").count() == 90
    )


def test_open_period_is_reprocessed_only_when_new_rows_arrive(
    make_workspace, frame, monkeypatch
):
    arrivals = [
        (i, 1, NOON + dt.timedelta(days=3 + i // 30), *iris_row)
        for i, iris_row in enumerate(make_iris_rows(90))
    ]
    workspace = make_workspace({"arrivals": arrivals[:30]})
    (initial_result,) = releases.run_lifecycle(workspace).collect()
    assert (
        initial_result.n_arrivals,
        initial_result.validation,
        initial_result.scored_date,
    ) == (30, "skipped", day(4))

    workspace.table("arrivals").append(frame(SCHEMAS["arrivals"], arrivals[20:]))
    (updated_result,) = releases.run_lifecycle(workspace).collect()
    assert (
        updated_result.n_arrivals,
        updated_result.validation,
        updated_result.scored_date,
    ) == (90, "passed", day(6))
    monkeypatch.setattr(releases, "train_model", stop)
    assert releases.run_lifecycle(workspace).collect() == [
        updated_result
    ] and get_stages_by_version(workspace) == {1: "Production"}
