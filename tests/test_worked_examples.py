"""Test reports against hand-computed results on small synthetic datasets with nulls, duplicates and ties."""

import pytest

from coppice.config import Config
from coppice.plans import validation
from coppice.queries import drift, evaluation, features, labels, scoring, tracking
from coppice.schemas import FEATURES, SCHEMAS
from tests.building import (
    EXPERIMENT,
    INF,
    MODEL,
    NAN,
    TREES,
    day,
    stage_event,
    feature_row,
    log,
    observation,
    version,
    write_table,
)
from tests.comparing import assert_rows_equal

# The "good" forest predicts class 0 for a feature value of 1, class 1 for 8 and class 2 for 12.
OBSERVATION_TABLES = {
    "raw_data": [
        *[observation("a", day(1))] * 2,
        observation("b", day(1)),
        observation("c", day(2)),
        observation("d", None),
        observation("e", day(2)),
        observation(None, day(2)),
    ],
    "raw_labels": [
        ("a", 0, 0),
        ("a", 0, 0),
        ("b", 0, 1),
        ("b", 0, 2),
        ("c", 0, 0),
        ("d", 0, None),
        (None, 0, 3),
    ],
    "feature_store": [
        feature_row("a", day(1), 1.0),
        feature_row("b", None, 8.0),
        feature_row("c", day(2), NAN),
        feature_row("d", day(2), 12.0),
    ],
    "model_versions": [version(1), version(2, "poor")],
    "stage_events": [stage_event(1, 1, "Production"), stage_event(2, 2, "Staging")],
    "forest_trees": TREES,
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given tables and runs a query on them; all other tables are empty."""

    def run_query(query, **tables):
        for name in SCHEMAS:
            write_table(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        return query(spark, str(tmp_path))

    return run_query


def make_snapshot_rows(path, dataset_version, values, target=0.0):
    return [
        (path, dataset_version, value, value, value, value, target) for value in values
    ]


def make_dataset_tags(run_id, dataset, path, dataset_version):
    return (run_id, "tag", f"{dataset}_dataset_path", path), (
        run_id,
        "tag",
        f"{dataset}_dataset_version",
        dataset_version,
    )


def test_coverage_counts_observations_without_join_fanout(report):
    expected = [(day(1), 3, 3, 1, 3, 3), (day(2), 3, 1, 0, 1, 0), (None, 1, 1, 0, 1, 0)]
    assert_rows_equal(
        report(labels.label_feature_coverage, **OBSERVATION_TABLES), expected
    )


def test_class_counts_include_null_and_unknown_targets(report):
    known = [
        (0, "setosa", 3, 3 / 7),
        (1, "versicolor", 1, 1 / 7),
        (2, "virginica", 1, 1 / 7),
    ]
    assert_rows_equal(
        report(labels.class_counts, **OBSERVATION_TABLES),
        [*known, (3, None, 1, 1 / 7), (None, None, 1, 1 / 7)],
    )


def test_balanced_weights_count_only_known_classes(report):
    weights_df = report(labels.balanced_weights, **OBSERVATION_TABLES).select(
        "target", "weight"
    )
    assert_rows_equal(
        weights_df, [(0, 5 / 9)] * 3 + [(1, 5 / 3), (2, 5 / 3), (3, None), (None, None)]
    )


def test_shadow_scoring_counts_duplicates_and_excludes_unscorable_rows(report):
    expected = [
        (day(1), 0.0, 0.0, 2, 2 / 3),
        (day(1), 1.0, 0.0, 1, 1 / 3),
        (None, 2.0, 0.0, 1, 1.0),
    ]
    assert_rows_equal(report(scoring.shadow_scoring, **OBSERVATION_TABLES), expected)


def test_daily_backtest_fans_out_duplicates_and_has_null_result_without_scores(report):
    expected = [
        (day(1), 6, 6, 5, 5 / 6, True),
        (day(2), 1, 0, 0, None, None),
        (None, 1, 0, 0, None, None),
    ]
    assert_rows_equal(
        report(scoring.daily_accuracy_backtest, **OBSERVATION_TABLES), expected
    )


def test_key_violations_report_first_matching_violation(report):
    duplicates = [
        observation("repeat", None, NAN),
        observation("conflict", day(1)),
        observation(None, day(1)),
    ] * 2
    other_rows = [
        observation("conflict", day(1), None),
        observation("fine", day(1)),
        observation("x", None, hour=None),
    ]
    expected = [
        ("repeat", 0, "repeat", 2, 1),
        ("conflict", 0, "conflict", 3, 2),
        (None, 0, "null_key", 2, 1),
        ("x", None, "null_key", 1, 1),
    ]
    assert_rows_equal(
        report(features.feature_key_violations, raw_data=duplicates + other_rows),
        expected,
    )


def test_feature_history_has_one_version_per_week_with_non_null_keys(report):
    key_dates = [
        ("old", day(4)),
        ("new", day(4)),
        ("new", day(10)),
        ("new", day(18)),
        ("undated", None),
        (None, day(11)),
    ]
    tables = {
        "raw_data": [observation(*row) for row in key_dates],
        "feature_store": [feature_row("old", None)],
    }
    expected = [
        (0, None, 1, 0, 1, False),
        (1, day(4), 1, 1, 2, False),
        (2, day(18), 0, 1, 2, True),
    ]
    assert_rows_equal(report(features.feature_table_history, **tables), expected)


def test_snapshot_drift_compares_with_previous_retained_version(report):
    rows = [
        *make_snapshot_rows("p", 1, [0, 2, None]),
        *make_snapshot_rows("p", 4, [3, 3, INF]),
        *make_snapshot_rows("p", 5, [NAN]),
    ]
    drift_df = report(
        drift.snapshot_drift,
        dataset_snapshots=rows + make_snapshot_rows("alone", 2, [1]),
    )
    expected = [(4, 1, 2, 2, 2.0, 2.0, True), (5, 4, 2, 0, None, None, None)]
    assert_rows_equal(
        drift_df,
        [
            ("p", dataset_version, feature, *rest)
            for dataset_version, *rest in expected
            for feature in FEATURES
        ],
    )


def test_production_drift_compares_each_model_with_its_training_snapshot(report):
    run_ids = {"same": "r0", "twin": "r0", "moved": "r1", "untracked": None}
    drift_df = report(
        drift.production_model_drift,
        model_versions=[
            version(1, run_id=run_id, name=name) for name, run_id in run_ids.items()
        ]
        + [version(1, run_id="r0")],
        stage_events=[
            stage_event(seq, 1, "Production", name) for seq, name in enumerate(run_ids)
        ],
        run_log=log(
            *make_dataset_tags("r0", "train", "p", "0"),
            *make_dataset_tags("r1", "train", "p", "1"),
        ),
        dataset_snapshots=make_snapshot_rows("p", 0, [1] * 10)
        + make_snapshot_rows("p", 1, [9] * 10),
        feature_store=[
            feature_row(f"k{i}", day(2) if i < 10 else day(1), 1 if i < 10 else 9)
            for i in range(99)
        ],
    )
    no_drift_rows = [(name, 1, 4, 0, False) for name in ("same", "twin")]
    assert_rows_equal(
        drift_df,
        [*no_drift_rows, ("moved", 1, 4, 4, True), ("untracked", 1, 0, 0, None)],
    )


def test_lineage_distinguishes_current_outdated_missing_and_untracked_data(report):
    pinned_versions = [
        ("r1", "2"),
        ("r1", "7"),
        ("r2", "2"),
        ("r3", "07"),
        ("r4", "7"),
        ("r4", None),
    ]
    lineage_df = report(
        tracking.model_data_lineage,
        model_versions=[
            version(model_version, run_id=f"r{model_version}")
            for model_version in (1, 2, 3, 4)
        ]
        + [version(5)],
        run_log=log(
            *(
                entry
                for run_id, version_str in pinned_versions
                for entry in make_dataset_tags(run_id, "train", "p", version_str)
            )
        )
        * 2,
        dataset_snapshots=make_snapshot_rows("p", 2, [1, 1])
        + make_snapshot_rows("p", 7, [None]),
    )
    tracked = [
        (1, "p", "7", "current", 1, 0),
        (2, "p", "2", "outdated", 2, 1),
        (3, "p", "07", "missing", None, None),
    ]
    untracked = [
        (4, "p", None, "untracked", None, None),
        (5, None, None, "untracked", None, None),
    ]
    assert_rows_equal(lineage_df, [(MODEL, *row) for row in tracked + untracked])


def test_best_qualified_run_breaks_ties_by_recency(report):
    accuracies = {
        "first": 0.9,
        "tied": 0.9,
        "at_limit": 0.8,
        "low": 0.79,
        "nan": NAN,
        "none": None,
    }
    entries = [(run_id, "tag", "type", "CI run") for run_id in accuracies]
    entries += [
        (run_id, "metric", "accuracy", accuracy)
        for run_id, accuracy in accuracies.items()
    ]
    entries += [
        ("manual", "tag", "type", "ci run"),
        ("manual", "metric", "accuracy", 1.0),
    ]
    best_run_df = report(
        tracking.best_qualified_run,
        run_log=log(*entries, ("tied", "artifact", "model", "good")) * 2,
    )
    assert_rows_equal(best_run_df, [(EXPERIMENT, "tied", 0.9, "good", 3)])


def test_best_run_model_is_evaluated_on_valid_rows_of_latest_test_set(report):
    runs = [("r1", 0.9, "poor"), ("r2", 0.9, "good"), ("r3", NAN, "poor")]
    entries = [
        [(run_id, "metric", "Accuracy", x), (run_id, "artifact", "model", source)]
        for run_id, x, source in runs
    ]
    path = Config.test_dataset
    confusion_matrix_df = report(
        evaluation.best_run_evaluation_job,
        run_log=log(*sum(entries, [])),
        dataset_snapshots=make_snapshot_rows(path, 1, [12])
        + make_snapshot_rows(path, 2, [1, 6, 8, NAN])
        + make_snapshot_rows(path, 2, [1], None),
        forest_trees=TREES,
    )
    expected = [
        ("setosa", "setosa", 2, 2 / 3, "r2", 2 / 3),
        ("setosa", "versicolor", 1, 1 / 3, "r2", 2 / 3),
    ]
    assert confusion_matrix_df.count() == 9
    assert_rows_equal(confusion_matrix_df.where("n > 0"), expected)


def test_promotes_only_highest_staging_version_per_model(report):
    transitions = [
        (1, "Production"),
        (2, "Staging"),
        (10, "Staging"),
        (11, "Staging"),
        (11, "Archived"),
        (12, "Staging"),
    ]
    stages_df = report(
        tracking.promotion_job,
        model_versions=[*map(version, (1, 2, 10, 11)), version(1, name="other")],
        stage_events=[
            stage_event(seq, *transition) for seq, transition in enumerate(transitions)
        ]
        * 2,
    )
    unchanged = [
        (MODEL, 1, "Production"),
        (MODEL, 2, "Staging"),
        (MODEL, 11, "Archived"),
        ("other", 1, "None"),
    ]
    assert_rows_equal(
        stages_df,
        [(MODEL, 10, "Staging", "Production"), *((*row, row[2]) for row in unchanged)],
    )


@pytest.mark.parametrize(
    "validate",
    [validation.validate_from_stored_scores, validation.validate_every_model],
)
def test_validation_logs_accuracy_and_status_and_stages_passing_models(
    make_workspace, validate
):
    run_ids = {"good": "r1", "poor": "r2", "gone": "r3"}
    dataset_tags = log(
        *(
            entry
            for run_id in run_ids.values()
            for entry in make_dataset_tags(run_id, "test", "p", "0")
        )
    )
    scores = [("good", 1, 1.0, 1.0, None)] * 4 + [
        ("good", 1, 1.0, 0.0, None),
        ("poor", 1, 1.0, 0.0, None),
    ]
    workspace = make_workspace(
        {
            "model_versions": [
                version(1, name, run_id, name) for name, run_id in run_ids.items()
            ],
            "run_log": dataset_tags,
            "forest_trees": TREES,
            "dataset_snapshots": make_snapshot_rows(
                "p", 0, [8, 8, 8, 8, 1, NAN], target=1.0
            ),
            "holdout_scores": [*scores, ("gone", 1, 1.0, None, None)],
        }
    )
    validate(workspace)
    logged_df = workspace.runs.read().where(f"seq >= {len(dataset_tags)}")
    accuracies = [
        ("r1", "metric", "accuracy_TEST", None, 0.8),
        ("r2", "metric", "accuracy_TEST", None, 0.0),
    ]
    status_tags = [
        ("r1", "tag", "validation", "passed", None),
        ("r2", "tag", "validation", "failed", None),
    ]
    assert_rows_equal(
        logged_df.select("run_id", "kind", "key", "text_value", "metric_value"),
        accuracies + status_tags,
    )
    assert_rows_equal(
        workspace.read("stage_events").select("name", "version", "stage"),
        [("good", 1, "Staging")],
    )
