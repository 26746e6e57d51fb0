import pytest

from coppice.config import Config
from coppice.operators import runs
from coppice.operators.runs import metric, tag
from coppice.operators.signatures import check_signatures
from coppice.plans import promotion
from coppice.schemas import SCHEMAS
from tests.building import EXPERIMENT, INF, MODEL, NAN, stage_event, log, version
from tests.comparing import assert_rows_equal


@pytest.fixture
def run_log(frame):
    return lambda *entries: frame(SCHEMAS["run_log"], log(*entries)[::-1] * 2)


def test_best_runs_ranks_by_current_finite_metric_then_recency(run_log):
    log_df = run_log(
        ("older", "metric", "score", 0.7),
        ("newer", "metric", "score", 0.7),
        ("withdrawn", "metric", "score", 0.9),
        ("withdrawn", "metric", "score", None),
        ("broken", "metric", "score", NAN),
        ("endless", "metric", "score", INF),
        ("other", "metric", "Score", 1.0),
        ("other", "tag", "score", "1.0"),
        ("older", "tag", "note", "logged last"),
    )
    assert_rows_equal(
        runs.best_runs(log_df, "score"), [(EXPERIMENT, "newer", 0.7, None, 6)]
    )


def test_peer_comparison_excludes_the_run_itself(run_log):
    run_accuracies = [
        ("a", "main", 0.9),
        ("b", "main", 0.87),
        ("c", "tie", 0.5),
        ("d", "tie", 0.5),
        ("e", "alone", 0.1),
    ]
    entries = [
        (run_id, *entry)
        for run_id, branch, accuracy in run_accuracies
        for entry in [
            ("tag", "type", "CI run"),
            ("tag", "branch", branch),
            ("metric", "accuracy", accuracy),
        ]
    ]
    assert_rows_equal(
        runs.compare_with_peers(run_log(*entries), 0.02).select(
            "run_id", "best_peer_accuracy", "passed"
        ),
        [
            ("a", 0.87, True),
            ("b", 0.9, False),
            ("c", 0.5, True),
            ("d", 0.5, True),
            ("e", None, True),
        ],
    )


def test_best_candidates_requires_all_folds_and_breaks_ties_by_lowest_index(run_log):
    scores = {0: [1.0, NAN], 1: [0.1, 0.7], 2: [0.4, 0.4 + 1e-12], 3: [1.0]}
    entries = [
        ("r", "metric", f"cv_{c}_{f}", x)
        for c, fold_scores in scores.items()
        for f, x in enumerate(fold_scores)
    ]
    entries += [("r", "metric", "cv_x_0", 1.0), ("r", "tag", "cv_3_1", "1")]
    assert_rows_equal(
        runs.best_candidates(run_log(*entries), n_folds=2), [("r", 2, 1, 0.4)]
    )


def test_best_candidates_parses_multi_digit_indices_and_ignores_malformed_keys(run_log):
    entries = [
        ("r", "metric", f"cv_{c}_{f}", c / 20) for c in range(12) for f in range(5)
    ]
    malformed = [
        ("r", "metric", key, 1.0)
        for f in range(5)
        for key in (f"cv_012_{f}", f"cv_13_{f}\n")
    ]
    assert_rows_equal(
        runs.best_candidates(run_log(*entries, *malformed)), [("r", 12, 11, 0.55)]
    )


def test_latest_returns_highest_version_with_optional_stage_filter(make_workspace):
    events = [
        stage_event(2, 9, "Production"),
        stage_event(1, 9, "Staging"),
        stage_event(3, 11, "Production"),
    ]
    registry = make_workspace(
        {"model_versions": [version(9), version(10)], "stage_events": events}
    ).registry
    assert registry.latest(MODEL).version == 10
    assert registry.latest(MODEL, "Production").version == 9
    assert (
        registry.latest(MODEL, "Staging") is None
        and registry.latest(MODEL.upper()) is None
    )
    with pytest.raises(ValueError, match="stage"):
        registry.latest(MODEL, "production")


def test_new_version_does_not_inherit_stage_of_deleted_version(make_workspace):
    registry = make_workspace(
        {"stage_events": [stage_event(5, 1, "Production")]}
    ).registry
    model = registry.register(MODEL, "run", "good", [("x", "double")])
    assert model.version == 1 and registry.stage_of(model) == "None"


def test_finished_runs_are_registered_once_in_start_order(make_workspace):
    model_names = {
        "z": MODEL,
        "a": MODEL,
        "new": "other",
        "known": MODEL,
        "crashed": MODEL,
    }
    entries = [
        (run_id, "tag", "model_name", name) for run_id, name in model_names.items()
    ]
    entries += [
        (run_id, "artifact", "model", "good") for run_id in ("known", "new", "a", "z")
    ]
    workspace = make_workspace(
        {
            "run_log": log(*entries),
            "model_versions": [version(1), version(4, run_id="known")],
        }
    )
    registered_df = promotion.register_finished_runs(workspace).select(
        "name", "version", "run_id"
    )
    assert_rows_equal(
        registered_df, [(MODEL, 5, "z"), (MODEL, 6, "a"), ("other", 1, "new")]
    )
    assert promotion.register_finished_runs(workspace).isEmpty()


def test_logging_overrides_earlier_value_and_preserves_experiment(make_workspace):
    entries = [
        ("r", "tag", "type", "CI run"),
        ("r", "tag", "branch", "main"),
        ("r", "metric", "accuracy", 0.5),
    ]
    workspace = make_workspace({"run_log": log(*entries, experiment="elsewhere")})
    workspace.runs.log("r", {metric("accuracy"): 0.9})
    promotion.compare_automated_runs(workspace)
    current = workspace.runs.current(
        "r", accuracy=metric("accuracy"), verdict=tag("comparison"), note=tag("note")
    )
    assert current == {"accuracy": 0.9, "verdict": "passed", "note": None}
    rows = workspace.runs.read().collect()
    assert {row.experiment for row in rows} == {"elsewhere"} and len(
        {row.seq for row in rows}
    ) == 5


def test_pinned_snapshot_requires_exact_version_string(make_workspace):
    pinned_versions = {"exact": "7", "padded": "07", "huge": "9" * 19}
    entries = [
        (run_id, "tag", "train_dataset_version", version_str)
        for run_id, version_str in pinned_versions.items()
    ]
    entries += [
        (run_id, "tag", "train_dataset_path", Config.train_dataset)
        for run_id in pinned_versions
    ]
    snapshots = [
        (Config.train_dataset, dataset_version, 1.0, 1.0, 1.0, 1.0, 0.0)
        for dataset_version in (7, 8, 8)
    ]
    workspace = make_workspace(
        {"run_log": log(*entries), "dataset_snapshots": snapshots}
    )
    row_counts = [
        len(workspace.snapshots.pinned(workspace.runs, run_id, "train").collect())
        for run_id in (*pinned_versions, None)
    ]
    assert row_counts == [1, 0, 0, 0]


def test_check_signatures_reports_first_violation_per_entry(frame):
    signature = [
        ("a", "double"),
        ("A", "double"),
        (None, None),
        ("a", None),
        ("b", "float"),
        ("b", "double"),
    ]
    versions_df = frame(
        SCHEMAS["model_versions"], [(*version(1)[:-1], signature), version(2)]
    )
    result_df = check_signatures(
        versions_df, frame("a double, b double", [(1.0, NAN), (2.0, None)])
    )
    assert [(row.status, row.n_bad) for row in sorted(result_df.collect())] == [
        ("ok", 0),
        ("missing_column", None),
        ("missing_column", None),
        ("wrong_type", 0),
        ("wrong_type", 2),
        ("bad_values", 2),
    ]
