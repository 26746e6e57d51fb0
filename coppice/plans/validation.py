"""Validation: evaluate unstaged model versions and move those that meet the accuracy threshold to Staging.

A version below the threshold is tagged as failed and keeps its current stage; no exception is raised.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.models.scoring import predict_with_stored_trees
from coppice.operators import metrics
from coppice.operators.keys import join_by_group
from coppice.operators.runs import TEST_ACCURACY, artifact, best_runs, metric, tag
from coppice.operators.snapshots import (
    SNAPSHOT_REF_COLUMNS,
    key_by_snapshot_ref,
    with_snapshot_refs,
)
from coppice.operators.versions import (
    STAGING,
    UNSTAGED,
    VERSION_KEY,
    apply_validation_gate,
    get_latest_in_stage,
)
from coppice.problem import Problem
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from coppice.stores.registry import ModelVersion
from coppice.support.bounded import collect_bounded, create_local_df
from coppice.support.scratch import materialize
from coppice.workspace import Workspace

logger = logging.getLogger(__name__)

CONFUSION_MATRIX_SCHEMA = (
    "true_class string, predicted_class string, n bigint, share double"
)
CONFUSION_MATRIX_TABLE = "confusion_matrices"


@dataclass(frozen=True)
class Evaluation:
    """Test set results for a run's model. ``cells`` is its confusion matrix, in ``CONFUSION_MATRIX_SCHEMA``."""

    run_id: str | None
    cells: list[tuple]
    n: int
    n_correct: int

    @property
    def accuracy(self) -> float:
        return self.n_correct / self.n


@dataclass(frozen=True)
class ValidationResult:
    model: ModelVersion
    evaluation: Evaluation
    passed: bool

    @property
    def validation(self) -> str:
        return "passed" if self.passed else "failed"

    @property
    def stage(self) -> str:
        return STAGING if self.passed else UNSTAGED


def current_test_set(workspace: Workspace) -> DataFrame:
    return workspace.snapshots.latest(workspace.config.test_dataset)


def evaluate(
    workspace: Workspace,
    run_id: str | None,
    source: str | None,
    test_df: DataFrame,
    problem: Problem = PROBLEM,
) -> Evaluation | None:
    """Evaluate a stored model and save its run's confusion matrix. Return ``None`` without trees or valid rows."""
    models = workspace.models.of(problem)
    valid_df = test_df.where(problem.is_usable())
    counts = collect_bounded(
        metrics.confusion_counts(models.predict(valid_df, source), problem), "cells"
    )
    # A custom model may predict an unknown class. This counts as incorrect but has no confusion matrix cell.
    n_tested = (
        valid_df.count()
        if models.card(source).python_model
        else sum(cell.n for cell in counts)
    )
    if not n_tested:
        return None
    cells = [
        (problem.classes[actual], problem.classes[predicted], n, share)
        for actual, predicted, n, share in counts
    ]
    schema = f"run_id string, source string, {CONFUSION_MATRIX_SCHEMA}"
    matrix_df = create_local_df(
        workspace.spark, [(run_id, source, *cell) for cell in cells], schema
    )
    workspace.table(CONFUSION_MATRIX_TABLE).append(matrix_df.coalesce(1))
    n_correct = sum(
        cell.n for cell in counts if cell.true_class == cell.predicted_class
    )
    return Evaluation(run_id, cells, n_tested, n_correct)


def validate_model(
    workspace: Workspace, model: ModelVersion, test_df: DataFrame
) -> ValidationResult | None:
    """Validate a version against the accuracy threshold and record the result. No-op if it cannot be evaluated."""
    evaluation = evaluate(workspace, model.run_id, model.source, test_df)
    if evaluation is None:
        logger.warning("%s has no trees, or no test row is usable", model)
        return None
    result = ValidationResult(
        model, evaluation, evaluation.accuracy >= workspace.config.min_accuracy
    )
    if model.run_id is not None:
        log_entries = {
            metric(TEST_ACCURACY): evaluation.accuracy,
            tag("validation"): result.validation,
            artifact("confusion_matrix"): workspace.path(CONFUSION_MATRIX_TABLE),
        }
        workspace.runs.log(model.run_id, log_entries)
    if result.passed:
        workspace.registry.move(model, STAGING)
    logger.info(
        "%s %s with accuracy %.4f", model, result.validation, evaluation.accuracy
    )
    return result


def validate_newest(workspace: Workspace) -> ValidationResult | None:
    """Validate the configured model's latest unstaged version on the current test set."""
    model = workspace.registry.latest(workspace.config.model_name, UNSTAGED)
    return model and validate_model(workspace, model, current_test_set(workspace))


def evaluate_best_run(
    workspace: Workspace, metric_key: str = "accuracy"
) -> Evaluation | None:
    """Evaluate the model from the configured experiment's best run on the current test set."""
    run_log = workspace.runs.read().where(
        col("experiment") == workspace.config.experiment
    )
    best_run = best_runs(run_log, metric_key).first()
    return best_run and evaluate(
        workspace, best_run.run_id, best_run.source, current_test_set(workspace)
    )


def validate_every_model(workspace: Workspace) -> DataFrame:
    """Validate each model's latest unstaged version on the test snapshot pinned by its run.

    Each (forest, snapshot) combination is scored once, even if several versions share it.
    """
    eval_key = [*SNAPSHOT_REF_COLUMNS, "source"]
    candidates = get_latest_in_stage(workspace.registry.staged(), UNSTAGED)
    candidates = materialize(
        with_snapshot_refs(candidates, workspace.runs.read(), "test"), "candidates"
    )
    valid_df = key_by_snapshot_ref(workspace.read("dataset_snapshots")).where(
        PROBLEM.is_usable()
    )
    test_df = valid_df.join(
        candidates.select(*eval_key).distinct(), [*SNAPSHOT_REF_COLUMNS]
    )
    trees = workspace.read("forest_trees").join(
        candidates.select("source").distinct(), "source", "semi"
    )
    metrics_df = metrics.accuracy(
        predict_with_stored_trees(test_df, trees, col("source"), PROBLEM),
        PROBLEM,
        eval_key,
    )
    return _record_validation_results(
        workspace, join_by_group(candidates, metrics_df, eval_key, "left")
    )


def validate_from_stored_scores(workspace: Workspace) -> DataFrame:
    """Validate every unstaged version using its stored predictions in ``holdout_scores``."""
    unstaged_df = (
        workspace.registry.staged()
        .where(col("stage") == UNSTAGED)
        .select(*VERSION_KEY, "run_id")
    )
    metrics_df = metrics.accuracy(
        workspace.read("holdout_scores"), PROBLEM, VERSION_KEY
    )
    return _record_validation_results(
        workspace, unstaged_df.join(metrics_df, [*VERSION_KEY], "left")
    )


def _record_validation_results(
    workspace: Workspace, metrics_df: DataFrame
) -> DataFrame:
    metrics_df = metrics_df.select(*VERSION_KEY, "run_id", "n", "accuracy")
    results_df = materialize(
        apply_validation_gate(metrics_df, workspace.config.min_accuracy), "verdicts"
    )
    columns_by_field = {
        metric(TEST_ACCURACY): "accuracy",
        tag("validation"): "validation",
    }
    workspace.runs.log_columns(results_df.where("n > 0"), columns_by_field)
    workspace.registry.move_all(results_df.where(col("stage") == STAGING), STAGING)
    return results_df.drop("run_id")
