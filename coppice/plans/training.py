"""Training: tune a forest on labelled history, then save and register it with its data lineage."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.config import Config
from coppice.models.custom import PythonModel
from coppice.models.forest import Forest
from coppice.models.growing import ForestSettings
from coppice.models.scoring import predict
from coppice.models.training import GridSearchResult, run_grid_search
from coppice.operators import metrics
from coppice.operators.classes import compute_class_weights, class_sizes
from coppice.operators.keys import ROW_KEY, with_row_keys
from coppice.operators.labelling import is_on_latest_date
from coppice.operators.lookups import build_training_set
from coppice.operators.runs import (
    LogField,
    artifact,
    fold_score_metric,
    metric,
    param,
    tag,
)
from coppice.operators.signatures import get_signature
from coppice.operators.splits import holdout_split, two_way_split
from coppice.plans.datasets import write_splits
from coppice.problem import Problem
from coppice.schemas import FEATURES, MEASUREMENTS
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from coppice.stores.models import ModelCard
from coppice.stores.registry import ModelVersion
from coppice.support.bounded import collect_bounded
from coppice.support.scratch import materialize
from coppice.workspace import SCALED_FEATURES, Workspace

logger = logging.getLogger(__name__)

LOGGED_SETTINGS = ("split_seed", "model_seed", "n_folds", "balance_classes")


@dataclass(frozen=True)
class TrainingRun:
    """A completed training run. ``rows`` holds the valid labelled rows with their keys and ``split`` column."""

    model: ModelVersion
    settings: ForestSettings
    metrics: dict[str, float]
    rows: DataFrame


def train_model(workspace: Workspace, run_id: str | None = None) -> TrainingRun:
    """Run automated training: tune on the configured fraction of history and hold out the rest for validation."""
    config = workspace.config
    return _train(
        workspace,
        lambda df: two_way_split(df, [ROW_KEY], config.train_share, config.split_seed),
        run_id,
    )


def train_with_holdout(workspace: Workspace) -> TrainingRun:
    """Run manual training. Model and snapshot names get a ``_manual`` suffix so that releases ignore them."""
    name_fields = ("model_name", "train_dataset", "test_dataset")
    overrides = {
        field: f"{getattr(workspace.config, field)}_manual" for field in name_fields
    }
    config = replace(workspace.config, run_type="manual run", **overrides)
    return _train(
        replace(workspace, config=config),
        lambda df: holdout_split(
            df, [ROW_KEY], config.holdout_share, config.split_seed
        ),
    )


def split_history(workspace: Workspace) -> None:
    """Split labelled history, including invalid rows, into the ``history/train`` and ``history/test`` tables."""
    config = workspace.config
    split_df = two_way_split(
        _load_training_history(workspace),
        [ROW_KEY],
        config.train_share,
        config.split_seed,
    )
    write_splits(workspace, split_df.drop(ROW_KEY), ("train", "test"), folder="history")


def save_forest(workspace: Workspace, forest: Forest, train_df: DataFrame) -> str:
    """Save a forest with its signature and feature lookups, and return its source."""
    return workspace.models.save(
        forest, ModelCard(get_signature(train_df, FEATURES), [SCALED_FEATURES])
    )


def register_python_model(
    workspace: Workspace, model: PythonModel, run_id: str | None = None
) -> ModelVersion:
    """Register a custom model over the features as the next version, to be validated and scored like a forest."""
    config = workspace.config
    run_id = run_id or new_run_id()
    signature = get_signature(workspace.features.read(), FEATURES)
    source = workspace.models.save_python(
        model, ModelCard(signature, [SCALED_FEATURES])
    )
    tags = {
        tag("type"): "imported model",
        tag("branch"): config.branch,
        tag("model_name"): config.model_name,
    }
    workspace.runs.log(run_id, tags | {artifact("model"): source})
    return workspace.registry.register(config.model_name, run_id, source, signature)


def new_run_id() -> str:
    return uuid4().hex


def tune(config: Config, df: DataFrame, problem: Problem) -> GridSearchResult:
    """Run the configured grid search, with its folds, seed and class weights. Expects valid rows with row keys."""
    weights = (
        compute_class_weights(class_sizes(df, problem))
        if config.balance_classes
        else None
    )
    return run_grid_search(
        df, problem, config.grid, config.n_folds, config.model_seed, weights
    )


def build_search_log_entries(
    config: Config, search: GridSearchResult
) -> dict[LogField, object]:
    """Build the log entries common to all tuning runs: best hyperparameters, fold scores, run type and branch."""
    params = asdict(search.candidates[search.best]) | {
        name: getattr(config, name) for name in LOGGED_SETTINGS
    }
    return {
        **{param(key): value for key, value in params.items()},
        **_fold_scores(search),
        tag("type"): config.run_type,
        tag("branch"): config.branch,
    }


def _train(
    workspace: Workspace,
    split_fn: Callable[[DataFrame], DataFrame],
    run_id: str | None = None,
) -> TrainingRun:
    config = workspace.config
    run_id = run_id or new_run_id()
    feature_version = workspace.features.storage.latest_version()
    history_df = _load_training_history(workspace, feature_version)
    split_df = split_fn(history_df.where(PROBLEM.is_usable()))
    train_df, test_df = (
        split_df.where(col("split") == split_name) for split_name in ("train", "test")
    )

    search = tune(config, train_df, PROBLEM)
    forest = search.forests[search.best]
    best_params = search.candidates[search.best]
    run_metrics = {
        "n_unusable": history_df.where(~PROBLEM.is_usable()).count(),
        "cv_accuracy": search.mean_accuracies[search.best],
        **_compute_metrics(split_df, forest),
    }

    source = save_forest(workspace, forest, train_df)
    tags = {"model_name": config.model_name} | _save_dataset_snapshots(
        workspace, train_df, test_df, feature_version
    )
    workspace.runs.log(
        run_id,
        {
            **build_search_log_entries(config, search),
            **{metric(key): value for key, value in run_metrics.items()},
            **{tag(key): value for key, value in tags.items()},
            artifact("model"): source,
        },
    )
    # Register last, so that everything a version references exists before the version does.
    model = workspace.registry.register(
        config.model_name, run_id, source, get_signature(train_df, FEATURES)
    )
    logger.info("Registered %s with %s: %s", model, best_params, run_metrics)
    return TrainingRun(model, best_params, run_metrics, split_df.drop(ROW_KEY))


def _save_dataset_snapshots(
    workspace: Workspace,
    train_df: DataFrame,
    test_df: DataFrame,
    feature_version: int | None,
) -> dict:
    """Write new train and test snapshots, and return the lineage tags linking a run to them and their sources."""
    config = workspace.config
    return {
        "train_dataset_version": workspace.snapshots.write(
            config.train_dataset, train_df
        ),
        "test_dataset_version": workspace.snapshots.write(config.test_dataset, test_df),
        "fs_table_version": feature_version,
        "train_dataset_path": config.train_dataset,
        "test_dataset_path": config.test_dataset,
        "raw_data_path": workspace.table("raw_data").location(),
        "raw_labels_path": workspace.table("raw_labels").location(),
    }


def _load_training_history(
    workspace: Workspace, feature_version: int | None = None
) -> DataFrame:
    """Load labelled rows with their features and row keys, excluding the latest day.

    Rows are materialized before computing the latest date, so observations and labels are joined only once.
    """
    labelled_data = workspace.labelled()
    labelled_df = build_training_set(
        labelled_data.pairs(),
        [SCALED_FEATURES],
        lambda name: workspace.table(name).read(feature_version),
        label=PROBLEM.label,
        exclude=MEASUREMENTS,
        hot=labelled_data.hot,
    )
    labelled_df = with_row_keys(labelled_df)
    return labelled_df.where(~is_on_latest_date(labelled_df)).drop("date")


def _fold_scores(search: GridSearchResult) -> dict[LogField, float]:
    return {
        fold_score_metric(candidate, fold): accuracy
        for candidate, accuracies in enumerate(search.fold_accuracies)
        for fold, accuracy in enumerate(accuracies)
    }


def _compute_metrics(split_df: DataFrame, forest: Forest) -> dict[str, float]:
    """Compute the split sizes, the forest's training metrics, and its ``accuracy`` on the test split."""
    scored_df = predict(split_df, forest, PROBLEM)
    scored_df = materialize(
        scored_df.select("split", PROBLEM.label, "probability", "prediction"), "scored"
    )
    metrics_df = metrics.weighted_scores(scored_df, PROBLEM, ["split"])
    metrics_by_split = {
        row["split"]: row for row in collect_bounded(metrics_df, "parts", 2)
    }
    train_metrics = metrics_by_split["train"]
    test_metrics = metrics_by_split.get("test")
    return {
        "n_train": train_metrics.n,
        "n_test": test_metrics.n if test_metrics else 0,
        # Recall weighted by class size equals accuracy.
        "accuracy": test_metrics and test_metrics.weighted_recall,
        "training_accuracy": train_metrics.weighted_recall,
        "training_precision": train_metrics.weighted_precision,
        "training_recall": train_metrics.weighted_recall,
        "training_f1": train_metrics.weighted_f1,
        "training_log_loss": metrics.cross_entropy(
            scored_df.where("split = 'train'"), PROBLEM
        )
        .first()
        .log_loss,
    }
