"""Queries for random forest training and hyperparameter tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from coppice.models.growing import ForestSettings
from coppice.models.training import (
    fit_forest,
    predict_out_of_bag,
    run_grid_search,
    training_rows,
)
from coppice.operators.classes import compute_class_weights, class_sizes
from coppice.operators.metrics import accuracy
from coppice.plans.backtests import backtest_weekly_retraining
from coppice.plans.training import save_forest, train_model, train_with_holdout
from coppice.plans.validation import current_test_set
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from coppice.support.bounded import create_local_df
from coppice.workspace import Workspace

HISTORY_TABLES = ("raw_data", "raw_labels", "feature_store")
SETTINGS_COLUMNS = "criterion string, max_depth int, n_estimators int"


def _get_tuned_params(params: ForestSettings) -> dict:
    return {
        name: getattr(params, name)
        for name in ("criterion", "max_depth", "n_estimators")
    }


def _current_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, DataFrame]:
    workspace = Workspace.trial(spark, data_dir, "dataset_snapshots")
    return workspace, training_rows(
        workspace.snapshots.latest(workspace.config.train_dataset), PROBLEM
    )


def _predict_current_test_set(workspace: Workspace, model_source: str) -> DataFrame:
    return workspace.models.predict(
        current_test_set(workspace).where(PROBLEM.is_usable()), model_source
    )


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training and return each valid labelled row with its split and the registered model's prediction."""
    workspace = Workspace.trial(spark, data_dir, *HISTORY_TABLES, "model_versions")
    run = train_model(workspace)
    scored = workspace.models.predict(run.rows, run.model.source).drop("probability")
    param_cols = {
        name: lit(value) for name, value in _get_tuned_params(run.settings).items()
    }
    return scored.withColumns(
        {**param_cols, "version": lit(run.model.version).cast("bigint")}
    )


def holdout_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run manual holdout training and return one row with the split sizes, best hyperparameters and accuracies."""
    run = train_with_holdout(Workspace.trial(spark, data_dir, *HISTORY_TABLES))
    n_train, n_test, cv_accuracy, test_accuracy = map(
        run.metrics.get, ("n_train", "n_test", "cv_accuracy", "accuracy")
    )
    return create_local_df(
        spark,
        [
            (
                n_train,
                n_test,
                *_get_tuned_params(run.settings).values(),
                cv_accuracy,
                test_accuracy,
            )
        ],
        f"n_train bigint, n_test bigint, {SETTINGS_COLUMNS}, cv_accuracy double, test_accuracy double",
    )


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forest on the current training set, then reload it and score the test set."""
    workspace, train_df = _current_training_set(spark, data_dir)
    forest = fit_forest(
        train_df, PROBLEM, ForestSettings(), workspace.config.model_seed
    )
    scored = _predict_current_test_set(
        workspace, save_forest(workspace, forest, train_df)
    )
    probability_cols = (
        col("probability")[class_id].alias(f"p{class_id}")
        for class_id in PROBLEM.class_ids
    )
    return scored.select(
        *PROBLEM.features, PROBLEM.label, *probability_cols, "prediction"
    )


def balanced_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forest with balanced class weights, and return its per-class recall on the test set."""
    workspace, train_df = _current_training_set(spark, data_dir)
    counts = class_sizes(train_df, PROBLEM)
    weights = compute_class_weights(counts)
    forest = fit_forest(
        train_df, PROBLEM, ForestSettings(), workspace.config.model_seed, weights
    )
    metrics = accuracy(
        _predict_current_test_set(workspace, save_forest(workspace, forest, train_df)),
        PROBLEM,
        ["target"],
    )
    class_stats = create_local_df(
        spark,
        [(float(c), counts[c], weights[c]) for c in counts],
        "target double, n_train bigint, weight double",
    )
    return class_stats.join(metrics, "target", "left").select(
        "target",
        "n_train",
        zeroifnull("n").alias("n_test"),
        "weight",
        zeroifnull("n_correct").alias("n_correct"),
        col("accuracy").alias("recall"),
    )


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the configured grid on the current training set, save the best model and return all candidates."""
    workspace, train_df = _current_training_set(spark, data_dir)
    config = workspace.config
    search = run_grid_search(
        train_df, PROBLEM, config.grid, config.n_folds, config.model_seed
    )
    save_forest(workspace, search.forests[search.best], train_df)
    trials = enumerate(
        zip(search.candidates, search.fold_accuracies, search.mean_accuracies)
    )
    results = [
        (
            i,
            *_get_tuned_params(params).values(),
            search.n_rows,
            fold_accuracies,
            mean_accuracy,
            i == search.best,
        )
        for i, (params, fold_accuracies, mean_accuracy) in trials
    ]
    metrics_ddl = "n_rows bigint, fold_accuracies array<double>, mean_accuracy double, is_best boolean"
    return create_local_df(
        spark, results, f"candidate int, {SETTINGS_COLUMNS}, {metrics_ddl}"
    )


def oob_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-bag predictions for the current training set, to estimate accuracy without a test set."""
    workspace, train_df = _current_training_set(spark, data_dir)
    seed = workspace.config.model_seed
    return predict_out_of_bag(
        train_df,
        PROBLEM,
        fit_forest(train_df, PROBLEM, ForestSettings(n_estimators=30), seed),
        seed,
    )


def weekly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly accuracy of a forest retrained every Monday."""
    return backtest_weekly_retraining(Workspace.trial(spark, data_dir, *HISTORY_TABLES))
