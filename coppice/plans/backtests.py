"""Backtests of registered or retrained models on historical data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from coppice.functions.columns import all_present
from coppice.functions.dates import week_start
from coppice.models.growing import ForestSettings
from coppice.models.training import backtest_retraining, training_rows
from coppice.operators.lookups import build_training_set, join_features
from coppice.operators.metrics import accuracy
from coppice.operators.skew import NO_HOT_KEYS
from coppice.operators.versions import PRODUCTION, STAGING
from coppice.plans.inference import score
from coppice.schemas import KEY, MEASUREMENTS
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from coppice.workspace import SCALED_FEATURES, Workspace


def compare_staging_with_production(workspace: Workspace) -> DataFrame:
    """Return the daily count and share of each combination of Production and Staging predictions."""
    key_counts = workspace.read("raw_data").groupBy(*KEY, "date").count()
    df = join_features(key_counts, [SCALED_FEATURES], workspace.read, hot=NO_HOT_KEYS)
    prediction_columns = {
        PRODUCTION: "production_prediction",
        STAGING: "staging_prediction",
    }
    for stage, column in prediction_columns.items():
        model = workspace.registry.latest(workspace.config.model_name, stage)
        df = workspace.models.predict(df, model and model.source).withColumnRenamed(
            "prediction", column
        )
    # Use a conditional sum instead of filtering on the predictions, so each forest is evaluated only once.
    n_predicted = F.sum(when(all_present(prediction_columns.values()), col("count")))
    counts = (
        df.groupBy("date", *prediction_columns.values())
        .agg(n_predicted.alias("n"))
        .where("n > 0")
    )
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("date"))
    )


def backtest_production(workspace: Workspace) -> DataFrame:
    """Return the Production model's daily accuracy on observation-label pairs and whether it meets the threshold."""
    model = workspace.registry.latest(workspace.config.model_name, PRODUCTION)
    scored = score(
        workspace, workspace.labelled().pair_counts(), model, hot=NO_HOT_KEYS
    )
    return accuracy(scored, PROBLEM, ["date"], weight="n_pairs").select(
        "date",
        (col("n") + col("n_skipped")).alias("n_pairs"),
        col("n").alias("n_scored"),
        "n_correct",
        "accuracy",
        (col("accuracy") >= workspace.config.min_accuracy).alias("passed"),
    )


def backtest_weekly_retraining(
    workspace: Workspace, settings: ForestSettings = ForestSettings(n_estimators=30)
) -> DataFrame:
    """Return each week's accuracy for a forest trained on all preceding weeks."""
    data = workspace.labelled()
    pairs = build_training_set(
        data.pairs(),
        [SCALED_FEATURES],
        workspace.read,
        PROBLEM.label,
        MEASUREMENTS,
        data.hot,
    )
    train_df = training_rows(pairs, PROBLEM)
    weekly_metrics = backtest_retraining(
        train_df, PROBLEM, week_start("date"), settings, workspace.config.model_seed
    )
    return weekly_metrics.withColumnRenamed("period", "week_start")
