"""Queries over the training run log, across all experiments at once.

The log is append-only. The current value of a run's field is the one with the highest ``seq``, even if
it is null, so duplicate and late-arriving rows are handled safely.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    split,
    struct,
    when,
)

from coppice.functions.columns import sum_of
from coppice.functions.numeric import finite_or_null, is_finite
from coppice.operators.keys import join_by_group
from coppice.support.scratch import materialize

# Value of the `type` tag for automated rather than manual runs.
CI_RUN_TYPE = "CI run"
# Tags that record a run's data lineage.
LINEAGE_TAGS = (
    "train_dataset_version",
    "test_dataset_version",
    "fs_table_version",
    "train_dataset_path",
    "test_dataset_path",
    "raw_data_path",
    "raw_labels_path",
)
TEST_ACCURACY = "accuracy_TEST"
FOLD_SCORE_KEY_PATTERN = r"\Acv(_(0|[1-9][0-9]{0,8})){2}\z"
# Mean fold scores within this tolerance differ only by rounding error and are treated as tied.
SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LogField:
    """A field logged by a run. Metrics have numeric values; all other kinds have text values."""

    kind: str
    key: str

    def matches(self) -> Column:
        return (col("kind") == self.kind) & (col("key") == self.key)

    def current(self) -> Column:
        value_col = "metric_value" if self.kind == "metric" else "text_value"
        return max_by(value_col, when(self.matches(), col("seq")))


def metric(key: str) -> LogField:
    return LogField("metric", key)


def tag(key: str) -> LogField:
    return LogField("tag", key)


def param(key: str) -> LogField:
    return LogField("param", key)


def artifact(key: str) -> LogField:
    return LogField("artifact", key)


def pivot_all_runs(run_log: DataFrame, /, **fields: LogField) -> DataFrame:
    """Pivot the log to one row per run, with its ``first_seq`` and a column for each field's current value."""
    values = (field.current().alias(name) for name, field in fields.items())
    return run_log.groupBy("run_id", "experiment").agg(
        F.min("seq").alias("first_seq"), *values
    )


def pivot_logged_values(run_log: DataFrame, /, **fields: LogField) -> DataFrame:
    """Pivot like ``pivot_all_runs``, but read only these fields' keys, omitting runs that logged none of them."""
    filtered_log = run_log.where(
        col("key").isin([field.key for field in fields.values()])
    )
    return pivot_all_runs(filtered_log, **fields).drop("first_seq")


def get_run_lineage(run_log: DataFrame) -> DataFrame:
    """Return each run's type, data versions, data paths and validation result."""
    fields = {
        "run_type": tag("type"),
        **{key: tag(key) for key in (*LINEAGE_TAGS, "validation")},
        "accuracy_test": metric(TEST_ACCURACY),
    }
    return pivot_all_runs(run_log, **fields).select("experiment", "run_id", *fields)


def _best_run_per_experiment(
    runs: DataFrame, score_col: str, count_col: str, *extra_cols: str
) -> DataFrame:
    """Return each experiment's highest-scoring run. Nulls rank last; ties go to the most recently started run."""
    top_runs = runs.groupBy("experiment").agg(
        F.max(struct(score_col, "first_seq", "run_id", *extra_cols)).alias("top"),
        count("*").alias(count_col),
    )
    return top_runs.select(
        "experiment",
        *(f"top.{name}" for name in ("run_id", score_col, *extra_cols)),
        count_col,
    )


def best_runs(run_log: DataFrame, metric_key: str) -> DataFrame:
    """Return each experiment's best run by a metric, with its model's ``source``. Non-finite values become null."""
    runs = pivot_all_runs(
        run_log, metric_value=metric(metric_key), source=artifact("model")
    )
    runs = runs.withColumn("metric_value", finite_or_null("metric_value"))
    return _best_run_per_experiment(runs, "metric_value", "n_runs", "source")


def best_qualified_runs(
    run_log: DataFrame, min_accuracy: float, run_type: str = CI_RUN_TYPE
) -> DataFrame:
    """Return each experiment's most accurate run of type ``run_type`` that meets ``min_accuracy``."""
    runs = pivot_all_runs(
        run_log,
        run_type=tag("type"),
        accuracy=metric("accuracy"),
        source=artifact("model"),
    )
    is_qualified = (col("run_type") == run_type) & (
        finite_or_null("accuracy") >= min_accuracy
    )
    return _best_run_per_experiment(
        runs.where(is_qualified), "accuracy", "n_qualified", "source"
    )


def compare_with_peers(
    run_log: DataFrame, margin: float, run_type: str = CI_RUN_TYPE
) -> DataFrame:
    """Check whether each ``run_type`` run's accuracy is at most ``margin`` below the best other run on its branch.

    A run's best peer is the branch's top run, or the runner-up for the top run itself, so two aggregations
    per branch avoid a pairwise self-join.
    """
    branch_keys = ["experiment", "branch"]
    runs = pivot_logged_values(
        run_log, branch=tag("branch"), run_type=tag("type"), accuracy=metric("accuracy")
    )
    runs = materialize(runs.where(isnotnull("branch") & is_finite("accuracy")), "runs")
    top_runs = runs.groupBy(*branch_keys).agg(
        F.max(struct("accuracy", "run_id"))["run_id"].alias("run_id")
    )
    flagged_runs = runs.join(
        top_runs.select("run_id", lit(True).alias("leads")), "run_id", "left"
    )
    branch_stats = flagged_runs.groupBy(*branch_keys).agg(
        (count("*") - 1).alias("n_peers"),
        F.max("accuracy").alias("best"),
        F.max(when(isnull("leads"), col("accuracy"))).alias("runner_up"),
    )
    best_peer = when(col("accuracy") == col("best"), col("runner_up")).otherwise(
        col("best")
    )
    passed = coalesce(col("accuracy") >= best_peer - margin, lit(True))
    return join_by_group(
        runs.where(col("run_type") == run_type), branch_stats, branch_keys
    ).select(
        "experiment",
        "run_id",
        "branch",
        "accuracy",
        "n_peers",
        best_peer.alias("best_peer_accuracy"),
        passed.alias("passed"),
    )


def fold_score_metric(candidate: int, fold: int) -> LogField:
    return metric(f"cv_{candidate}_{fold}")


def best_candidates(run_log: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return each grid search's best candidate among those scored on every fold. Ties go to the lowest index."""
    key_parts = split("key", "_")
    scores = run_log.where(
        (col("kind") == "metric") & col("key").rlike(FOLD_SCORE_KEY_PATTERN)
    )
    scores = scores.withColumns(
        {"candidate": key_parts[1].cast("int"), "fold": key_parts[2].cast("int")}
    )
    fold_scores = (
        max_by("metric_value", when(col("fold") == fold, col("seq")))
        for fold in range(n_folds)
    )
    mean_accuracy = (sum_of(map(finite_or_null, fold_scores)) / n_folds).alias(
        "mean_accuracy"
    )
    complete_candidates = (
        scores.groupBy("run_id", "candidate")
        .agg(mean_accuracy)
        .where(isnotnull("mean_accuracy"))
    )
    # The collected list is bounded by the number of candidates in the run's parameter grid.
    searches = complete_candidates.groupBy("run_id").agg(
        sort_array(collect_list(struct("candidate", "mean_accuracy"))).alias(
            "candidates"
        ),
        F.max("mean_accuracy").alias("best"),
    )
    best_candidate = F.filter(
        "candidates", lambda c: col("best") - c["mean_accuracy"] <= SCORE_TOLERANCE
    )[0]
    best_per_run = searches.select(
        "run_id",
        size("candidates").alias("n_candidates"),
        best_candidate.alias("winner"),
    )
    return best_per_run.select("run_id", "n_candidates", "winner.*")
