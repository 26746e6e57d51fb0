"""One-vs-rest ROC curves and AUC, per group and class.

A row's score for a class is the corresponding element of its ``probability`` array. The row is included only if
the score is finite and its label is a known class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from coppice.functions.numeric import is_finite
from coppice.operators.keys import join_by_group
from coppice.operators.ordering import running_totals, with_quantile_buckets
from coppice.problem import Problem
from coppice.support.scratch import materialize

SCORE_BINS = 2000


def _explode_class_scores(
    scored: DataFrame, problem: Problem, by: Sequence[str]
) -> DataFrame:
    """Explode to one row per scored row and class. Invalid rows get zero weight so their group is preserved."""
    per_class = scored.withColumn("class_id", explode(lit(problem.class_ids)))
    score = get("probability", "class_id")
    is_valid = is_finite(score) & problem.is_class(problem.label)
    is_positive = col(problem.label) == col("class_id")
    return per_class.select(
        *by,
        "class_id",
        when(is_valid, score).otherwise(0.0).alias("score"),
        (is_valid & is_positive).cast("bigint").alias("pos"),
        (is_valid & ~is_positive).cast("bigint").alias("neg"),
    )


def _cumulative_counts_by_score(
    scores: DataFrame, curve_keys: Sequence[str]
) -> DataFrame:
    """Count positives and negatives per curve and distinct score, with cumulative and overall totals."""
    score_counts = scores.groupBy(*curve_keys, "score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    bucketed = with_quantile_buckets(materialize(score_counts, "scores"), "score")
    return running_totals(bucketed, curve_keys, ["score"], ["pos", "neg"])


def _pair_fraction(n_pairs: Column) -> Column:
    return try_divide(F.sum(n_pairs), F.sum("pos").cast("double") * F.sum("neg"))


def _auc_aggregates() -> list[Column]:
    """Build AUC aggregates over cumulative counts: a pair counts 1 if the positive scores higher, 0.5 if tied."""
    concordant = col("pos") * (col("neg_upto") - col("neg") / 2)
    return [
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        _pair_fraction(concordant).alias("auc"),
    ]


def roc_curves(
    scored: DataFrame, problem: Problem, by: Sequence[str] = ()
) -> DataFrame:
    """Return all ROC points: ``tp`` and ``fp`` at or above each distinct ``threshold``, and their rates."""
    curve_keys = [*by, "class_id"]
    cumulative = _cumulative_counts_by_score(
        _explode_class_scores(scored, problem, by).where("pos + neg > 0"), curve_keys
    )
    tp = col("pos_total") - col("pos_upto") + col("pos")
    fp = col("neg_total") - col("neg_upto") + col("neg")
    return cumulative.select(
        *curve_keys,
        col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "pos_total").alias("tpr"),
        try_divide(fp, "neg_total").alias("fpr"),
    )


def roc_areas(scored: DataFrame, problem: Problem, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``auc`` of each curve, or null if it has no positives or no negatives."""
    curve_keys = [*by, "class_id"]
    return (
        _cumulative_counts_by_score(
            _explode_class_scores(scored, problem, by), curve_keys
        )
        .groupBy(*curve_keys)
        .agg(*_auc_aggregates())
    )


def estimate_roc_areas(
    scored: DataFrame,
    problem: Problem,
    by: Sequence[str] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate each curve's ``auc`` to within ``tolerance``, in one pass that shuffles only score histograms.

    Only pairs in the same bin can be misranked, so each histogram provides its own error bound. The rare curve
    whose scores are too tightly clustered to meet the tolerance falls back to the exact computation.
    """
    curve_keys = [*by, "class_id"]
    scores = _explode_class_scores(scored, problem, by)
    score_bin = floor(least(greatest("score", lit(0.0)), lit(1.0)) * SCORE_BINS)
    bins = scores.groupBy(*curve_keys, score_bin.alias("bin")).agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        (F.min("score") < F.max("score")).alias("mixed"),
    )
    cumulative = bins.withColumn(
        "neg_upto", F.sum("neg").over(Window.partitionBy(*curve_keys).orderBy("bin"))
    )
    max_error = _pair_fraction(when(col("mixed"), col("pos") * (col("neg") / 2)))
    estimates = cumulative.groupBy(*curve_keys).agg(
        *_auc_aggregates(), (zeroifnull(max_error) < tolerance).alias("proven")
    )
    estimates = materialize(estimates, "areas")
    accepted = estimates.where("proven").drop("proven")
    rejected = estimates.where("NOT proven").select(*curve_keys)
    if rejected.isEmpty():
        return accepted
    fallback_scores = join_by_group(scores, rejected, curve_keys, "left_semi")
    return accepted.unionByName(
        _cumulative_counts_by_score(fallback_scores, curve_keys)
        .groupBy(*curve_keys)
        .agg(*_auc_aggregates())
    )
