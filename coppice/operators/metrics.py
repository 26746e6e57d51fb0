"""Classification metrics over scored rows, for any number of models at once.

Each metric is a single aggregation with a fixed number of counters per group, so groups of any size are
reduced map-side. A row is included only if its label and prediction are known classes.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    nanvl,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from coppice.functions.columns import sum_of
from coppice.problem import Problem

# Lower bound for clipping probabilities, so that a confident misprediction has a finite loss.
MIN_PROBABILITY = 1e-15


def accuracy(
    scored: DataFrame,
    problem: Problem,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n`` (valid rows), ``n_skipped``, ``n_correct`` and ``accuracy`` (null if ``n`` is 0) per group.

    ``weight`` names a frequency weight column: the number of rows that each row represents.
    """
    is_valid = problem.is_class(problem.label) & problem.is_class("prediction")

    def weighted_count(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(weight) if weight else 1)))

    totals = scored.groupBy(*by).agg(
        weighted_count(is_valid).alias("n"),
        weighted_count(~is_valid).alias("n_skipped"),
        weighted_count(is_valid & (col(problem.label) == col("prediction"))).alias(
            "n_correct"
        ),
    )
    return totals.withColumn("accuracy", try_divide("n_correct", "n"))


def _confusion_cell_column(actual: int, predicted: int) -> Column:
    return col(f"cell_{actual}_{predicted}")


def _aggregate_confusion_cells(
    scored: DataFrame, problem: Problem, by: Sequence[str]
) -> DataFrame:
    """Return one row per group, with a column for each confusion matrix cell and their ``total``."""
    pairs = list(product(problem.class_ids, repeat=2))
    counts = (
        count_if((col(problem.label) == a) & (col("prediction") == p)).alias(
            f"cell_{a}_{p}"
        )
        for a, p in pairs
    )
    return (
        scored.groupBy(*by)
        .agg(*counts)
        .withColumn("total", sum_of(_confusion_cell_column(a, p) for a, p in pairs))
    )


def confusion_counts(
    scored: DataFrame, problem: Problem, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and ``share`` per group, ``true_class`` and ``predicted_class``, including zero counts."""
    cells = (
        struct(
            lit(a).alias("true_class"),
            lit(p).alias("predicted_class"),
            _confusion_cell_column(a, p).alias("n"),
        )
        for a, p in product(problem.class_ids, repeat=2)
    )
    counts = _aggregate_confusion_cells(scored, problem, by).select(
        *by, "total", inline(array(*cells))
    )
    return counts.withColumn("share", try_divide("n", "total")).drop("total")


def normalized_confusion_matrix(
    scored: DataFrame, problem: Problem, by: Sequence[str] = ()
) -> DataFrame:
    """Return confusion matrices normalized by group total, with true classes as rows and predictions as columns."""
    classes = list(enumerate(problem.classes))
    rows = (
        struct(
            lit(true_name).alias("true_class"),
            *(
                (_confusion_cell_column(a, p) / col("total")).alias(predicted_name)
                for p, predicted_name in classes
            ),
        )
        for a, true_name in classes
    )
    return (
        _aggregate_confusion_cells(scored, problem, by)
        .where("total > 0")
        .select(*by, inline(array(*rows)))
    )


def weighted_scores(
    scored: DataFrame, problem: Problem, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1, averaged over classes and weighted by support."""
    class_ids = problem.class_ids
    actual_counts = [
        sum_of(_confusion_cell_column(c, other) for other in class_ids)
        for c in class_ids
    ]
    predicted_counts = [
        sum_of(_confusion_cell_column(other, c) for other in class_ids)
        for c in class_ids
    ]

    def weighted_average(denominators: list[Column]) -> Column:
        scores = (
            zeroifnull(try_divide(_confusion_cell_column(c, c), denominators[c]))
            for c in class_ids
        )
        return sum_of(
            score * support for score, support in zip(scores, actual_counts)
        ) / col("total")

    return (
        _aggregate_confusion_cells(scored, problem, by)
        .where("total > 0")
        .select(
            *by,
            col("total").alias("n"),
            weighted_average(predicted_counts).alias("weighted_precision"),
            (
                sum_of(_confusion_cell_column(c, c) for c in class_ids) / col("total")
            ).alias("weighted_recall"),
            weighted_average(
                [(a + p) / 2 for a, p in zip(actual_counts, predicted_counts)]
            ).alias("weighted_f1"),
        )
    )


def cross_entropy(
    scored: DataFrame, problem: Problem, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``log_loss`` per group: the mean negative log of the true class's ``probability``.

    A row is included if it has a known class and a non-null array. Missing, null or NaN elements are treated as 0.
    """
    true_class_prob = nanvl(
        get("probability", col(problem.label).try_cast("int")), lit(0.0)
    )
    clipped = least(greatest(true_class_prob, lit(MIN_PROBABILITY)), lit(1.0))
    loss = when(
        problem.is_class(problem.label) & isnotnull("probability"), -log(clipped)
    )
    losses = scored.select(*by, loss.alias("loss"))
    return losses.groupBy(*by).agg(
        count("loss").alias("n"), avg("loss").alias("log_loss")
    )
