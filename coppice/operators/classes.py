"""Class counts and weights for correcting class imbalance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from coppice.problem import Problem


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` and proportion ``share`` for each distinct value in a column, including null."""
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())


def class_sizes(df: DataFrame, problem: Problem) -> dict[int, int]:
    """Return the row count for each known class present in the data."""
    counts = df.agg(
        *(count_if(col(problem.label) == class_id) for class_id in problem.class_ids)
    ).first()
    return {class_id: count for class_id, count in enumerate(counts) if count}


def compute_class_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Compute row weights that give every class the same total weight and preserve the overall total."""
    return {
        class_id: sum(counts.values()) / (len(counts) * count)
        for class_id, count in counts.items()
    }


def with_balanced_weights(df: DataFrame, problem: Problem) -> DataFrame:
    """Add a balanced class ``weight`` column, which is null for rows without a known class."""
    weights = compute_class_weights(class_sizes(df, problem))
    cases = (
        when(col(problem.label) == class_id, weight)
        for class_id, weight in weights.items()
    )
    return df.withColumn("weight", coalesce(*cases, lit(None).cast("double")))
