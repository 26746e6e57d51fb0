"""Sample any number of synthetic rows from fitted distributions.

Each row is a deterministic function of the seed and its draw ID, so it is reproducible on any executor.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from coppice.functions.columns import sum_of
from coppice.functions.randomness import Seed, standard_normal, uniform, weighted_choice
from coppice.models.mixtures import Gaussian
from coppice.operators.batches import union_by_name
from coppice.support.bounded import (
    collect_bounded,
    collect_distinct_values,
    create_local_df,
)

DRAWS_PER_TASK = 2_000_000


def generate_draw_ids(spark: SparkSession, n: int) -> DataFrame:
    """Return a DataFrame with a ``draw`` column of IDs from 1 to ``n``."""
    n_partitions = max(spark.sparkContext.defaultParallelism, n // DRAWS_PER_TASK)
    return spark.range(1, n + 1, numPartitions=n_partitions).toDF("draw")


def sample_labels(
    spark: SparkSession, weights: Mapping[int, float], n: int, seed: Seed
) -> DataFrame:
    """Sample ``n`` labels independently by weight, with replacement. Return no rows if all weights are zero."""
    label = weighted_choice(weights, f"label/{seed}", "draw").cast("int")
    return generate_draw_ids(spark, n if any(weights.values()) else 0).withColumn(
        "label", label
    )


def repeat_labels(spark: SparkSession, counts: Mapping[int, int]) -> DataFrame:
    """Generate the given number of rows for each ``label``, with draw IDs starting at 1 per label."""
    label_dfs = [
        generate_draw_ids(spark, n).withColumn("label", lit(label))
        for label, n in counts.items()
    ]
    return (
        union_by_name(label_dfs)
        if label_dfs
        else create_local_df(spark, [], "draw bigint, label int")
    )


def sample_gaussians(
    draws: DataFrame,
    gaussians: Mapping[int, Gaussian],
    columns: Sequence[str],
    seed: Seed,
) -> DataFrame:
    """Sample a feature vector for each ``(label, draw)`` row from its label's Gaussian."""
    components = [(label, 0.0, 1.0, gaussian) for label, gaussian in gaussians.items()]
    return _sample(draws, components, columns, seed)


def sample_mixtures(
    draws: DataFrame, mixtures: DataFrame, columns: Sequence[str], seed: Seed
) -> DataFrame:
    """Sample a feature vector for each ``(label, draw)`` row from its label's mixture, picking a component by weight."""
    rows = sorted(
        collect_bounded(mixtures, "components"),
        key=lambda row: (row.label, row.component),
    )
    components = []
    for label, group in groupby(rows, key=lambda row: row.label):
        component_rows = list(group)
        cumulative_weights = np.cumsum([0.0, *(row.weight for row in component_rows)])
        for row, (low, high) in zip(
            component_rows, pairwise(cumulative_weights / cumulative_weights[-1])
        ):
            components.append(
                (
                    label,
                    low,
                    high,
                    Gaussian(row.n, np.array(row.mean), np.array(row.cov)),
                )
            )
    return _sample(draws, components, columns, seed)


def synthesize(
    mixtures: DataFrame,
    columns: Sequence[str],
    n: int,
    seed: Seed,
    only_class: int | None = None,
) -> DataFrame:
    """Generate ``n`` labelled rows from fitted mixtures, for ``only_class`` or for uniformly sampled classes."""
    labels = collect_distinct_values(mixtures, "label", "classes")
    if only_class is not None and only_class not in labels:
        raise ValueError(
            f"No mixture was learned for class {only_class}, only for {labels}"
        )
    weights = dict.fromkeys(labels if only_class is None else [only_class], 1)
    return sample_mixtures(
        sample_labels(mixtures.sparkSession, weights, n, seed), mixtures, columns, seed
    )


def _sample(
    draws: DataFrame, components: Sequence[tuple], columns: Sequence[str], seed: Seed
) -> DataFrame:
    """Sample from ``(label, low, high, gaussian)`` components, whose intervals partition ``[0, 1)`` for each label."""
    params_df = create_local_df(
        draws.sparkSession,
        [
            (*interval, gaussian.mean.tolist(), gaussian.factor().tolist())
            for *interval, gaussian in components
        ],
        "label int, _low double, _high double, _mean array<double>, _factor array<array<double>>",
    )
    dimensions = range(len(columns))
    noise = {
        f"_noise{j}": standard_normal(f"noise/{j}/{seed}", "label", "draw")
        for j in dimensions
    }
    random_df = draws.withColumns(
        {"_point": uniform(f"component/{seed}", "label", "draw"), **noise}
    )
    assigned_df = random_df.join(broadcast(params_df), "label").where(
        "_low <= _point AND _point < _high"
    )

    def sample_feature(i: int) -> Column:
        return col("_mean")[i] + sum_of(
            col("_factor")[i][j] * col(f"_noise{j}") for j in dimensions
        )

    return assigned_df.select(
        *draws.columns,
        *(sample_feature(i).alias(column) for i, column in enumerate(columns)),
    )
