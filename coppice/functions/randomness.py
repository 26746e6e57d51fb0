"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike ``rand()`` and ``uuid()``, they do not depend on partitioning or row order, so a task
retried after executor loss produces identical rows.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    cos,
    isnull,
    lit,
    log,
    md5,
    regexp_replace,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from coppice.functions.columns import ColumnOrName

Seed = int | str


def random_bits(seed: Seed, *keys: ColumnOrName) -> Column:
    """Return 64 uniformly distributed bits. Spark's hash skips nulls, so each key's null flag is hashed too."""
    return xxhash64(lit(str(seed)), *keys, *(isnull(key) for key in keys))


def uniform(seed: Seed, *keys: ColumnOrName) -> Column:
    """A double strictly between 0 and 1."""
    return (shiftrightunsigned(random_bits(seed, *keys), 12) + 0.5) / 2.0**52


def standard_normal(seed: Seed, *keys: ColumnOrName) -> Column:
    """Sample a standard normal value using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(f"{seed}/radius", *keys)))
    return radius * cos(math.tau * uniform(f"{seed}/angle", *keys))


def weighted_choice(weights: Mapping, seed: Seed, *keys: ColumnOrName) -> Column:
    """Sample from a small set of categories in proportion to their weights. Return null if no weight is positive."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError(f"Weights must not be negative: {dict(weights)}")
    categories = sorted(category for category, weight in weights.items() if weight > 0)
    if not categories:
        return lit(None)
    thresholds = list(accumulate(weights[category] for category in categories))
    sample = uniform(seed, *keys) * thresholds[-1]
    cases = (
        when(sample < threshold, category)
        for category, threshold in zip(categories[:-1], thresholds)
    )
    return coalesce(*cases, lit(categories[-1]))


def deterministic_uuid(namespace: str, *keys: ColumnOrName) -> Column:
    """Generate a version 3 UUID that is stable for a given namespace and keys."""
    digest = md5(concat_ws(":", lit(namespace), *keys))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
