"""Arithmetic on columns that may contain null, NaN or infinity."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from coppice.functions.columns import ColumnOrName, all_of, as_column

# The Kolmogorov series is truncated to this many terms. Below the minimum statistic it converges slowly,
# and its sum equals 1 to twelve digits.
KOLMOGOROV_TERMS = 100
KOLMOGOROV_MIN_STATISTIC = 0.2


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null. Spark orders NaN above infinity."""
    return isnotnull(column) & (F.abs(column) < math.inf)


def all_finite(columns: Iterable[ColumnOrName]) -> Column:
    return all_of(is_finite(column) for column in columns)


def finite_or_null(column: ColumnOrName) -> Column:
    return when(is_finite(column), as_column(column))


def kolmogorov_tail(statistic: ColumnOrName) -> Column:
    """Compute the two-sided tail probability of the Kolmogorov distribution (Smirnov 1948)."""
    x = as_column(statistic)
    series = aggregate(
        sequence(lit(1), lit(KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: acc
        + when(k % 2 == 1, 2).otherwise(-2) * exp(-2 * k * k * x * x),
    )
    clamped = least(greatest(series, lit(0.0)), lit(1.0))
    return when(x < KOLMOGOROV_MIN_STATISTIC, 1.0).when(x.isNotNull(), clamped)
