"""Feature engineering on measurement columns. Columns are always matched by name, never by position."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from coppice.functions.numeric import finite_or_null, is_finite
from coppice.operators.keys import join_by_group

FeatureFunction = Callable[[DataFrame], DataFrame]


def scale_features(
    df: DataFrame, features: Mapping[str, str], factor: float, keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and each source column multiplied by ``factor``, aliased to its feature name."""
    return df.select(
        *keep,
        *((col(source) * factor).alias(name) for source, name in features.items()),
    )


def apply_feature_function(
    df: DataFrame, feature_fn: FeatureFunction, keys: Sequence[str]
) -> DataFrame:
    """Apply a user-supplied transformation, raising ``ValueError`` if it drops key columns needed for storage."""
    features_df = df.transform(feature_fn)
    if missing_keys := [key for key in keys if key not in features_df.columns]:
        raise ValueError(f"The feature function dropped the key columns {missing_keys}")
    return features_df


def compute_value_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its finite and skipped value counts and its finite minimum and maximum."""
    ranges = (
        struct(
            lit(column).alias("measurement"),
            count_if(is_finite(column)).alias("n"),
            count_if(~is_finite(column)).alias("n_skipped"),
            F.min(finite_or_null(column)).alias("min_value"),
            F.max(finite_or_null(column)).alias("max_value"),
        )
        for column in columns
    )
    return df.agg(array(*ranges).alias("ranges")).select(inline("ranges"))


def min_max_scale(
    df: DataFrame,
    features: Mapping[str, str],
    keep: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply min-max scaling, fitted per group or on the whole table.

    Constant columns scale to 0, and non-finite values become null.
    """
    bounds = [
        agg_fn(finite_or_null(source)).alias(f"_{bound}_{source}")
        for source in features
        for bound, agg_fn in (("low", F.min), ("high", F.max))
    ]
    if by:
        with_bounds_df = join_by_group(df, df.groupBy(*by).agg(*bounds), by)
    else:
        global_bounds = df.agg(*bounds).first().asDict()
        with_bounds_df = df.withColumns(
            {name: lit(value).cast("double") for name, value in global_bounds.items()}
        )

    def scale_column(source: str) -> Column:
        # Halving is exact and prevents overflow when subtracting very large values.
        x, low, high = (
            col(name) / 2 for name in (source, f"_low_{source}", f"_high_{source}")
        )
        return when(
            is_finite(source), coalesce(try_divide(x - low, high - low), lit(0.0))
        )

    return with_bounds_df.select(
        *keep, *(scale_column(source).alias(name) for source, name in features.items())
    )
