"""Feature table lookups by key, shared by training and scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coppice.functions.columns import all_present
from coppice.operators.narrowing import bloom_prefilter
from coppice.operators.skew import SaltCounts, find_hot_keys, salted_join

# Reads a feature table by name.
FeatureReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class FeatureLookup:
    """Features to fetch from a named table by its primary key. A model is saved with its lookups."""

    table: str
    features: Sequence[str]
    keys: Sequence[str]


def join_features(
    df: DataFrame,
    lookups: Sequence[FeatureLookup],
    read_table: FeatureReader,
    found: str | None = None,
    hot: SaltCounts | None = None,
) -> DataFrame:
    """Left join features to every row; features are null for unmatched keys.

    ``found`` names an extra column indicating whether the key matched in every table. Hot keys, including nulls,
    are salted across tasks. Pass them as ``hot`` if computing the input to sample its keys is too expensive.
    """
    input_df = df
    match_flags = [f"_found_{i}" for i in range(len(lookups))]
    for lookup, flag in zip(lookups, match_flags):
        existing_columns = {column.lower() for column in df.columns}
        if collisions := [
            feature
            for feature in lookup.features
            if feature.lower() in existing_columns
        ]:
            raise ValueError(
                f"The rows already have columns named like features of {lookup.table}: {collisions}"
            )
        feature_df = read_table(lookup.table).select(
            *lookup.keys, *lookup.features, lit(True).alias(flag)
        )
        salt_counts = find_hot_keys(input_df, lookup.keys) if hot is None else hot
        joined = salted_join(
            df,
            feature_df,
            lookup.keys,
            "left",
            spread_by=input_df.columns,
            hot=salt_counts,
        )
        df = joined.select(*df.columns, *lookup.features, flag)
    if found:
        df = df.withColumn(found, all_present(match_flags))
    return df.drop(*match_flags)


def prefilter_reader(
    batch: DataFrame, keys: Sequence[str], read_table: FeatureReader
) -> FeatureReader:
    """Return a reader that filters out nearly all rows whose keys are not in a materialized batch.

    Spark cannot broadcast the preserved side of an outer join, so it would otherwise shuffle an entire
    feature table to look up one day's rows.
    """
    return lambda name: bloom_prefilter(read_table(name), batch, keys)


def build_training_set(
    df: DataFrame,
    lookups: Sequence[FeatureLookup],
    read_table: FeatureReader,
    label: str,
    exclude: Sequence[str] = (),
    hot: SaltCounts | None = None,
) -> DataFrame:
    """Join features to labelled rows and drop the excluded columns. The label comes last, cast to double."""
    if label not in df.columns or label in exclude:
        raise ValueError(
            f"The label {label} must be a column of the rows, and must not be excluded"
        )
    join_keys = {key for lookup in lookups for key in lookup.keys}
    training_df = join_features(
        df.drop(*set(exclude) - join_keys), lookups, read_table, hot=hot
    ).drop(*exclude)
    return training_df.select(
        *training_df.drop(label).columns, col(label).cast("double")
    )
