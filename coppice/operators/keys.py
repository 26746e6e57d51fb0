"""Key operations: primary key validation, deduplication, upserts and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)

from coppice.functions.columns import all_of, all_present
from coppice.functions.randomness import random_bits
from coppice.support.scratch import materialize
from coppice.support.session import parallelism

ROW_KEY = "_row_key"
COPIES_PER_TASK = 100_000


def join_by_group(
    df: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a summary with one row per group, using null-safe equality on the grouping columns.

    The null-safe condition also forces a separate shuffle of the summary. Adaptive query execution needs this
    to split a skewed partition, which it cannot do when the join reuses an aggregation's shuffle.
    """
    aliases = {column: f"_group_{column}" for column in by}
    join_condition = all_of(
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    )
    return df.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that violate a primary key constraint, with the first matching ``problem``.

    ``null_key``: a key column is null. ``conflict``: distinct rows share the key.
    ``repeat``: the row has exact duplicates.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    per_key = row_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_distinct")
    )
    violation_type = (
        when(~all_present(keys), "null_key")
        .when(col("n_distinct") > 1, "conflict")
        .when(col("n_rows") > 1, "repeat")
    )
    violations = per_key.select(
        *keys, violation_type.alias("problem"), "n_rows", "n_distinct"
    )
    return violations.where(isnotnull("problem"))


def split_by_key_validity(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames according to a primary key constraint.

    Valid rows are deduplicated. Rows with a null key are invalid, as are all rows of a key
    with conflicting values.
    """
    values = struct(*(column for column in df.columns if column not in keys))
    per_key = df.groupBy(*keys).agg(
        F.min(values).alias("_values"),
        (all_present(keys) & (F.min(values) == F.max(values))).alias("_accepted"),
    )
    per_key = materialize(per_key, "keys")
    valid_df = per_key.where("_accepted").select(*keys, "_values.*").select(*df.columns)
    return valid_df, join_by_group(
        df, per_key.where("NOT _accepted").select(*keys), keys, "left_semi"
    )


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails any job reading the rows at the first null or duplicate key.

    A subsequent join on the key reuses the shuffle and sort of this check.
    """
    is_first = row_number().over(Window.partitionBy(*keys).orderBy(*keys)) == 1
    message = concat(lit("Null or repeated primary key: "), to_json(struct(*keys)))
    checked = df.withColumn("_valid", is_first & all_present(keys))
    return checked.where(isnull(assert_true("_valid", message))).drop("_valid")


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the highest row by ``order_by`` for each non-null key. Null sorts lowest, NaN highest."""
    non_null_df = df.where(all_present(keys))
    return (
        non_null_df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def upsert(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    sequence_by: str | None = None,
) -> DataFrame:
    """Merge two tables with unique keys, setting ``action`` to ``inserted``, ``updated`` or ``kept``.

    An update overwrites every column it contains, even with null, and leaves other columns unchanged. With
    ``sequence_by``, it applies only if the stored sequence value is null or lower, so the result does not
    depend on the order in which updates are merged.
    """
    stored = stored.unionByName(updates.limit(0), allowMissingColumns=True)
    aliases = {
        column: f"_new_{column}" for column in updates.columns if column not in keys
    }
    target = stored.withColumn("_is_old", lit(True))
    joined = target.join(
        updates.withColumnsRenamed(aliases).withColumn("_is_new", lit(True)),
        [*keys],
        "full",
    )
    should_apply = isnotnull("_is_new")
    if sequence_by:
        is_newer = coalesce(col(aliases[sequence_by]) > col(sequence_by), lit(False))
        should_apply &= isnull(sequence_by) | is_newer
    action = (
        when(~should_apply, "kept")
        .when(isnull("_is_old"), "inserted")
        .otherwise("updated")
    )
    merged = {
        column: when(should_apply, col(alias)).otherwise(col(column))
        for column, alias in aliases.items()
    }
    return joined.withColumns({"action": action, **merged}).select(
        *stored.columns, "action"
    )


def with_row_keys(df: DataFrame) -> DataFrame:
    """Add a pseudo-random surrogate key that is independent of row order, and materialize the result.

    Duplicate rows are counted and then numbered, so each gets its own key. A heavily duplicated row
    is first materialized once and then expanded across many tasks to avoid skew.
    """
    is_skewed = col("_copies") > COPIES_PER_TASK

    def explode_copies(
        rows: DataFrame, first_copy: Column, last_copy: Column
    ) -> DataFrame:
        copies = rows.withColumn("_copy", explode(sequence(first_copy, last_copy)))
        keyed = copies.select(
            *df.columns,
            "_copies",
            random_bits("row", *df.columns, "_copy").alias(ROW_KEY),
        )
        return materialize(keyed, "keyed-rows")

    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    result = explode_copies(
        row_counts, lit(1), when(is_skewed, 1).otherwise(col("_copies"))
    )
    skewed_df = result.where(is_skewed)
    if not skewed_df.isEmpty():
        chunks = skewed_df.withColumn(
            "_first", explode(sequence(lit(2), "_copies", lit(COPIES_PER_TASK)))
        )
        chunks = chunks.repartition(parallelism(df.sparkSession), ROW_KEY, "_first")
        chunk_end = least(col("_first") + (COPIES_PER_TASK - 1), "_copies")
        result = result.union(explode_copies(chunks, col("_first"), chunk_end))
    return result.drop("_copies")
