"""Finding all prefixes of each key by a sort-merge range join. Built-in functions only.

The keys with a given prefix form one interval of the sort order, and two such intervals are nested or apart. So
prefixes and keys are sorted together and swept once. Passing a prefix sets the stack of open intervals to that
prefix and those around it; a key pops the ones that have ended, and what remains are its prefixes.

The order is cut into ranges that tasks sweep apart, each starting from the stack that the range before it left.
Neither side is broadcast, and a key that is very frequent spans several ranges.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from coppice.operators.skew import salted_join
from coppice.support.bounded import collect_bounded, collect_distinct_values
from coppice.support.scratch import materialize
from coppice.support.session import parallelism

RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 20
# The bounds of ranges only balance the tasks, so they need not be whole keys.
MAX_BOUND_LENGTH = 200


def with_prefix_stack(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add to each point the ``stack`` of all rows of ``prefixes`` whose ``key`` starts its own, outermost first.

    Keys are non-null strings. ``prefixes`` has each key once, as its first column.
    """
    # A prefix has no ticket, so it sorts ahead of the points with the same key.
    ticketed = points.select(
        "key", xxhash64("*").alias("ticket"), struct("*").alias("point")
    )
    events = materialize(
        ticketed.unionByName(_build_prefix_stacks(prefixes), allowMissingColumns=True),
        "events",
    )
    bounds = _sample_range_bounds(events)
    events = events.withColumn("range", _range_index(bounds))

    sweep = (
        Window.partitionBy("range")
        .orderBy("key", "ticket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    swept = events.unionByName(
        _initial_range_stacks(events, len(bounds) + 1), allowMissingColumns=True
    ).withColumn("stack", last("stack", ignorenulls=True).over(sweep))
    still_open = F.filter("stack", lambda prefix: col("key").startswith(prefix["key"]))
    return swept.where(isnotnull("ticket")).select(
        "point.*", coalesce(still_open, array()).alias("stack")
    )


def _build_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Each prefix's ``key`` with the ``stack`` at its start. That has at most one entry per character."""
    lengths = lit(
        collect_distinct_values(prefixes, F.length("key"), "prefix lengths")
    ).cast("array<int>")
    cut_at = explode(F.filter(lengths, lambda length: length <= F.length("key")))
    starts = prefixes.select("key", cut_at.alias("length")).selectExpr(
        "key AS inner", "left(key, length) AS key"
    )
    around = salted_join(
        starts,
        prefixes.select("key", struct("*").alias("prefix")),
        ["key"],
        spread_by=["inner"],
    )
    return around.groupBy(col("inner").alias("key")).agg(
        sort_array(collect_list("prefix")).alias("stack")
    )


def _sample_range_bounds(events: DataFrame) -> list[dict]:
    n_samples = SAMPLES_PER_RANGE * RANGES_PER_TASK * parallelism(events.sparkSession)
    places = events.select(
        substring("key", 1, MAX_BOUND_LENGTH).alias("key"),
        zeroifnull("ticket").alias("ticket"),
    )
    sample = places.sample(min(1.0, n_samples / max(events.count(), 1)), seed=0)
    ordered = sorted(collect_bounded(sample, "sampled keys", 2 * n_samples))
    return [place.asDict() for place in ordered[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]]


def _range_index(bounds: list[dict]) -> Column:
    """How many bounds lie at or before an event, by binary search."""
    table = from_json(
        lit(json.dumps(bounds)), "array<struct<key: string, ticket: bigint>>"
    )
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(n_passed: Column, step: Column) -> Column:
        return n_passed + when(
            get(table, n_passed + step - 1) <= struct("key", "ticket"), step
        ).otherwise(0)

    return aggregate(steps, lit(0), advance)


def _initial_range_stacks(events: DataFrame, n_ranges: int) -> DataFrame:
    """For each range, the stack of the last prefix before it, in a row without a key, which sorts first."""
    closing = (
        events.where(isnull("ticket"))
        .groupBy("range")
        .agg(max_by("stack", "key").alias("stack"))
    )
    ranges = events.sparkSession.range(n_ranges).select(
        col("id").cast("int").alias("range")
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(closing, "range", "left").withColumn(
        "stack", last("stack", ignorenulls=True).over(earlier)
    )
