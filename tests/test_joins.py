import pytest
from pyspark.sql.functions import col, cos, lit, sin, spark_partition_id, when

from coppice.operators import narrowing
from coppice.operators.features import (
    apply_feature_function,
    min_max_scale,
    compute_value_ranges,
)
from coppice.operators.labelling import LabelledData
from coppice.operators.lookups import FeatureLookup, build_training_set, join_features
from coppice.queries import labels as label_queries
from coppice.support.session import DEFAULTS
from coppice.workspace import Workspace
from tests.building import INF, NAN, day
from tests.comparing import assert_rows_equal, physical_plan

# Disable automatic broadcast joins and lower the thresholds so a hot key with a few thousand rows counts as skew.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def count_skew_joins(df) -> int:
    """Execute the DataFrame and count the skew joins in its final adaptive plan."""
    df.toArrow()
    final_plan = physical_plan(df, "simple").partition("== Initial Plan ==")[0]
    return final_plan.count("Join(skew=true)")


def task_sizes(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), sin("id").alias("x")
    )


def labelled(frame, observations, labels):
    return LabelledData(
        frame("id string, hour int, date date", observations),
        frame("id string, hour int, target int", labels),
        ["id", "hour"],
        "target",
    )


def test_newest_date_is_latest_date_with_matching_label(frame):
    data = labelled(
        frame,
        [
            ("a", 9, day(1)),
            ("b", 3, day(2)),
            ("c", 5, day(2)),
            ("d", 7, day(2)),
            ("e", 0, None),
            (None, 0, day(30)),
        ],
        [
            ("a", 9, 0),
            ("b", 3, 1),
            ("c", 5, None),
            ("D", 7, 0),
            ("e", 0, 2),
            (None, 0, 0),
        ],
    )
    assert data.newest_date == day(2)
    assert_rows_equal(data.history().pairs().select("id"), [("a",), ("e",)])
    assert_rows_equal(data.newest_hour().pairs(), [("c", 5, day(2), None)])


@pytest.mark.parametrize("unlabelled_date", [day(1), None])
def test_history_includes_all_labelled_rows_when_their_dates_are_null(
    frame, unlabelled_date
):
    data = labelled(frame, [("a", 0, None), ("b", 0, unlabelled_date)], [("a", 0, 1)])
    assert data.newest_hour().pairs().isEmpty()
    assert data.history().pairs().count() == 1


def test_pair_counts_does_not_materialize_many_to_many_join(spark):
    df = spark.range(1_000_000).select(
        lit("a").alias("id"), lit(day(1)).alias("date"), lit(0).alias("target")
    )
    data = LabelledData(df.drop("target"), df.drop("date"), ["id"], "target")
    assert data.newest_day().pair_counts().first().n_pairs == 10**12


@pytest.mark.parametrize("hot_side", ["observations", "labels"])
def test_label_join_and_feature_lookup_spread_hot_key_across_partitions(
    spark, set_conf, hot_rows, hot_side
):
    set_conf(SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"})
    lookup_df = spark.range(30_000).select(col("id").alias("key"), cos("id").alias("f"))
    observations_df, labels_df = (
        (hot_rows, lookup_df) if hot_side == "observations" else (lookup_df, hot_rows)
    )
    data = LabelledData(
        observations_df.toDF("key", "x"),
        labels_df.toDF("key", "target"),
        ["key"],
        "target",
    )
    joined_df = join_features(
        data.pairs(),
        [FeatureLookup("table", ["f"], ["key"])],
        lambda _: lookup_df,
        hot=data.hot,
    )
    for sizes in map(task_sizes, (data.pairs(), joined_df.where("f = cos(key)"))):
        assert sum(sizes) == 30_000 and max(sizes) < 0.06 * 30_000


def test_feature_lookup_spreads_null_keys_across_partitions(spark, set_conf, hot_rows):
    set_conf(SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"})
    lookup_df = spark.range(30_000).selectExpr("id AS key", "1.0 AS f")
    joined_df = join_features(
        hot_rows.replace(0, None, "key"),
        [FeatureLookup("table", ["f"], ["key"])],
        lambda _: lookup_df,
    )
    assert sum(sizes := task_sizes(joined_df)) == 30_000 and max(sizes) < 0.06 * 30_000


def test_reads_do_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    label_queries.class_counts(session, data_dir)
    Workspace.trial(session, data_dir, "raw_data").read("raw_data")
    assert [session.conf.get(key, None) for key in DEFAULTS] == [None, None]


def test_min_max_scale_uses_skew_join_for_skewed_group(set_conf, hot_rows):
    set_conf(SKEW_JOIN_CONF)
    assert (
        count_skew_joins(
            min_max_scale(hot_rows, {"x": "scaled"}, keep=["key"], by=["key"])
        )
        == 1
    )


def test_multiple_lookups_preserve_all_rows(frame):
    tables = {
        "one": frame("k int, a double", [(1, None), (2, 2.0)]),
        "two": frame("k int, b double", [(1, 5.0)]),
    }
    lookups = [FeatureLookup("one", ["a"], ["k"]), FeatureLookup("two", ["b"], ["k"])]
    df = frame("y int, k int", [(0, 1), (1, 2), (2, None)])
    assert_rows_equal(
        join_features(df, lookups, tables.get, "found").select("y", "found"),
        [(0, True), (1, False), (2, False)],
    )
    assert_rows_equal(
        build_training_set(df, lookups, tables.get, "y", exclude=["k"]),
        [(None, 5.0, 0.0), (2.0, None, 1.0), (None, None, 2.0)],
    )


def test_bloom_prefilter_has_no_false_negatives_and_respects_size_limit(
    spark, monkeypatch
):
    table_df = spark.range(200_000)
    batch_df = spark.range(0, 200_000, 50).selectExpr("int(id)")

    def count_prefiltered_rows() -> int:
        filtered_df = narrowing.bloom_prefilter(table_df, batch_df, ["id"])
        assert filtered_df.where("id % 50 = 0").count() == 4000
        return filtered_df.count()

    assert count_prefiltered_rows() < 4100
    monkeypatch.setattr(narrowing, "MAX_WORDS", 560)
    assert 4100 < count_prefiltered_rows() < 4000 + 196_000 / 35
    monkeypatch.setattr(narrowing, "MAX_WORDS", 100)
    assert count_prefiltered_rows() == 200_000


def test_rejects_column_name_collisions_and_dropped_required_columns(frame):
    df = frame("k int, A double", [])
    with pytest.raises(ValueError, match="already have"):
        join_features(df, [FeatureLookup("table", ["a"], ["k"])], lambda _: df)
    with pytest.raises(ValueError, match="must not be excluded"):
        build_training_set(df, [], lambda _: df, "A", exclude=["A"])
    with pytest.raises(ValueError, match="key columns"):
        apply_feature_function(df, lambda input_df: input_df.drop("k"), ["k"])


def test_min_max_scale_handles_constant_missing_and_extreme_values(frame):
    df = frame(
        "k int, a double, b double",
        [(1, -1.5e308, 4.0), (2, 0.0, 4.0), (3, 1.5e308, NAN), (4, INF, None)],
    )
    scaled_df = min_max_scale(df, {"a": "x", "b": "y"}, keep=["k"])
    assert_rows_equal(
        scaled_df, [(1, 0.0, 0.0), (2, 0.5, 0.0), (3, 1.0, None), (4, None, None)]
    )
    assert_rows_equal(
        compute_value_ranges(df.where("k = 4"), ["a", "b"]),
        [("a", 0, 1, None, None), ("b", 0, 1, None, None)],
    )
