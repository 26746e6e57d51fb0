import pytest
from pyspark.sql.functions import spark_partition_id

from coppice.operators.skew import find_hot_keys, salted_join
from tests.comparing import assert_rows_equal


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one key and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "if(id % 3 = 0, 7, if(id % 6 = 1, NULL, id)) AS key", "id AS _lane"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, rows, how):
    lookup_df = frame(
        "key int, value string", [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (-1, "e")]
    )
    salted_df = salted_join(rows, lookup_df, ["key"], how, spread_by=["_lane"])
    expected_df = rows.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert_rows_equal(salted_df, expected_df)


def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, rows, set_conf):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    set_conf(conf | {"spark.sql.shuffle.partitions": "32"})
    assert len(find_hot_keys(rows, ["key"])) == 2
    joined_df = salted_join(
        rows, spark.range(6000).toDF("key"), ["key"], "left", spread_by=["_lane"]
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 0.06 * 6000
    )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, rows, ["key"], "full", spread_by=["_lane"])
