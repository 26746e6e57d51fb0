import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from coppice.operators import ordering
from coppice.support.bounded import TooManyRowsError, collect_bounded
from tests.building import INF, NAN
from tests.comparing import assert_rows_equal


def test_running_totals_match_window_sums(frame):
    rng = np.random.default_rng(0)
    groups = ["hot"] * 300 + [None] * 40 + ["single"]
    df = frame(
        "g string, x double, w bigint",
        [(g, rng.normal(), int(rng.integers(5))) for g in groups],
    )
    totals = ordering.running_totals(
        ordering.with_quantile_buckets(df, "x"), ["g"], ["x"], ["w"]
    )
    window = Window.partitionBy("g")
    window_sums = (F.sum("w").over(window.orderBy("x")), F.sum("w").over(window))
    assert_rows_equal(
        totals.select("g", "x", "w_upto", "w_total"), df.select("g", "x", *window_sums)
    )


def test_quantile_buckets_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(20_000).select(
        when(col("id") == 0, 1e300).otherwise(5 + col("id") / 1e12).alias("x")
    )
    bucket_sizes = (
        ordering.with_quantile_buckets(skewed_df, "x")
        .groupBy(ordering.BUCKET)
        .count()
        .collect()
    )
    assert max(row["count"] for row in bucket_sizes) < 2000


def test_row_numbers_handles_empty_input(frame):
    bucketed_df = ordering.with_quantile_buckets(frame("x double", []), "x")
    assert ordering.row_numbers(bucketed_df, [], ["x"], "n").isEmpty()


def test_sequence_numbers_are_unique_for_duplicate_rows(frame):
    numbered_df = ordering.with_sequence_numbers(
        frame("x int", [(i % 7,) for i in range(50)]), "seq", after=2**40
    )
    numbers = [row.seq for row in numbered_df.collect()]
    assert len(set(numbers)) == 50 and min(numbers) > 2**40


def test_preview_sorts_nan_after_numbers_and_nulls_last(frame):
    df = frame("x double", [(None,), (NAN,), (INF,), (1.0,), (1.0,)])
    assert_rows_equal(
        ordering.preview(df, ["x"], 4), [(1, 1.0), (2, 1.0), (3, INF), (4, NAN)]
    )


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), "rows", limit=3)
