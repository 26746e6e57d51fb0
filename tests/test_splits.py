from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from coppice.operators import keys, splits
from coppice.operators.keys import ROW_KEY, with_row_keys
from tests.brute_force import largest_remainder
from tests.comparing import assert_rows_equal


def labelled(spark, n):
    return spark.range(n).withColumn("label", col("id") % 3)


def sizes(df, *columns):
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in df.select(*columns).collect()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=8), st.floats(0, 1))
def test_apportion_is_exact_when_products_exceed_64_bits(counts, fraction):
    sample_size = int(fraction * sum(counts))
    assert splits.apportion(sample_size, counts) == largest_remainder(
        sample_size, counts
    )


@pytest.mark.parametrize(("n", "n_train"), [(0, 0), (1, 0), (90, 62), (50_000, 35_000)])
def test_train_size_is_floored_in_double_precision(spark, n, n_train):
    split_df = splits.two_way_split(spark.range(n), ["id"], 0.7, seed=1)
    assert sizes(split_df, "split") == Counter(train=n_train, test=n - n_train)


def test_holdout_size_is_rounded_up(spark):
    assert sizes(splits.holdout_split(spark.range(10), ["id"], 0.25, 1), "split") == {
        "train": 7,
        "test": 3,
    }


def test_three_way_split_sizes_with_balanced_classes(spark):
    split_df = splits.three_way_split(labelled(spark, 150), ["id"], 0.7, 1, "label")
    assert sizes(split_df, "split") == {"train": 73, "validation": 32, "test": 45}


def test_remainder_ties_are_broken_by_ascending_label_with_nulls_last(frame):
    df = frame("id int, label int", [(1, None), (2, 5), (3, -1), (4, 0)])
    split_df = splits.two_way_split(df, ["id"], 0.5, 1, "label")
    assert_rows_equal(
        split_df.select("label", "split"),
        [(-1, "train"), (0, "train"), (5, "test"), (None, "test")],
    )


def test_split_depends_on_seed_but_not_input_order(spark):
    def collect_split(df, seed):
        return set(splits.two_way_split(df, ["id"], 0.7, seed, "label").collect())

    df = labelled(spark, 600)
    assert (
        collect_split(df.sort(desc("id")).coalesce(1), 1)
        == collect_split(df, 1)
        != collect_split(df, 2)
    )


def test_resplitting_requires_different_seed(spark):
    train_df = (
        splits.two_way_split(spark.range(10_000), ["id"], 0.5, 1)
        .where("split = 'train'")
        .drop("split")
    )
    assert sizes(splits.two_way_split(train_df, ["id"], 0.5, 2), "split") == {
        "train": 2500,
        "test": 2500,
    }
    with pytest.raises(ValueError, match="same seed"):
        splits.two_way_split(train_df, ["id"], 0.5, 1)


def test_folds_are_balanced_per_label_and_overall(spark):
    folds = splits.stratified_folds(labelled(spark, 21), ["id"], "label", 5, 1)
    assert set(sizes(folds, "label", "fold").values()) == {1, 2}
    assert sorted(sizes(folds, "fold").values()) == [4, 4, 4, 4, 5]


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="same key"):
        splits.two_way_split(spark.range(10).withColumn("key", lit(1)), ["key"], 0.5, 1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.two_way_split(spark.range(10), ["id"], 70, 1)
    with pytest.raises(ValueError, match="two folds"):
        splits.stratified_folds(labelled(spark, 10), ["id"], "label", 1, 1)


def test_duplicate_rows_get_unique_keys_and_are_split_independently(frame, monkeypatch):
    df = frame(
        "a int, b int", [(None, None)] * 1001 + [(1, None), (None, 1), (2, 2), (2, 2)]
    )
    unchunked_df = with_row_keys(df)
    monkeypatch.setattr(keys, "COPIES_PER_TASK", 100)
    keyed_df = with_row_keys(df)
    assert_rows_equal(keyed_df, unchunked_df)
    assert_rows_equal(keyed_df.drop(ROW_KEY), df)
    assert len(sizes(keyed_df, ROW_KEY)) == 1005
    assert (
        690
        < sizes(splits.two_way_split(keyed_df, [ROW_KEY], 0.7, 1), "a", "b", "split")[
            None, None, "train"
        ]
        < 710
    )
