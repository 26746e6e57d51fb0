import datetime as dt
import uuid

import numpy as np
import pytest
from pyspark.sql.functions import array, explode

from coppice.functions import dates, randomness
from coppice.functions.columns import null_safe_isin
from coppice.functions.numeric import is_finite, kolmogorov_tail
from coppice.operators.batches import with_date_and_hour
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from tests.building import INF, NAN, day


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_is_finite_never_returns_null(frame):
    df = frame("x double", [(None,), (NAN,), (INF,), (-INF,), (0.0,), (-1.7e308,)])
    assert values(df, is_finite("x")) == [False, False, False, False, True, True]


def test_null_safe_isin_matches_null_only_when_listed(frame):
    df = frame("x int", [(1,), (2,), (None,)])
    assert values(df.where(null_safe_isin("x", [1, None])), "x") == [1, None]
    assert values(df.where(null_safe_isin("x", [])), "x") == []


def test_class_name_is_null_for_unknown_class_ids(frame):
    labels_df = frame(
        "x double", [(0.0,), (2.0,), (1.5,), (3.0,), (-1.0,), (NAN,), (1e30,), (None,)]
    )
    assert (
        values(labels_df, PROBLEM.class_name("x"))
        == ["setosa", "virginica"] + [None] * 6
    )


def test_kolmogorov_tail_matches_tabulated_critical_values(frame):
    statistics_df = frame(
        "x double", [(0.0,), (0.2,), (1.2238,), (1.3581,), (1.6276,), (1e4,), (None,)]
    )
    assert values(statistics_df, kolmogorov_tail("x")) == pytest.approx(
        [1, 1, 0.1, 0.05, 0.01, 0, None], abs=1e-4
    )


def test_timestamp_functions_ignore_session_time_zone(frame):
    # The first timestamp falls in the session time zone's daylight saving gap.
    timestamps = [
        dt.datetime(2024, 3, 10, 2, 30),
        dt.datetime(2024, 3, 1),
        dt.datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    df = with_date_and_hour(frame("t timestamp_ntz", zip(timestamps)), "t")
    assert df.select(
        "date", "hour", dates.year_month("t"), dates.epoch_seconds("t")
    ).collect() == [
        (day(10), 2, "202403", 1710037800),
        (day(1), 0, "202403", 1709251200),
        (dt.date(1969, 12, 31), 23, "196912", -1),
    ]


def test_time_zone_aware_timestamp_is_converted_to_utc(spark):
    timestamp = dt.datetime.fromisoformat("2024-03-18T01:00+02:00")
    assert with_date_and_hour(
        spark.range(1), dates.timestamp_literal(timestamp)
    ).first()[1:] == (day(17), 23)


def test_date_ranges_are_half_open_with_optional_bounds(frame):
    df = frame("d date", [(day(3),), (day(4),), (day(11),), (None,)])
    assert values(df.where(dates.in_range("d", day(4), day(11))), "d") == [day(4)]
    assert values(df.where(dates.in_range("d", end=day(4))), "d") == [day(3)]
    assert len(values(df.where(dates.in_range("d")), "d")) == 4
    assert values(df, dates.week_start("d")) == [
        dt.date(2024, 2, 26),
        day(4),
        day(11),
        None,
    ]


def test_random_values_match_expected_distributions_and_are_uncorrelated(spark):
    columns = [
        randomness.uniform(1, "id"),
        randomness.standard_normal(1, "id"),
        randomness.standard_normal(2, "id"),
    ]
    samples = np.array(spark.range(20_000).select(*columns).collect())
    assert samples.mean(axis=0) == pytest.approx([0.5, 0, 0], abs=0.03)
    assert np.cov(samples.T) == pytest.approx(np.diag([1 / 12, 1, 1]), abs=0.04)
    assert abs(np.corrcoef(samples[1:, 1], samples[:-1, 1])[0, 1]) < 0.03


def test_hash_depends_on_null_position(frame):
    assert (
        len(
            set(
                values(
                    frame("a int, b int", [(1, None), (None, 1)]),
                    randomness.random_bits(0, "a", "b"),
                )
            )
        )
        == 2
    )


def test_weighted_choice_skips_zero_weights_and_rejects_negative_weights(spark):
    assert set(
        values(
            spark.range(2000),
            randomness.weighted_choice({0: 0, 1: 3, 2: 1, 3: 0}, 0, "id"),
        )
    ) == {1, 2}
    with pytest.raises(ValueError, match="negative"):
        randomness.weighted_choice({0: -1}, 0, "id")


def test_deterministic_uuids_are_valid_and_distinct(spark):
    ids = values(
        spark.range(100),
        explode(array(*(randomness.deterministic_uuid(name, "id") for name in "ab"))),
    )
    assert len(set(ids)) == 200
    assert all(
        str(uuid.UUID(uuid_str)) == uuid_str and uuid.UUID(uuid_str).version == 3
        for uuid_str in ids
    )
