import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from coppice.operators import drift
from coppice.operators.drift import sides as sides_module
from coppice.operators.drift import sketches
from tests.brute_force import finite, ks_distance, wasserstein_distance
from tests.building import INF, NAN, day, stop
from tests.comparing import assert_rows_equal

NULL_AND_NON_FINITE_VALUES = [None, NAN, INF, -INF]


def make_drift_input(frame, baseline, current):
    return drift.two_sides(
        frame("x double", zip(baseline)), frame("x double", zip(current)), ["x"]
    )


def wasserstein(combined_df):
    return drift.wasserstein(combined_df, col("is_current"), ["x"])


@pytest.fixture(
    params=[0, sides_module.MAX_VALUE_BUCKETS], ids=["wide buckets", "narrow buckets"]
)
def any_buckets(request, monkeypatch):
    monkeypatch.setattr(sides_module, "MAX_VALUE_BUCKETS", request.param)


def test_known_shift_produces_expected_distances(frame):
    shifted_df = make_drift_input(
        frame,
        [1.0, 2.0, 3.0, 4.0, *NULL_AND_NON_FINITE_VALUES],
        [3.0, 4.0, 5.0, 6.0, NAN],
    )
    assert_rows_equal(
        drift.ks_test(shifted_df, ["x"]).drop("p_value"), [("x", 4, 4, 0.5, False)]
    )
    assert_rows_equal(
        wasserstein(shifted_df), [("x", 4, 4, 2.0, 2 / math.sqrt(1.25), True)]
    )


def test_identical_distributions_have_zero_distance(frame):
    combined_df = make_drift_input(
        frame, [0.1, 0.7, 0.7, -0.0] * 3, [0.1, 0.7, 0.7, 0.0, None]
    )
    assert drift.ks_test(combined_df, ["x"]).first()[3:] == (0.0, 1.0, False)
    assert wasserstein(combined_df).first()[3:] == (0.0, 0.0, False)


def test_empty_sample_produces_null_statistics(frame):
    assert_rows_equal(
        drift.ks_test(make_drift_input(frame, [], []), ["x"]),
        [("x", 0, 0, None, None, None)],
    )
    assert_rows_equal(
        wasserstein(make_drift_input(frame, [1.0], NULL_AND_NON_FINITE_VALUES)),
        [("x", 1, 0, None, None, None)],
    )


@pytest.mark.usefixtures("any_buckets")
def test_distances_match_brute_force_on_tied_and_extreme_values(frame):
    rng = np.random.default_rng(0)
    a = np.r_[
        rng.normal(size=400), rng.normal(size=400).round(1), np.full(400, 0.5), -1e9
    ]
    b = np.r_[rng.normal(0.3, size=200), rng.normal(size=200).round(1), 1e12]
    combined_df = make_drift_input(frame, a.tolist(), b.tolist())
    assert drift.ks_test(combined_df, ["x"]).first().ks == pytest.approx(
        ks_distance(a, b), rel=1e-12
    )
    assert wasserstein(combined_df).first().normed == pytest.approx(
        wasserstein_distance(a, b) / a.std()
    )


@pytest.mark.usefixtures("any_buckets")
def test_groups_share_one_baseline(frame):
    rng = np.random.default_rng(1)
    baseline = [*rng.normal(size=500).round(1).tolist(), *NULL_AND_NON_FINITE_VALUES]
    groups = {
        "tied": [*rng.normal(size=200).round(1).tolist(), NAN],
        "above": rng.normal(1, size=100).tolist(),
        "below": [-50.0, None],
        None: [0.0, 0.0],
        "unreadable": NULL_AND_NON_FINITE_VALUES,
    }
    current_df = frame(
        "g string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    ks_df = drift.ks_test(
        drift.two_sides(frame("x double", zip(baseline)), current_df, ["x"], ["g"]),
        ["x"],
        ["g"],
    )
    expected = [
        (g, 500, len(finite(x)), ks_distance(finite(baseline), finite(x)))
        for g, x in groups.items()
    ]
    assert_rows_equal(ks_df.select("g", "n_ref", "n_cur", "ks"), expected)


@pytest.mark.usefixtures("any_buckets")
def test_bucket_pruning_preserves_distances(frame):
    rng = np.random.default_rng(3)

    def generate_sample():
        size = rng.integers(1, 300)
        mean = rng.choice([0, 0.1, 2])
        std = rng.choice([1, 1e-3])
        return rng.normal(mean, std, size).round(rng.integers(0, 6))

    pairs = [(generate_sample(), generate_sample()) for _ in range(150)]
    baseline = rng.normal(size=2000).round(2)
    rows = [
        (g, bool(side), x)
        for g, pair in enumerate(pairs)
        for side in (0, 1)
        for x in pair[side].tolist()
    ]
    rows = frame("g int, later boolean, x double", rows)
    wasserstein_df = drift.wasserstein(rows, col("later"), ["x"], ["g"]).select(
        "g", "normed"
    )
    assert_rows_equal(
        wasserstein_df,
        [
            (g, wasserstein_distance(a, b) / max(a.std(), 0.001))
            for g, (a, b) in enumerate(pairs)
        ],
    )
    combined_df = drift.two_sides(
        frame("x double", zip(baseline)), rows.where("later"), ["x"], ["g"]
    )
    ks_df = drift.ks_test(combined_df, ["x"], ["g"]).select("g", "ks")
    assert_rows_equal(
        ks_df, [(g, ks_distance(baseline, b)) for g, (_, b) in enumerate(pairs)]
    )


def test_histograms_include_maximum_and_constant_values(frame):
    bins = (
        drift.histograms(
            make_drift_input(
                frame, [0.0, 1.0, 10.0, *NULL_AND_NON_FINITE_VALUES], [3.0, 3.0]
            ),
            ["x"],
        )
        .drop("feature")
        .collect()
    )
    assert len(bins) == 20
    assert_rows_equal(
        [row for row in bins if row.n],
        [
            ("current", 5, 3.0, 0.1, 2, 10.0),
            *(("reference", i, float(i), 1.0, 1, 1 / 3) for i in (0, 1, 9)),
        ],
    )


def test_flags_dataset_drift_when_at_least_half_of_tested_features_drift(frame):
    drift_flags = {
        "half": [True, False, None],
        "third": [True, False, False],
        "none": [None],
    }
    flags_df = frame(
        "g string, drifted boolean",
        [(name, x) for name, values in drift_flags.items() for x in values],
    )
    expected = [
        ("half", 2, 1, 0.5, True),
        ("third", 3, 1, 1 / 3, False),
        ("none", 0, 0, None, None),
    ]
    assert_rows_equal(drift.dataset_verdict(flags_df, ["g"]), expected)


def test_drift_report_returns_single_nested_row(frame):
    baseline_df = frame(
        "a double, b double, c double", [(float(i), float(i), None) for i in range(50)]
    )
    current_df = baseline_df.selectExpr("a + 100 AS a", "b", "c")
    (report,) = drift.drift_report(
        drift.two_sides(baseline_df, current_df, "abc"), "abc"
    ).collect()
    assert (report.n_features, report.n_drifted, report.dataset_drift) == (3, 1, False)
    assert [
        (m.feature, m.drifted, len(m.histograms or [])) for m in report.metrics
    ] == [
        ("a", True, 20),
        ("b", False, 20),
        ("c", None, 0),
    ]


@pytest.mark.parametrize("n_lanes", [1, sketches.N_LANES])
def test_sketches_stay_accurate_with_skewed_daily_volumes(frame, monkeypatch, n_lanes):
    monkeypatch.setattr(sketches, "N_LANES", n_lanes)
    rng = np.random.default_rng(2)
    daily_values = [
        5 + rng.random(40) / 1e9,
        5 + rng.random(700) / 2e9,
        np.array([NAN]),
        rng.normal(size=60_000),
        rng.normal(size=9_000).round(),
    ]
    rows = [
        (day(i + 1), x)
        for i, values in enumerate(daily_values)
        for x in values.tolist()
    ] + [(None, 1.0)]
    estimates = sorted(
        drift.ks_against_history(frame("date date, x double", rows), ["x"]).collect()
    )
    exact = [
        ks_distance(
            finite(np.concatenate([[], *daily_values[:i]])), finite(daily_values[i])
        )
        for i in range(len(daily_values))
    ]
    assert [row.ks for row in estimates] == pytest.approx(exact, abs=0.01)


def test_prepared_baseline_is_reused_and_produces_exact_distances(
    spark, frame, tmp_path
):
    rng = np.random.default_rng(3)
    reference = [*rng.normal(size=3000).round(2).tolist(), *NULL_AND_NON_FINITE_VALUES]
    groups = [
        rng.normal(shift, size=400).round(3).tolist() for shift in (0, 0.3, 50)
    ] + [NULL_AND_NON_FINITE_VALUES]
    drift.Baseline.prepared(
        spark, str(tmp_path), ["x"], lambda: frame("x double", zip(reference))
    )
    baseline = drift.Baseline.prepared(spark, str(tmp_path), ["x"], read_rows=stop)
    current_df = frame(
        "g int, x double", [(g, x) for g, values in enumerate(groups) for x in values]
    )
    expected = [
        (g, 3000, ks_distance(finite(reference), finite(values)))
        for g, values in enumerate(groups)
    ]
    assert_rows_equal(
        baseline.ks_test(current_df, ["g"]).select("g", "n_ref", "ks"), expected
    )
