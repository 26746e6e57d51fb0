import numpy as np
import pytest

from coppice.models.mixtures import (
    MIXTURE_SCHEMA,
    Gaussian,
    MixtureSettings,
    fit_mixtures,
)
from coppice.models.sampling import repeat_labels, sample_gaussians, synthesize
from coppice.problem import Problem
from tests.brute_force import mixture_log_likelihood
from tests.building import NAN
from tests.comparing import assert_rows_equal

PROBLEM_2D = Problem(("x", "y"), "label", ("a", "b", "c"))
POINTS_SCHEMA = "label int, x double, y double"
IDENTITY_MATRIX = [[1.0, 0.0], [0.0, 1.0]]


def test_fit_mixtures_recovers_clusters_and_skips_small_classes(frame):
    rng = np.random.default_rng(0)
    points = np.r_[
        rng.normal([0, 1000], [1, 10], (300, 2)),
        rng.normal([10, 1100], [1, 10], (100, 2)),
    ]
    rows = (
        [(0, *point) for point in points.tolist()]
        + [(1, 1.0, 2.0)] * 9
        + [(1, NAN, 1.0), (None, 1.0, 1.0)]
    )
    large, small = sorted(
        fit_mixtures(
            frame(POINTS_SCHEMA, rows), PROBLEM_2D, MixtureSettings(2, 10, 12)
        ).collect()
    )
    assert (large.weight, small.weight) == pytest.approx((0.75, 0.25), abs=0.01)
    assert small.mean == pytest.approx(points[300:].mean(axis=0), abs=0.1)
    parameters = (
        [np.array(row[name]) for row in (large, small)]
        for name in ("weight", "mean", "cov")
    )
    assert large.log_likelihood == pytest.approx(
        mixture_log_likelihood(points, *parameters)
    )


def test_covariances_are_positive_definite_for_duplicate_collinear_and_outlier_rows(
    frame,
):
    rows = [(0, 1.0, 2.0)] * 12 + [(1, float(i), 2.0 * i) for i in range(12)]
    rows += [(2, float(i), float(i % 5)) for i in range(30)] + [(2, 1e9, 0.0)]
    components = fit_mixtures(
        frame(POINTS_SCHEMA, rows), PROBLEM_2D, MixtureSettings(10, 2, 4)
    ).collect()
    assert len(components) == 30 and sum(
        row.weight for row in components
    ) == pytest.approx(3)
    for row in components:
        assert np.isfinite(
            [row.log_likelihood, *row.mean, *np.linalg.cholesky(row.cov).ravel()]
        ).all()


def test_synthesize_returns_no_rows_for_empty_input(frame):
    assert synthesize(
        fit_mixtures(frame(POINTS_SCHEMA, []), PROBLEM_2D),
        PROBLEM_2D.features,
        10,
        seed=0,
    ).isEmpty()


def test_synthesize_samples_components_by_weight_and_filters_by_class(frame):
    components = [
        (0, 0, 1.0, -100.0),
        (1, 0, 0.8, 0.0),
        (1, 1, 0.2, 100.0),
        (1, 2, 0.0, 1e6),
    ]
    mixtures = frame(
        MIXTURE_SCHEMA,
        [
            (c, i, 10, weight, [x, 0.0], IDENTITY_MATRIX, 0.0)
            for c, i, weight, x in components
        ],
    )
    pdf = synthesize(
        mixtures, PROBLEM_2D.features, 5000, seed=0, only_class=1
    ).toPandas()
    assert len(pdf) == 5000 and set(pdf.label) == {1} and pdf.x.between(-10, 110).all()
    assert (pdf.x > 50).mean() == pytest.approx(0.2, abs=0.02)
    with pytest.raises(ValueError, match="class 2"):
        synthesize(mixtures, PROBLEM_2D.features, 1, seed=0, only_class=2)


def test_samples_preserve_perfect_correlation_and_are_independent_of_partitioning(
    spark,
):
    singular_gaussians = {
        0: Gaussian(10, np.array([1.0, 2.0]), np.array([[1.0, 2.0], [2.0, 4.0]]))
    }
    labels_df = repeat_labels(spark, {0: 200})
    rows = sample_gaussians(
        labels_df, singular_gaussians, PROBLEM_2D.features, seed=0
    ).collect()
    assert [row.y for row in rows] == pytest.approx(
        [2 * row.x for row in rows], abs=1e-6
    )
    assert_rows_equal(
        sample_gaussians(
            labels_df.repartition(3), singular_gaussians, PROBLEM_2D.features, seed=0
        ),
        rows,
    )
