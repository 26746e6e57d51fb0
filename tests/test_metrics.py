import math

import numpy as np
import pytest

from coppice.operators import metrics, roc
from coppice.operators.versions import apply_validation_gate
from coppice.schemas import SPECIES_BY_FEATURES as PROBLEM
from tests.brute_force import area_under_curve
from tests.building import INF, NAN
from tests.comparing import assert_rows_equal


@pytest.fixture
def scored(frame):
    valid_rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 2.0)]
    return frame(
        "target double, prediction double",
        [*valid_rows, (3.0, 3.0), (None, 1.0), (1.0, None), (NAN, NAN)],
    )


def test_validation_gate_passes_at_threshold_and_skips_empty_input(scored):
    assert_rows_equal(
        apply_validation_gate(metrics.accuracy(scored, PROBLEM), 0.8),
        [(5, 4, 4, 0.8, "passed", "Staging")],
    )
    assert_rows_equal(
        apply_validation_gate(metrics.accuracy(scored.limit(0), PROBLEM), 0.8),
        [(0, 0, 0, None, "skipped", "None")],
    )


def test_confusion_matrix_is_normalized_by_grand_total(scored):
    expected = [
        ("setosa", 0.2, 0.2, 0.0),
        ("versicolor", 0.0, 0.4, 0.0),
        ("virginica", 0.0, 0.0, 0.2),
    ]
    assert_rows_equal(metrics.normalized_confusion_matrix(scored, PROBLEM), expected)


def test_confusion_counts_include_zeros_for_absent_classes(scored):
    cells = metrics.confusion_counts(scored.where("target = 0"), PROBLEM).collect()
    assert [cell.n for cell in cells] == [1, 1, 0, 0, 0, 0, 0, 0, 0]


def test_weighted_scores(scored):
    precision = (2 * 1 + 2 * 2 / 3 + 1) / 5
    f1 = (2 * 2 / 3 + 2 * 0.8 + 1) / 5
    assert_rows_equal(
        metrics.weighted_scores(scored, PROBLEM), [(5, precision, 0.8, f1)]
    )


def test_log_loss_clips_probabilities_and_treats_missing_as_zero(frame):
    zero_probability_rows = [
        (2.0, [0.5, 0.5]),
        (0.0, [None, 1.0]),
        (0.0, [NAN]),
        (0.0, [-1.0]),
        (1.0, []),
    ]
    df = frame(
        "target double, probability array<double>",
        [
            *zero_probability_rows,
            (0.0, [INF]),
            (1.0, [0.9, 0.5]),
            (0.0, None),
            (NAN, [1.0]),
            (-1.0, [1.0]),
        ],
    )
    assert_rows_equal(
        metrics.cross_entropy(df, PROBLEM),
        [(7, (5 * -math.log(1e-15) + math.log(2)) / 7)],
    )


def test_tied_scores_produce_single_roc_point(frame):
    rows = [
        (0.0, [0.9]),
        (0.0, [0.5]),
        (1.0, [0.5]),
        (2.0, [-0.0]),
        (2.0, [0.0]),
        (0.0, [NAN]),
        (None, [0.7]),
    ]
    curves_df = roc.roc_curves(
        frame("target double, probability array<double>", rows), PROBLEM
    )
    assert_rows_equal(
        curves_df,
        [
            (0, 0.9, 1, 0, 0.5, 0.0),
            (0, 0.5, 2, 1, 1.0, 1 / 3),
            (0, 0.0, 2, 3, 1.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("areas", "tolerance"), [(roc.roc_areas, 1e-12), (roc.estimate_roc_areas, 0.005)]
)
def test_auc_matches_reference_across_score_distributions(frame, areas, tolerance):
    rng = np.random.default_rng(0)
    targets = rng.integers(3, size=600)
    signal = rng.random(600) * 0.7 + 0.3 * (targets == 0)
    scores = {
        "spread": signal,
        "tied": signal.round(1),
        "crowded": 0.5 + signal / 1e9,
        None: signal * 1e6 - 5e5,
    }
    rows = [
        (name, float(t), [float(x)])
        for name, values in scores.items()
        for t, x in zip(targets, values)
    ]
    result = areas(
        frame("name string, target double, probability array<double>", rows),
        PROBLEM,
        ["name"],
    ).collect()
    assert len(result) == 12
    for row in result:
        x = scores[row.name]
        expected_auc = (
            area_under_curve(x[targets == 0], x[targets != 0])
            if row.class_id == 0
            else None
        )
        assert row.auc == pytest.approx(expected_auc, abs=tolerance)
