"""Drift detection for numeric features between baseline and current data.

Non-finite values are ignored. Distances are exact, yet most values are never shuffled: per-bucket counts
determine both empirical CDFs at the bucket boundaries, and only buckets whose contents could change
the result are sorted. This scans the input three times, so materialize it first if it is expensive to compute.
"""

from coppice.operators.drift.area import wasserstein
from coppice.operators.drift.baselines import Baseline
from coppice.operators.drift.ks import SIGNIFICANCE, ks_test
from coppice.operators.drift.report import (
    DRIFT_SHARE,
    dataset_verdict,
    drift_report,
    histograms,
)
from coppice.operators.drift.sides import split_sides, two_sides
from coppice.operators.drift.sketches import ks_against_history

__all__ = [
    "DRIFT_SHARE",
    "SIGNIFICANCE",
    "Baseline",
    "dataset_verdict",
    "drift_report",
    "histograms",
    "ks_against_history",
    "ks_test",
    "split_sides",
    "two_sides",
    "wasserstein",
]
