"""Verify that daily and incremental jobs join only stored rows matching the batch keys, regardless of history size."""

import pytest

from coppice.operators import labelling, lookups, skew
from coppice.plans import inference
from coppice.streaming import jobs
from coppice.streaming.feeds import FileStreamSource
from tests.building import TREES, day, feature_row, observation, version, write_table

OLD_KEYS = [f"old{i}" for i in range(5000)]
NEW_KEYS = [f"new{i}" for i in range(20)]


@pytest.fixture
def joined_sizes(monkeypatch):
    """Record the row count on each side of every label join and feature lookup."""
    row_counts = []

    def salted_join_spy(rows, table, *args, **kwargs):
        row_counts.extend([rows.count(), table.count()])
        return skew.salted_join(rows, table, *args, **kwargs)

    for module in (labelling, lookups):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    return row_counts


def test_daily_inference_joins_only_batch_keys_even_with_old_feature_dates(
    make_workspace, joined_sizes
):
    tables = {
        "raw_data": [observation(key, day(1)) for key in OLD_KEYS]
        + [observation(key, day(20)) for key in NEW_KEYS],
        "raw_labels": [(key, 0, 0) for key in OLD_KEYS + NEW_KEYS],
        "feature_store": [feature_row(key, day(1)) for key in OLD_KEYS + NEW_KEYS],
    }
    workspace = make_workspace(
        tables | {"model_versions": [version(1)], "forest_trees": TREES}
    )
    assert inference.run_inference(workspace).where("prediction = 0").count() == 20
    assert {
        metric.n_cur for metric in inference.report_drift(workspace).first().metrics
    } == {20}
    assert len(joined_sizes) == 6 and max(joined_sizes) < 30


def test_late_arriving_labels_join_only_matching_observations(
    make_workspace, tmp_path, joined_sizes
):
    workspace = make_workspace()
    sources = [FileStreamSource(str(tmp_path / name)) for name in ("rows", "labels")]
    write_table(
        tmp_path / "rows/0.parquet",
        "raw_data",
        [observation(key, day(1)) for key in OLD_KEYS + NEW_KEYS],
    )
    write_table(
        tmp_path / "labels/0.parquet", "raw_labels", [(key, 0, 0) for key in OLD_KEYS]
    )
    jobs.pair_new_rows(workspace, *sources)
    joined_sizes.clear()
    write_table(
        tmp_path / "labels/1.parquet", "raw_labels", [(key, 0, 1) for key in NEW_KEYS]
    )
    assert (
        jobs.pair_new_rows(workspace, *sources).count() == 5020
        and max(joined_sizes) < 30
    )
