"""Test streaming recovery by failing each job mid-batch and restarting it with late-arriving rows."""

import datetime as dt
import os
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from coppice.schemas import SCHEMAS
from coppice.sources.tables import Table
from coppice.streaming import jobs
from coppice.streaming.feeds import FileStreamSource, replay_table
from coppice.support import files
from tests.building import (
    NAN,
    NOON,
    TREES,
    arrival,
    day,
    feature_row,
    log,
    observation,
    stop,
    version,
    write_table,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to a table's stream source and returns that source."""
    file_counter = count()

    def add_file(name, rows):
        write_table(
            tmp_path / "feeds" / name / f"{next(file_counter)}.parquet", name, rows
        )
        return FileStreamSource(str(tmp_path / "feeds" / name), files_per_batch=1)

    return add_file


@contextmanager
def stopping_after_a_write_to(table):
    original_write_json = files.write_json

    def write_then_fail(spark, path, value):
        original_write_json(spark, path, value)
        if f"/{table}/_versions/" in path:
            stop()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(files, "write_json", write_then_fail)
        yield


def test_multi_file_table_is_replayed_in_place_with_partition_column(
    spark, frame, make_workspace, tmp_path
):
    table = Table(
        spark, str(tmp_path / "stored"), SCHEMAS["raw_data"], partition_by="date"
    )
    table.append(
        frame(table.schema, [observation(str(i), day(i)) for i in (1, 2, 3, 4)])
    )
    workspace = make_workspace()
    source = replay_table(table, n_batches=2)
    assert source == FileStreamSource(table.path, files_per_batch=2)
    jobs.merge_new_features(workspace, source)
    assert_rows_equal(
        workspace.features.read(),
        [feature_row(str(i), day(i), 2.0) for i in (1, 2, 3, 4)],
    )


def test_duplicate_arrivals_are_ingested_exactly_once(make_workspace, deliver):
    workspace = make_workspace()
    source = deliver("arrivals", [arrival(1, NOON), arrival(2, NOON), arrival(2, NOON)])
    with stopping_after_a_write_to("feature_store"):
        jobs.ingest_new_arrivals(workspace, source)
    deliver(
        "arrivals", [arrival(1, NOON), arrival(3, dt.datetime(2001, 1, 1), None, None)]
    )
    jobs.ingest_new_arrivals(workspace, source)
    tables = ("raw_data", "raw_labels", "feature_store")
    raw, labels, features = (
        sorted(workspace.read(name).select("id", "hour").collect()) for name in tables
    )
    assert raw == labels == features and len(raw) == 3


def test_merge_keeps_max_observation_per_key_regardless_of_arrival_order(
    make_workspace, deliver
):
    workspace = make_workspace(
        {"feature_store": [feature_row("a", day(9), 99.0), feature_row("kept", day(9))]}
    )
    source = deliver(
        "raw_data",
        [
            observation("a", None, None),
            observation("b", day(2)),
            observation("c", day(1)),
        ],
    )
    with stopping_after_a_write_to("feature_store"):
        jobs.merge_new_features(workspace, source)
    deliver(
        "raw_data",
        [
            observation("b", day(1), 7.0),
            observation("c", day(1), NAN),
            observation(None, day(1)),
        ],
    )
    jobs.merge_new_features(workspace, source)
    upserted_rows = [
        feature_row("a", None, None),
        feature_row("b", day(2), 2.0),
        feature_row("c", day(1), NAN),
    ]
    assert_rows_equal(
        workspace.features.read(), [*upserted_rows, feature_row("kept", day(9))]
    )
    assert workspace.features.storage.versions() == [0, 1, 2]


def test_scores_only_new_files_even_with_old_modification_time(make_workspace, deliver):
    tables = {
        "feature_store": [feature_row("a", day(1), 8.0)],
        "model_versions": [version(1)],
        "forest_trees": TREES,
    }
    workspace = make_workspace(tables)
    source = deliver("raw_data", [observation("a", day(5)), observation(None, None)])
    with stopping_after_a_write_to("scored_stream"):
        jobs.score_new_observations(workspace, source)
    workspace.registry.register(workspace.config.model_name, "run", "poor", [])
    deliver("raw_data", [observation("a", day(1))])
    os.utime(f"{source.folder}/1.parquet", (1e9, 1e9))
    scores = jobs.score_new_observations(workspace, source).select(
        "date", "version", "prediction"
    )
    assert_rows_equal(scores, [(day(5), 1, 1.0), (None, 1, None), (day(1), 2, 0.0)])


def test_label_join_appends_matches_exactly_once_regardless_of_arrival_order(
    make_workspace, deliver
):
    workspace = make_workspace()
    observations = deliver(
        "raw_data",
        [observation(key, day(1)) for key in ("both", "early", "alone", None)],
    )
    labels = deliver("raw_labels", [("both", 0, 0), ("late", 0, None), (None, 0, 1)])
    with stopping_after_a_write_to("raw_data"):
        jobs.pair_new_rows(workspace, observations, labels)
    with stopping_after_a_write_to("labelled_history"):
        jobs.pair_new_rows(workspace, observations, labels)
    deliver("raw_data", [observation("both", day(1)), observation("late", None)])
    deliver("raw_labels", [("both", 0, 1), ("early", 0, 2)])
    joined_df = jobs.pair_new_rows(workspace, observations, labels).select(
        "id", "target"
    )
    assert_rows_equal(
        joined_df, [("both", 0), ("both", 1)] * 2 + [("early", 2), ("late", None)]
    )


def test_late_rows_update_drift_for_their_event_date(make_workspace, deliver):
    tables = {
        "model_versions": [version(1, run_id="r")],
        "run_log": log(
            ("r", "tag", "train_dataset_path", "train"),
            ("r", "tag", "train_dataset_version", "0"),
        ),
        "dataset_snapshots": [("train", 0, x, x, x, x, 0.0) for x in (1.0, 2.0)],
    }
    workspace = make_workspace(tables)
    source = deliver(
        "feature_store",
        [
            feature_row("a", day(1)),
            feature_row("b", day(2), 9.0),
            feature_row("c", None),
        ],
    )
    with stopping_after_a_write_to("feature_store"):
        jobs.monitor_new_features(workspace, source)
    deliver(
        "feature_store", [feature_row("d", day(1), 2.0), feature_row("e", day(3), NAN)]
    )
    drift_df = (
        jobs.monitor_new_features(workspace, source)
        .where("feature = 'pl_norm'")
        .select("date", "n_cur", "ks")
    )
    assert_rows_equal(drift_df, [(day(1), 2, 0.0), (day(2), 1, 1.0), (day(3), 0, None)])
