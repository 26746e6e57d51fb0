"""Test the training and release queries on a small synthetic dataset with edge-case rows."""

import datetime as dt

import pytest

from coppice.queries import releases, training
from tests.building import (
    INF,
    NAN,
    NOON,
    day,
    stage_event,
    feature_row,
    make_iris_rows,
    history,
    observation,
    version,
    write_table,
)

# 90 regular labelled rows before the latest date, three more from joining on a duplicate key, and one with a null date.
N_VALID_ROWS = 94


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    tables = history(120)
    tables["raw_data"] += [
        tables["raw_data"][0],
        observation("undated", None),
        observation(None, day(2)),
        observation("unlabelled", day(9)),
        *(
            observation(key, date)
            for key in ("nan", "infinite", "featureless")
            for date in (day(1), day(4))
        ),
    ]
    tables["raw_labels"] += [tables["raw_labels"][0], ("k1", 0, -1), ("k2", 0, None)]
    tables["raw_labels"] += [
        (key, 0, 0) for key in ("undated", None, "nan", "infinite", "featureless")
    ]
    tables["feature_store"] += [
        feature_row("undated", None, 4.0),
        feature_row("nan", None, NAN),
    ]
    tables["feature_store"] += [feature_row("infinite", day(1), INF)]
    # Version 8 was deleted after it had been archived.
    tables |= {
        "model_versions": [version(7)],
        "stage_events": [stage_event(1, 8, "Archived")],
    }
    tables["arrivals"] = [
        (i, 1, NOON + dt.timedelta(days=10), *row)
        for i, row in enumerate(make_iris_rows(30, 1))
    ] * 2
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in ("arrivals", *releases.RELEASE_TABLES):
        write_table(tables_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(tables_dir)


def test_holdout_training_uses_25_percent_test_split(spark, small_dir):
    (row,) = training.holdout_training_job(spark, small_dir).collect()
    assert (row.n_train, row.n_test) == (N_VALID_ROWS - 24, 24)
    assert min(row.cv_accuracy, row.test_accuracy) >= 0.9


def test_training_and_validation(spark, small_dir):
    (row,) = releases.train_and_validate_job(spark, small_dir).collect()
    assert (row.version, row.n_train, row.n_test, row.validation, row.stage) == (
        8,
        65,
        29,
        "passed",
        "Staging",
    )
    assert row.accuracy == row.n_correct / row.n_test


def test_staging_release_scores_all_rows_for_latest_date(spark, small_dir):
    rows = releases.staging_release_job(spark, small_dir).collect()
    assert len(rows) == 33 and {(row.date, row.version, row.stage) for row in rows} == {
        (day(4), 8, "Staging")
    }
    assert {row.id for row in rows if row.prediction is None} == {
        "nan",
        "infinite",
        "featureless",
    }
    assert (
        sum(
            row.prediction == int(row.id[1:]) % 3
            for row in rows
            if row.prediction is not None
        )
        >= 27
    )


def test_full_lifecycle_ingests_before_training(spark, small_dir):
    (row,) = releases.full_lifecycle_job(spark, small_dir).collect()
    assert (row.n_arrivals, row.n_test) == (30, N_VALID_ROWS + 30 - 86)
    assert (row.promoted_version, row.scored_date, row.n_scored, row.dataset_drift) == (
        8,
        day(11),
        30,
        False,
    )
