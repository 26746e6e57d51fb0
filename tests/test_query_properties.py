"""Check invariants and statistical properties of randomized, approximate and model-training queries."""

import json
import math

import numpy as np
import pytest

from coppice.queries import (
    datasets,
    documents,
    drift,
    evaluation,
    ingestion,
    synthesis,
    training,
)
from coppice.queries.common_sql import FEATURES as FEATURE_LIST
from coppice.queries.common_sql import (
    FINITE_FEATURES,
    LABELLED_ROWS_CTE,
    STORED_FEATURES_CTE,
)
from coppice.queries.datasets_sql import DECODE_LABELS
from coppice.queries.evaluation_sql import ROC_AUC
from coppice.schemas import FEATURES, MEASUREMENTS
from tests.brute_force import ks_distance, largest_remainder, mixture_log_likelihood
from tests.building import day
from tests.comparing import assert_rows_equal, connect

VALID_ROW_PREDICATE = f"{FINITE_FEATURES} AND target IN (0, 1, 2)"
PAIRS_WITH_FEATURES_SQL = f"WITH {LABELLED_ROWS_CTE}, {STORED_FEATURES_CTE} FROM pairs LEFT JOIN stored_features USING (id, hour)"
HISTORY_SQL = f"{PAIRS_WITH_FEATURES_SQL} SELECT id, hour, {FEATURE_LIST}, target::DOUBLE WHERE NOT is_latest"


@pytest.fixture(scope="module")
def sql(data_dir):
    with connect(data_dir) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


@pytest.fixture(scope="module")
def species(sql):
    """Return a measurement matrix for each class, excluding specimens with non-finite values."""
    rows = np.array(
        sql(f"SELECT label, {', '.join(MEASUREMENTS)} FROM specimens"), dtype=float
    )
    return {
        label: rows[np.isfinite(rows).all(axis=1) & (rows[:, 0] == label), 1:]
        for label in range(3)
    }


def get_current_rows(sql, dataset):
    latest_sql = f"FROM dataset_snapshots WHERE path = 'prod/{dataset}_dataset' QUALIFY version = max(version) OVER ()"
    return sql(
        f"SELECT {FEATURE_LIST}, target FROM ({latest_sql}) WHERE {VALID_ROW_PREDICATE}"
    )


def assert_stratified(population, sample):
    in_sample = population.specimen_id.isin(sample.specimen_id)
    per_label = in_sample.groupby(population.label, dropna=False)
    assert per_label.sum().tolist() == largest_remainder(
        math.floor(0.7 * len(population)), per_label.size().tolist()
    )
    assert abs(in_sample.corr(population.specimen_id.rank())) < 0.06


def test_seed_datasets(spark, data_dir, sql):
    result = datasets.seed_datasets_job(spark, data_dir)
    assert_rows_equal(result.drop("position", "split"), sql(DECODE_LABELS))
    pdf = result.toPandas()
    assert_stratified(pdf, pdf[pdf.split == "train_val"])
    assert sorted(pdf.position) == list(range(1, len(pdf) + 1))
    assert abs(pdf.position.corr(pdf.specimen_id.rank())) < 0.06
    position_cols = ("specimen_id", "position")
    assert_rows_equal(
        datasets.shuffle_rows(spark, data_dir).select(*position_cols),
        result.select(*position_cols),
    )


def test_data_preparation(spark, data_dir, sql):
    result = datasets.data_prep_job(spark, data_dir)
    assert_rows_equal(result.drop("split"), sql(DECODE_LABELS))
    pdf = result.toPandas()
    assert set(pdf.split) == {"train", "validation"}
    assert_stratified(pdf, pdf[pdf.split == "train"])


def test_stratified_splits_and_folds(spark, data_dir):
    two_way = datasets.stratified_split(spark, data_dir).toPandas()
    assert_stratified(two_way, two_way[two_way.split == "train"])
    three_way = datasets.train_val_test_split(spark, data_dir).toPandas()
    assert_stratified(three_way, three_way[three_way.split != "test"])
    assert_stratified(
        three_way[three_way.split != "test"], three_way[three_way.split == "train"]
    )
    folds = datasets.stratified_folds(spark, data_dir).toPandas()
    for _, group in folds.groupby("label", dropna=False):
        assert np.ptp(np.bincount(group.fold, minlength=5)) <= 1


def test_train_test_split(spark, data_dir, sql):
    result = datasets.train_test_split(spark, data_dir)
    expected = sql(HISTORY_SQL)
    assert_rows_equal(result.drop("split"), expected)
    assert result.where("split = 'train'").count() == math.floor(0.7 * len(expected))


def test_training_job(spark, data_dir, sql):
    pdf = training.training_job(spark, data_dir).toPandas()
    expected = sql(f"{HISTORY_SQL} AND {VALID_ROW_PREDICATE}")
    assert_rows_equal(pdf.iloc[:, :7].itertuples(index=False), expected)
    test_pdf = pdf[pdf.split == "test"]
    assert len(pdf) - len(test_pdf) == math.floor(0.7 * len(expected))
    assert (test_pdf.prediction == test_pdf.target).mean() >= 0.8
    assert [(*set(pdf.version),)] == sql(
        "SELECT max(version) + 1 FROM model_versions WHERE name = 'species_forest'"
    )


def test_forest_fit(spark, data_dir, sql):
    pdf = training.forest_fit(spark, data_dir).toPandas()
    assert_rows_equal(
        pdf.iloc[:, :5].itertuples(index=False), get_current_rows(sql, "test")
    )
    probabilities = pdf[["p0", "p1", "p2"]].to_numpy()
    assert probabilities.min() >= 0 and np.allclose(probabilities.sum(axis=1), 1)
    assert (pdf.prediction == probabilities.argmax(axis=1)).all()
    assert (pdf.prediction == pdf.target).mean() >= 0.8


def test_balanced_forest_fit(spark, data_dir, sql):
    pdf = training.balanced_forest_fit(spark, data_dir).toPandas()
    assert np.allclose(
        pdf.weight * pdf.n_train, len(get_current_rows(sql, "train")) / 3
    )
    assert pdf.n_test.sum() == len(get_current_rows(sql, "test"))
    assert pdf.recall.mean() >= 0.75


def test_grid_search(spark, data_dir, sql):
    pdf = training.grid_search_cv(spark, data_dir).toPandas()
    assert (
        pdf.n_estimators.tolist() == [30, 50] * 4
        and pdf.criterion.tolist() == ["gini"] * 4 + ["entropy"] * 4
    )
    assert set(pdf.n_rows) == {len(get_current_rows(sql, "train"))}
    assert np.allclose(np.stack(pdf.fold_accuracies).sum(axis=1) / 5, pdf.mean_accuracy)
    assert pdf[pdf.is_best].candidate.tolist() == [pdf.mean_accuracy.idxmax()]
    assert pdf.mean_accuracy.max() >= 0.8


def test_out_of_bag_accuracy(spark, data_dir, sql):
    pdf = training.oob_accuracy(spark, data_dir).toPandas()
    assert_rows_equal(
        pdf.iloc[:, :5].itertuples(index=False), get_current_rows(sql, "train")
    )
    assert pdf.oob_trees.mean() == pytest.approx(30 / math.e, abs=0.5)
    scored_pdf = pdf[pdf.oob_trees > 0]
    assert np.allclose(
        pdf.oob_accuracy, (scored_pdf.oob_prediction == scored_pdf.target).mean()
    )
    assert pdf.oob_accuracy[0] >= 0.8


def test_weekly_retraining(spark, data_dir, sql):
    pdf = training.weekly_retraining_backtest(spark, data_dir).toPandas()
    weekly_sql = f"{PAIRS_WITH_FEATURES_SQL} SELECT date_trunc('week', date)::DATE AS week, count(*) AS n WHERE {VALID_ROW_PREDICATE} GROUP BY 1"
    sizes_sql = f"SELECT week, sum(n) OVER (ORDER BY week) - n AS n_train, n FROM ({weekly_sql}) WHERE week IS NOT NULL"
    assert_rows_equal(
        pdf.iloc[:, :3].itertuples(index=False), sql(f"{sizes_sql} QUALIFY n_train > 0")
    )
    assert pdf.n_correct.sum() / pdf.n_test.sum() >= 0.8


def test_approximate_roc_auc(spark, data_dir, sql):
    estimates = sorted(map(tuple, evaluation.roc_auc_approx(spark, data_dir).collect()))
    for estimate, exact in zip(estimates, sorted(sql(ROC_AUC)), strict=True):
        assert estimate == pytest.approx(exact, abs=0.005)


def test_approximate_daily_ks_statistic(spark, data_dir, sql):
    stored = sql(
        f"SELECT date, {FEATURE_LIST} FROM feature_store WHERE date IS NOT NULL"
    )
    dates = np.array([row[0] for row in stored])
    values = np.array([row[1:] for row in stored], dtype=float)
    rows = drift.drift_ks_approx(spark, data_dir).collect()
    assert len(rows) == 4 * len(set(dates))
    for row in rows:
        x = values[:, FEATURES.index(row.feature)]
        reference = x[np.isfinite(x) & (dates < row.date)]
        current = x[np.isfinite(x) & (dates == row.date)]
        assert (row.n_ref, row.n_cur) == (len(reference), len(current))
        assert row.ks == pytest.approx(ks_distance(reference, current), abs=0.01)


def test_drift_section_extraction(spark, data_dir, sql):
    def parse_section(body):
        try:
            return json.loads(body).get("data_drift")
        except (TypeError, ValueError):
            return None

    expected = {
        profile: parse_section(body)
        for profile, body in sql("SELECT profile_id, body FROM drift_profiles")
    }
    rows = documents.json_section(spark, data_dir).collect()
    assert {
        row.profile_id: json.loads(row.section) if row.found else row.section
        for row in rows
    } == expected
    structs = {
        row.profile_id: row.data_drift
        for row in documents.json_inferred_table(spark, data_dir).collect()
    }
    assert structs.keys() == {
        profile for profile in expected if expected[profile] is not None
    }
    for profile, struct in structs.items():
        assert [metric.feature for metric in struct.metrics] == [
            m["feature"] for m in expected[profile]["metrics"]
        ]


def test_weighted_draw(spark, data_dir, sql):
    weights = dict(
        sql(
            "SELECT target, count(*) FROM raw_labels WHERE target IN (0, 1, 2) GROUP BY 1"
        )
    )
    pdf = synthesis.weighted_draw(spark, data_dir).toPandas().sort_values("draw")
    assert pdf.draw.tolist() == list(range(1, sum(weights.values()) + 1))
    for sample in (pdf, pdf[: len(pdf) // 2]):
        for target, weight in weights.items():
            n, p = len(sample), weight / len(pdf)
            assert (sample.target == target).sum() == pytest.approx(
                n * p, abs=5 * math.sqrt(n * p * (1 - p))
            )


def test_gaussian_sample(spark, data_dir, species):
    pdf = synthesis.gaussian_sample(spark, data_dir).toPandas()
    for label, real in species.items():
        assert sorted(pdf[pdf.label == label].draw) == list(range(1, len(real) + 1))
        synthetic = pdf[pdf.label == label][list(MEASUREMENTS)].to_numpy()
        std = real.std(axis=0)
        assert (
            abs(synthetic.mean(axis=0) - real.mean(axis=0))
            < 5 * std / math.sqrt(len(real))
        ).all()
        assert (
            abs(np.cov(synthetic.T) - np.cov(real.T))
            < 8 * np.outer(std, std) / math.sqrt(len(real))
        ).all()


def test_mixture_fit(spark, data_dir, species):
    rows = synthesis.class_mixture_fit(spark, data_dir).sort("component").collect()
    for label, real in species.items():
        components = [row for row in rows if row.label == label]
        weights, means, covs = (
            np.array([row[name] for row in components])
            for name in ("weight", "mean", "cov")
        )
        assert (
            len(components) == 10
            and weights.sum() == pytest.approx(1)
            and (np.diff(weights) <= 0).all()
        )
        assert (covs == covs.swapaxes(1, 2)).all() and np.linalg.eigvalsh(
            covs
        ).min() > 0
        assert weights @ means == pytest.approx(real.mean(axis=0))
        assert components[0].log_likelihood == pytest.approx(
            mixture_log_likelihood(real, weights, means, covs)
        )
        assert components[0].log_likelihood > mixture_log_likelihood(
            real, [1], [real.mean(axis=0)], [np.cov(real.T)]
        )


def test_synthetic_batch(spark, data_dir, sql, species):
    pdf = synthesis.synthetic_batch(spark, data_dir).toPandas()
    assert sorted(pdf.draw) == list(range(1, len(sql("FROM specimens")) + 1))
    for label, real in species.items():
        synthetic = pdf[pdf.target == label][list(MEASUREMENTS)].to_numpy()
        std = real.std(axis=0)
        assert len(synthetic) == pytest.approx(
            len(pdf) / 3, abs=2.5 * math.sqrt(len(pdf))
        )
        assert (
            abs(synthetic.mean(axis=0) - real.mean(axis=0))
            < std * 5 / math.sqrt(len(synthetic))
        ).all()
        assert (
            abs(synthetic.std(axis=0) - std)
            < std * (0.15 + 8 / math.sqrt(len(synthetic)))
        ).all()
        assert not set(map(tuple, synthetic)) & set(map(tuple, real))


def test_synthetic_ingestion(spark, data_dir, species):
    pdf = ingestion.synthesize_and_ingest_job(spark, data_dir).toPandas()
    assert pdf.id.nunique() == 150 and set(zip(pdf.date, pdf.hour)) == {(day(18), 6)}
    assert (
        pdf[list(FEATURES)].to_numpy() == 2 * pdf[list(MEASUREMENTS)].to_numpy()
    ).all()
    for label, real in species.items():
        synthetic = pdf[pdf.target == label][list(MEASUREMENTS)].to_numpy()
        assert (
            len(synthetic) == 50
            and (
                abs(synthetic.mean(axis=0) - real.mean(axis=0)) < real.std(axis=0)
            ).all()
        )
