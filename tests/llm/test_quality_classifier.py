import numpy as np
import pyarrow as pa
import pytest

from coppice.llm.label_model import fit_label_model
from coppice.llm.quality_classifier import (
    LABELLING_FUNCTIONS,
    PLAIN_WORD_PATTERN,
    train_quality_classifier,
)
from coppice.llm.word_profiles import WordProfiles
from tests.comparing import assert_rows_equal
from tests.llm.inventing import (
    DOCS_SCHEMA,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def generate_sentences(seed):
    return " ".join(
        f"{generate_text(100 * seed + n, 4 + (seed + n) % 9).capitalize()}."
        for n in range(5 + seed % 20)
    )


def generate_low_quality_text(seed):
    """Generate one of four kinds of synthetic low-quality text, selected by the seed."""
    sample_words = words(seed, 40 + seed % 90)
    return [
        " | ".join(sample_words),
        "$$$ ".join(sample_words),
        "!! ".join(sample_words).upper(),
        " ".join(sample_words[:3] * 30),
    ][seed % 4]


def generate_corpus(seeds):
    return [
        (
            seed,
            (
                generate_low_quality_text(seed)
                if seed % 5 == 0
                else generate_sentences(seed)
            ),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def classifier(frame):
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, generate_corpus(range(500)) + edge_case_documents())
    )
    return train_quality_classifier(docs_df, max_training_rows=300)


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.65, 0.6, 0.6, 0.3])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    votes = true_labels[:, np.newaxis] * np.where(
        rng.random((50_000, 6)) < accuracies, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.8
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.01
    ) and model.good_share == pytest.approx(0.7, abs=0.01)
    assert np.mean((model.posterior(votes) > 0.5) == (true_labels > 0)) > np.mean(
        (votes.sum(axis=1) >= 0) == (true_labels > 0)
    )


def test_word_profiles_are_computed_per_text():
    profiles = WordProfiles(
        pa.array(["a b c d a b c d", "", None, "a b c d", "It's 5$ WOW!! élan."])
    )
    assert profiles.n_words.tolist() == [8, 0, 0, 4, 4]
    assert profiles.share_distinct.tolist() == [0.5, 0, 0, 1, 1]
    assert profiles.share_echoed.tolist() == [1 / 8, 0, 0, 0, 0]
    assert profiles.share_shaped(PLAIN_WORD_PATTERN).tolist() == [1, 0, 0, 1, 0.5]


def test_classifier_separates_low_quality_text_from_prose_on_held_out_data(
    frame, classifier
):
    scored_df = classifier.score(frame(DOCS_SCHEMA, generate_corpus(range(1000, 1200))))
    assert_rows_equal(
        scored_df.select("doc_id", "kept"),
        [(seed, seed % 5 != 0) for seed in range(1000, 1200)],
    )
    assert (
        list(classifier.accuracies) == list(LABELLING_FUNCTIONS)
        and min(classifier.accuracies.values()) > 0.8
    )


def test_edge_case_scores_depend_only_on_text_regardless_of_partitioning(
    frame, classifier
):
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, edge_case_documents()))
    rows = classifier.score(docs_df).collect()
    assert len(rows) == len(edge_case_documents()) and all(
        0 <= row.score <= 1 and row["a.b"] == "a.b" for row in rows
    )
    assert {(row.score, row.kept) for row in rows if not (row.text or "").strip()} == {
        (0.0, False)
    }
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert_rows_equal(
        classifier.score(docs_df.repartition(2)).select("score"),
        [(row.score,) for row in rows],
    )


def test_empty_training_set_produces_neutral_scores(frame):
    model = train_quality_classifier(frame(DOCS_SCHEMA, []))
    assert model.score(frame(DOCS_SCHEMA, [])).collect() == []
    assert model.score(frame(DOCS_SCHEMA, [(1, "any text")])).first().score == 0.5
