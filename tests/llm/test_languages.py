import random
from itertools import combinations

import numpy as np
import pytest

from coppice.llm.languages import LanguageModel, make_codewords, train_language_model
from tests.comparing import assert_rows_equal
from tests.llm.inventing import (
    DOCS_SCHEMA,
    edge_case_documents,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages, each with its own syllable set.
SYLLABLES = {
    "aa": "ka ki ko ma mi",
    "bb": "sch ung ein ber ka",
    "cc": "é eau ou ma qu",
    "dd": "жи ля ко",
    "ee": "漢 字 文",
}


def generate_language_text(language, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def make_uniform_model(codewords):
    return LanguageModel(
        [], codewords, np.full(codewords.shape, 1 / codewords.shape[1]), bits=None
    )


@pytest.fixture(scope="module")
def model(frame):
    sizes = dict.fromkeys(SYLLABLES, 15) | {"aa": 600}
    rows = [
        (generate_language_text(lang, seed, 30 + seed % 7), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    invalid_rows = [
        (None, "xx"),
        ("123", "yy"),
        (generate_language_text("aa", 0, 9), None),
    ]
    return train_language_model(
        with_conflicting_columns(frame(LABELLED_SCHEMA, rows * 2 + invalid_rows)),
        max_training_rows=400,
    )


@pytest.mark.parametrize(
    "n_languages, least_distance", [(2, 1), (4, 4), (7, 32), (8, 24), (200, 15)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, least_distance):
    assert (
        min((a != b).sum() for a, b in combinations(make_codewords(n_languages), 2))
        >= least_distance
    )


def test_decoding_corrects_bit_errors():
    codewords = make_codewords(5)
    for flipped_bits in combinations(range(15), 3):
        margins = 4.0 * codewords
        margins[:, flipped_bits] *= -1
        assert make_uniform_model(codewords).decode(margins).argmax(
            axis=1
        ).tolist() == [0, 1, 2, 3, 4]


def test_decoding_applies_bit_weights():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[3.0, -2.0, -2.0]])
    weighted_model = LanguageModel(
        [], codewords, np.array([[0.8, 0.1, 0.1]] * 2), bits=None
    )
    assert (
        make_uniform_model(codewords).decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (1, 0)


def test_identifies_rare_languages_and_short_texts_ignoring_existing_label(
    frame, model
):
    assert model.languages == list(SYLLABLES)
    rows = [
        (generate_language_text(lang, 1000 + n, n), lang)
        for lang in SYLLABLES
        for n in (4, 10, 100, 20_000)
    ]
    predictions = model.identify(
        frame("text string, truth string", rows).selectExpr("*", "'aa' AS lang")
    )
    assert_rows_equal(
        predictions.select("truth", "lang_pred", "ambiguous"),
        [(lang, lang, False) for _, lang in rows],
    )


def test_mixed_language_text_is_flagged_ambiguous(frame, model):
    mixed_docs = [
        (
            n,
            f"{generate_language_text('bb', 1, n)} {generate_language_text('dd', 1, 100 - n)}",
        )
        for n in range(101)
    ]
    ambiguous_ids = [
        row.doc_id
        for row in model.identify(frame(DOCS_SCHEMA, mixed_docs))
        .where("ambiguous")
        .collect()
    ]
    assert ambiguous_ids and 15 < min(ambiguous_ids) and max(ambiguous_ids) < 85


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(frame, model):
    docs = edge_case_documents() + [(1, "12 + 3 😀")]
    rows = model.identify(with_conflicting_columns(frame(DOCS_SCHEMA, docs))).collect()
    assert len(rows) == len(docs)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_single_language_and_empty_training_sets(frame):
    docs = frame(DOCS_SCHEMA, [(1, "word")])
    assert_rows_equal(
        train_language_model(frame(LABELLED_SCHEMA, [("ka", "aa")])).identify(docs),
        [(1, "word", "aa", 1.0, False)],
    )
    empty_model = train_language_model(frame(LABELLED_SCHEMA, []))
    assert_rows_equal(empty_model.identify(docs), [(1, "word", "und", 0.0, True)])
    assert empty_model.identify(frame(DOCS_SCHEMA, [])).collect() == []
