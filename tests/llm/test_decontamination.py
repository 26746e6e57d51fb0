import random

from coppice.llm import phrase_index
from coppice.llm.decontamination import measure_contamination, drop_contaminated
from coppice.llm.phrase_index import build_index, find_phrases
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.inventing import (
    DOCS_SCHEMA,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_contamination_matches_brute_force_on_edge_cases(frame):
    item_words, rng = words(1, 30), random.Random(0)
    items = [
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:17])),
        (3, "Short, ITEM!"),
        (4, "one"),
        (5, "É é İ"),
        (6, None),
        (7, "?!"),
        (None, generate_text(9013, 12)),
        (8, " ".join(rng.choices("ab", k=40))),
        (11, "words that no document holds"),
    ]
    docs = [
        *edge_case_documents(),
        (
            1,
            f"{generate_text(2, 5)} {'; '.join(item_words).upper()} {generate_text(3, 5)}",
        ),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[20:] + ["gap"] + item_words[4:15])),
        (4, "a short item, a short-item and a short other item"),
        (5, "é é İ"),
        *((100 + n, " ".join(rng.choices("ab", k=80))) for n in range(20)),
    ]
    actual = measure_contamination(
        with_conflicting_columns(frame(DOCS_SCHEMA, docs)),
        with_conflicting_columns(frame(ITEMS_SCHEMA, items)),
    )
    assert_rows_equal(actual, brute_force.contamination(docs, items, 10))


def test_saved_index_returns_exact_and_proximity_matches_without_broadcast(
    frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(phrase_index, "MAX_BROADCAST_ROWS", 0)
    docs = [
        (1, "so the rare bird sang"),
        (2, "the rare old bird sang"),
        (3, "the rare and old bird sang"),
    ]
    index = build_index(
        frame(DOCS_SCHEMA, [*docs, (4, "the bird sang " * 200)]),
        str(tmp_path / "index"),
    )
    phrases = frame(
        "phrase_id int, terms array<string>", [(7, ["the", "rare", "bird", "sang"])]
    )
    matches = find_phrases(index, phrases, slop=1).select(
        "key_id", "phrase_id", "first", "last", "exact"
    )
    assert_rows_equal(matches, [(1, 7, 1, 4, True), (2, 7, 0, 4, False)])


def test_drops_only_contaminated_rows(frame):
    quote = f"as they say {generate_text(1, 10)}"
    docs = with_conflicting_columns(
        frame(
            DOCS_SCHEMA,
            [(1, quote), (1, quote), (1, "clean"), (None, quote), (None, None)],
        )
    )
    clean_docs = drop_contaminated(
        docs, frame(ITEMS_SCHEMA, [(1, generate_text(1, 20))])
    )
    assert clean_docs.dtypes == docs.dtypes
    assert_rows_equal(
        clean_docs.select("doc_id", "text", "row"),
        [(1, "clean", "row"), (None, None, "row")],
    )


def test_empty_tables(frame):
    assert_rows_equal(
        measure_contamination(
            frame(DOCS_SCHEMA, [(1, "a b")]), frame(ITEMS_SCHEMA, [])
        ),
        [(1, 2, 0, [], False)],
    )
    assert (
        measure_contamination(
            frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, "a b")])
        ).collect()
        == []
    )
