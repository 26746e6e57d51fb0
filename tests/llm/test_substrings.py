import random

import pytest

from coppice.llm.substrings import assign_chunks, find_repeats, remove_repeats
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm import brute_force
from tests.llm.inventing import (
    DOCS_SCHEMA,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def to_result_tuples(rows):
    return [
        (row.doc_id, row.n_words, row.n_removed, brute_force.split(row.text))
        for row in rows
    ]


@pytest.mark.parametrize("chunk_bytes", [20_000, 1 << 22])
def test_repeats_match_brute_force_for_all_alignments_and_edge_cases(
    frame, chunk_bytes
):
    docs = edge_case_documents()
    for shift in range(24):
        passage = generate_text(shift, 19 + shift % 3)
        docs.append(
            (
                100 + shift,
                f"{generate_text(100 + shift, shift)} {passage} {generate_text(200 + shift, shift % 2)}",
            )
        )
        docs.append(
            (300 - shift, f"{generate_text(300 + shift, 3 * shift % 11)} {passage}")
        )
    docs += [
        (400, "echo " * 50),
        (401, "echo " * 20),
        (402, "echo " * 19),
        (403, f"{generate_text(50, 7)}\n" * 9),
    ]
    docs += [
        (500 + n, f"{generate_text(500 + n, n % 13)} {generate_text(60, 55)}")
        for n in range(200)
    ]
    result_df = find_repeats(
        with_conflicting_columns(frame(DOCS_SCHEMA, docs)), chunk_bytes=chunk_bytes
    )
    assert_rows_equal(
        to_result_tuples(result_df.collect()),
        brute_force.remove_repeated_spans(docs, 20),
    )


@pytest.mark.parametrize("window", [1, 7, 10])
def test_repeats_match_brute_force_and_source_spans_for_two_word_vocabulary(
    frame, window
):
    rng = random.Random(window)
    texts = {
        doc_id: rng.choices("ab", k=rng.randint(0, 60))
        for doc_id in rng.sample(range(1000), 40)
    }
    docs = [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    rows = find_repeats(frame(DOCS_SCHEMA, docs), window, chunk_bytes=700).collect()
    assert_rows_equal(
        to_result_tuples(rows), brute_force.remove_repeated_spans(docs, window)
    )
    for row in rows:
        for start, length, source_id, source_start in row.repeats:
            assert length >= window and (source_id, source_start) < (row.doc_id, start)
            assert (
                texts[row.doc_id][start : start + length]
                == texts[source_id][source_start : source_start + length]
            )


def test_match_extends_to_full_span_and_remaining_whitespace_is_preserved(frame):
    passage = generate_text(1, 57)
    result_df = find_repeats(
        frame(
            DOCS_SCHEMA,
            [(1, f"x y z {passage} end"), (2, f"Títle\n\n{passage}\nlast  line")],
        )
    )
    first, second = sorted(result_df.collect())
    assert (first.repeats, first.text) == ([], f"x y z {passage} end")
    assert (second.repeats, second.text) == ([(1, 57, 1, 3)], "Títle\n\nlast  line")
    assert (
        physical_plan(result_df, "simple")
        .partition("Initial Plan")[0]
        .count("LocalTableScan")
        == 1
    )


def test_heavily_duplicated_rows_do_not_skew_chunks(frame):
    rows = [(7, f"{generate_text(1, 30)} {generate_text(2, 30)}")] * 300 + [
        (None, generate_text(3, 60))
    ] * 300
    rows += [(n, generate_text(n, 60)) for n in range(2, 300)]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    chunks_df, n_chunks = assign_chunks(docs_df, chunk_bytes=40_000)
    assert (
        max(n_rows for _, n_rows in chunks_df.groupBy("chunk").count().collect())
        < 2 * len(rows) / n_chunks
        < 300
    )
    assert_rows_equal(
        to_result_tuples(find_repeats(docs_df, chunk_bytes=40_000).collect()),
        brute_force.remove_repeated_spans(rows, 20),
    )


def test_remove_repeats_preserves_schema_and_drops_only_fully_duplicated_documents(
    frame,
):
    rows = [
        (1, generate_text(1, 25)),
        (2, generate_text(1, 25)),
        (3, f"new {generate_text(1, 25)}"),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, generate_text(1, 25)), (3, "new"), (4, None), (5, "")]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "others", "`a.b`"),
        [(*row, "others", "a.b") for row in expected],
    )


def test_empty_input_has_no_repeats(frame):
    assert find_repeats(frame(DOCS_SCHEMA, [])).collect() == []
