import random

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm import near_duplicates
from coppice.llm.components import connected_components
from coppice.llm.hashing import mix64
from coppice.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from coppice.llm.sketches import (
    EMPTY_BIN,
    compute_similarity_sketches,
    hash_shingles,
    shingle_set,
)
from coppice.support import bounded
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.inventing import (
    DOCS_SCHEMA,
    replace_random_words,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def test_hashed_and_plain_shingle_counts_match_brute_force():
    texts = [text or "" for _, text in edge_case_documents()] + [
        "a b",
        "a b c d",
        "a a a a a a",
        "a b a b a b a",
    ]
    expected = [len(brute_force.shingles(text, 4)) for text in texts]
    assert hash_shingles(pa.array(texts), 4)[1].tolist() == expected
    assert [len(shingle_set(text.encode(), 4)) for text in texts] == expected


def test_sketch_fills_all_bins_and_is_independent_of_other_sets():
    sizes = np.array([1, 0, 3, 5000])
    elements = mix64(np.arange(sizes.sum(), dtype=np.uint64))
    sketches = compute_similarity_sketches(elements, sizes, 160)
    assert ((sketches != EMPTY_BIN).all(axis=1) == (sizes > 0)).all()
    assert (
        compute_similarity_sketches(elements[1:4][::-1], np.array([3]), 160)
        == sketches[2]
    ).all()


@pytest.mark.parametrize("size", [9, 90, 900])
def test_sketches_estimate_jaccard_similarity_with_bounded_variance(size):
    n_pairs, n_bins = 300, 160
    unions = mix64(np.arange(n_pairs * (size + size // 9), dtype=np.uint64)).reshape(
        n_pairs, -1
    )
    sizes = np.full(n_pairs, size)
    left, right = (
        compute_similarity_sketches(sets.ravel(), sizes, n_bins)
        for sets in (unions[:, :size], unions[:, -size:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.var() < 1.1 * 0.8 * 0.2 / n_bins


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_on_shuffled_chain_and_star_with_max_id_hub(
    frame, links_per_task
):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 999) for leaf in range(100, 600)),
        (7, 7),
        (2000, 2000),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 600), 999)
    ]
    assert_rows_equal(
        connected_components(frame("a bigint, b bigint", edges), links_per_task),
        expected,
    )


@pytest.mark.parametrize(
    "broadcast_rows", [0, bounded.MAX_BROADCAST_ROWS], ids=["salted", "broadcast"]
)
def test_groups_match_brute_force_near_threshold_and_on_edge_cases(
    frame, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", broadcast_rows)
    long_text = words(2, 200)
    texts = [
        *(
            replace_random_words(generate_text(1, 150), seed, 1 + seed % 4)
            for seed in range(40)
        ),
        *(" ".join(long_text[start : start + 100]) for start in range(0, 100, 10)),
        *(f"{generate_text(3, 80)} {generate_text(100 + n, n)}" for n in range(4, 30)),
        # Nested sets of 10, 8 and 6 shingles: consecutive pairs have Jaccard similarity of exactly 0.8 and 0.75.
        *(generate_text(4, n) for n in (13, 11, 9)),
    ]
    random.Random(0).shuffle(texts)
    docs = [*enumerate(texts, start=1), *edge_case_documents()]
    groups = find_near_duplicate_groups(
        with_conflicting_columns(frame(DOCS_SCHEMA, docs)),
        SimilaritySettings(shingle_words=4),
    )
    assert_rows_equal(groups, brute_force.near_duplicate_groups(docs, 4))


def test_comparison_count_is_bounded_for_large_groups_and_shared_boilerplate(
    frame, monkeypatch
):
    comparison_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(candidates, *args):
        comparison_counts.append(candidates.select("node", "pivot").distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    duplicates = [generate_text(1, 200)] * 400 + [
        replace_random_words(generate_text(1, 200), seed, 1) for seed in range(400)
    ]
    boilerplate = [
        f"{generate_text(2, 100)} {generate_text(1000 + seed, 20)}"
        for seed in range(400)
    ]
    groups = find_near_duplicate_groups(
        frame(DOCS_SCHEMA, enumerate(duplicates + boilerplate))
    )
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        [(n, 0 if n < 800 else n) for n in range(1200)],
    )
    assert sum(comparison_counts) < 10 * 800


def test_keeps_one_row_per_group_and_preserves_columns(frame):
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, edge_case_documents()))
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    expected = [
        9001,
        9002,
        9003,
        9004,
        9005,
        9007,
        9008,
        9009,
        9010,
        9010,
        None,
        None,
        -5,
    ]
    assert_rows_equal(
        deduped.select("doc_id", "`a.b`", "key_id"),
        [(doc_id, "a.b", "key_id") for doc_id in expected],
    )


def test_empty_input_returns_no_groups(frame):
    assert find_near_duplicate_groups(frame(DOCS_SCHEMA, [])).collect() == []
