"""Brute-force reference implementations of the text operators in plain Python."""

import math
import re
import string
from collections import Counter
from itertools import combinations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(text, width):
    words = split((text or "").translate(LOWER))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def near_duplicate_groups(docs, width):
    shingle_sets = [shingles(text, width) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if (
            n_common
            and groups[a] is not groups[b]
            and 100 * n_common
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
        ):
            merged = groups[a] | groups[b]
            for row in merged:
                groups[row] = merged
    min_ids = [
        min((docs[row][0] for row in group if docs[row][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, len(doc_shingles), min_id, doc_id is not None and doc_id == min_id)
        for (doc_id, _), doc_shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def remove_repeated_spans(docs, width):
    """Remove repeated spans and return each document's id, word count, removed word count and remaining words."""
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in docs]
    first_rank = {}
    for rank, (_, text) in zip(ranks, docs):
        for window in sliding_windows(split(text), width):
            first_rank[window] = min(rank, first_rank.get(window, rank))
    results = []
    for rank, (doc_id, text) in zip(ranks, docs):
        words, seen, removed = split(text), set(), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen or first_rank[window] < rank:
                removed.update(range(start, start + width))
            seen.add(window)
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [w for pos, w in enumerate(words) if pos not in removed],
            )
        )
    return results


def contamination(docs, items, width):
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in (
            sliding_windows(terms(text), min(width, len(terms(text))))
            if terms(text)
            else []
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, text in docs:
        words = terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids),
                bool(matched_positions),
            )
        )
    return results


def base_quality_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    counts = Counter(sliding_windows(words, 8))
    repeated = {
        pos
        for start, w in enumerate(sliding_windows(words, 8))
        if counts[w] > 1
        for pos in range(start, start + 8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
