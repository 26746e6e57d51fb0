"""Document-level text statistics as native Spark column expressions. Words are split on ASCII whitespace."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coppice.functions.columns import let
from coppice.llm.corpus import WHITESPACE_PATTERN, extract_words

REPEAT_WINDOW = 8


def count_words(text: Column) -> Column:
    return size(extract_words(text))


def count_characters(text: Column, skipping: str) -> Column:
    """Count the code points left after removing all matches of the ``skipping`` regex."""
    return F.length(regexp_replace(text, skipping, ""))


def count_lines(text: Column) -> Column:
    return size(_non_blank_lines(text))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def count_repeated_words(text: Column, width: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by any repeated window of ``width`` words, including its first occurrence."""

    def count_repeated(words: Column) -> Column:
        n_windows = size(words) - width + 1
        starts = sequence(lit(1), n_windows)
        # Most texts have no repeats, so check the window hashes for duplicates first to avoid sorting.
        hashes = transform(starts, lambda start: xxhash64(F.slice(words, start, width)))
        windows = transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, width))
        )
        n_repeated = when(
            size(array_distinct(hashes)) < n_windows,
            _count_covered_positions(_duplicate_window_starts(windows), width),
        )
        return coalesce(when(n_windows > 1, n_repeated), lit(0))

    return let(extract_words(text), count_repeated)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicated windows in ascending order. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_windows, index - 1)
            next_entry = get(sorted_windows, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(
            transform(
                F.filter(sorted_windows, is_duplicate), lambda entry: entry["start"]
            )
        )

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return let(sort_array(indexed_windows), find_duplicate_starts)


def _count_covered_positions(starts: Column, width: int) -> Column:
    """Count the distinct positions covered by ranges of length ``width``. ``starts`` must be in ascending order."""

    def sum_coverage(sorted_starts: Column) -> Column:
        lengths = transform(
            sorted_starts,
            lambda start, index: least(
                get(sorted_starts, index + 1) - start, lit(width)
            ),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    return let(starts, sum_coverage)


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": count_words,
    "word_chars": partial(count_characters, skipping=WHITESPACE_PATTERN),
    "n_letters": partial(count_characters, skipping=r"[^\p{L}\p{M}]+"),
    "n_capitals": partial(count_characters, skipping=r"\P{Lu}+"),
    "n_symbols": partial(count_characters, skipping=r"[^#*$%&|<>]+"),
    "n_lines": count_lines,
    "n_dup_lines": count_duplicate_lines,
    "n_repeat_words": count_repeated_words,
}

Measures = dict[str, Column]


def build_measures(text: Column) -> Measures:
    """Return all measures of a non-null text, keyed by name. Spark evaluates only those referenced downstream."""
    return {name: measure(text).cast("bigint") for name, measure in MEASURES.items()}
