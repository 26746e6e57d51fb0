"""Detect training documents that overlap a benchmark, using phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_set,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
)

from coppice.functions.columns import let
from coppice.llm.corpus import DOC_KEY, doc_key, text_or_empty, exclude_documents
from coppice.llm.phrase_index import build_index, find_phrases, extract_terms
from coppice.operators.skew import salted_join
from coppice.support.scratch import materialize, materialize_with_cleanup

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return each benchmark item's distinct sliding windows of ``width`` words as search phrases.

    An item shorter than ``width`` yields a single phrase, and an item with no words yields none.
    """

    def sliding_windows(terms):
        starts = sequence(lit(1), greatest(size(terms) - width + 1, lit(1)))
        return transform(starts, lambda start: F.slice(terms, start, width))

    windows = benchmark.select(
        "item_id",
        explode(let(extract_terms(text_or_empty()), sliding_windows)).alias("terms"),
    )
    phrase_id = unhex(sha2(array_join("terms", " "), 256))
    return (
        windows.where(size("terms") > 0).distinct().withColumn("phrase_id", phrase_id)
    )


def find_benchmark_matches(
    index: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return one row per benchmark window match, with ``DOC_KEY``, ``item_id``, ``first``, ``last`` and ``exact``."""
    windows = materialize(build_benchmark_windows(benchmark, width), "windows")
    matches = materialize(
        find_phrases(index, windows.drop("item_id").distinct(), slop), "matches"
    )
    return salted_join(
        matches, windows.drop("terms"), ["phrase_id"], spread_by=[*DOC_KEY, "first"]
    ).drop("phrase_id")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` for each row of ``docs``.

    ``n_hit`` counts the words covered by a benchmark window match, including proximity matches if ``slop`` is set.
    Texts are never truncated, and a null or empty text has no words. Duplicate rows get identical results, and rows
    with a null or duplicate id are each evaluated on their own text. Benchmark items with a null id still produce
    hits but are omitted from ``item_ids``; duplicate items are listed once. Other columns are ignored. An empty
    benchmark flags no documents, and an empty corpus returns an empty result.
    """
    index = build_index(docs)
    matches = find_benchmark_matches(index, benchmark, width, slop)
    hit_positions = matches.select(
        *DOC_KEY, "item_id", explode(sequence("first", "last")).alias("position")
    )
    hits = hit_positions.groupBy(*DOC_KEY).agg(
        size(collect_set("position")).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    word_counts = index.groupBy(*DOC_KEY).agg((F.max("position") + 1).alias("n_words"))
    doc_keys = materialize(docs.select("doc_id", *doc_key()), "rows")
    return salted_join(
        doc_keys, word_counts.join(hits, DOC_KEY, "left"), DOC_KEY, "left"
    ).select(
        "doc_id",
        coalesce("n_words", lit(0)).cast("bigint").alias("n_words"),
        coalesce("n_hit", lit(0)).cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that ``measure_contamination`` would flag, preserving all columns.

    The index is larger than the corpus, so it is released as soon as the contaminated keys are materialized.
    """

    def find_contaminated_keys() -> DataFrame:
        return (
            find_benchmark_matches(build_index(docs), benchmark, width, slop)
            .select(*DOC_KEY)
            .distinct()
        )

    return exclude_documents(
        docs,
        materialize_with_cleanup(
            docs.sparkSession, find_contaminated_keys, "contaminated"
        ),
    )
