"""Validate the built-in corpus queries on the supplied tables against SQL, manual labels and held-out language labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from coppice.llm import queries, queries_sql
from coppice.llm.corpus import read
from coppice.llm.tokens import resolve_tokenizer_path
from tests.comparing import assert_matches_sql, assert_rows_equal

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.rule_verdicts: queries_sql.RULE_VERDICTS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_classifier_agrees_with_unseen_manual_labels(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).join(
        read(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_predicts_language_of_held_out_documents(spark, data_dir):
    docs_df = read(spark, data_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, data_dir).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_packing_preserves_all_tokens_with_low_padding_overhead(spark, data_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY_FILE))
    expected = []
    for doc_id, text in (
        read(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        pieces = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces.items()
        ]
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    assert sum(row.length for row in packed_rows) > 0.98 * 2048 * len(
        {row.sequence_id for row in packed_rows}
    )
