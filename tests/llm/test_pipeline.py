from pathlib import Path

import pytest

import corpus_pipeline
from coppice.llm.corpus import read
from coppice.support.scratch import materialize, get_checkpoint_dir
from tests.comparing import assert_rows_equal
from tests.llm.inventing import (
    DOCS_SCHEMA,
    replace_random_words,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(50, 60)
ITEM = generate_text(51, 25)
SAMPLE_DOCS = [
    (1, generate_text(1, 200)),
    (2, generate_text(1, 200)),
    (3, replace_random_words(generate_text(1, 200), 3, 2)),
    (4, f"{generate_text(4, 100)}\n{PASSAGE}"),
    (5, f"{generate_text(5, 50)}\n{PASSAGE}\n{generate_text(55, 50)}"),
    (6, f"{generate_text(6, 100)} {ITEM}"),
    (7, "buy now " * 50),
]


@pytest.fixture
def folder(frame, tmp_path):
    def write_tables(rows):
        docs_df = with_conflicting_columns(
            frame(DOCS_SCHEMA, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        frame("item_id bigint, text string", [(1, ITEM)]).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_expected_content_and_handles_edge_cases(spark, folder):
    input_dir = folder(SAMPLE_DOCS + edge_case_documents())
    expected_ids = {
        "quality_rules": [
            1,
            2,
            3,
            4,
            5,
            6,
            -5,
            0,
            9008,
            9009,
            9009,
            9010,
            9010,
            9012,
            None,
            None,
            None,
        ],
        "near_dedup": [1, 4, 5, 6, -5, 9008, 9009, 9010, 9010, None],
        "substring_dedup": [1, 4, 5, 6, -5, 9008, 9009, 9010, 9010, None],
        "decontamination": [1, 4, 5, -5, 9008, 9009, 9010, 9010, None],
    }
    docs_df = input_df = read(spark, input_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(docs_df.select("doc_id"), zip(expected_ids[name]))

    deduplicated_text = f"{generate_text(5, 50)}\n{generate_text(55, 50)}"
    changed_df = docs_df.drop("tags").exceptAll(input_df.drop("tags"))
    assert_rows_equal(
        changed_df.select("doc_id", "text", "n_chars"),
        [(5, deduplicated_text, len(deduplicated_text))],
    )
    pieces_df = corpus_pipeline.packing(spark, docs_df, input_dir)
    assert_rows_equal(
        pieces_df.where("start = 0").select("doc_id"),
        zip(expected_ids["decontamination"]),
    )


def test_filter_stages_leave_only_key_tables_in_checkpoint_dir(spark, folder):
    input_dir = folder(SAMPLE_DOCS)
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_tables = set(checkpoint_dir.glob("*/*"))
    for stage in (corpus_pipeline.near_dedup, corpus_pipeline.decontamination):
        stage(spark, read(spark, input_dir, "documents"), input_dir)
    new_tables = sorted(
        table.name.rpartition("-")[0]
        for table in set(checkpoint_dir.glob("*/*")) - existing_tables
    )
    assert new_tables == ["contaminated", "surplus"]


def test_pipeline_handles_empty_corpus(spark, folder):
    pieces_df = corpus_pipeline.run_pipeline(spark, folder([]))
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns
