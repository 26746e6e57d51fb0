from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from coppice.plans.features import publish_feature_view
from coppice.schemas import SCHEMAS
from coppice.sources import catalog
from coppice.sources.feature_table import FeatureTable
from coppice.sources.tables import Table, read_lines, write_texts
from coppice.sources.versioned import (
    VersionNotFoundError,
    VersionedTable,
    read_location,
)
from coppice.support import files, scratch
from tests.building import INF, NAN, day, feature_row, observation, stop, write_table
from tests.comparing import assert_rows_equal

DATED_SCHEMA = "k string, date date, x double"


@pytest.fixture
def features(spark, tmp_path):
    return FeatureTable(
        VersionedTable(spark, str(tmp_path / "my features"), partition_by="date"),
        ["k"],
        "Test",
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_edge_case_values_round_trip_in_every_format(
    spark, frame, tmp_path, file_format
):
    rows = [
        (" A\n", day(1), 0, NAN, INF, -INF, 0.1 + 0.2),
        (None,) * 7,
        observation("", day(2), 5e-324),
    ]
    table = Table(spark, str(tmp_path / "table"), SCHEMAS["raw_data"], file_format)
    table.append(frame(SCHEMAS["raw_data"], [observation("old", day(1))]))
    table.overwrite(frame(SCHEMAS["raw_data"], rows))
    assert sorted(repr(tuple(row)) for row in table.read().collect()) == sorted(
        map(repr, rows)
    )


def test_text_lines_round_trip(spark, frame, tmp_path):
    texts = [
        "\ufeffmarked",
        None,
        "",
        ' "a", \\b ',
        "one\r\ntwo\rthree\n",
        "\ufeffagain",
    ]
    write_texts(
        frame("text string", zip(texts)).coalesce(1), "text", str(tmp_path / "texts")
    )
    lines = ["\ufeffmarked", "", ' "a", \\b ', "one", "two", "three", "", "\ufeffagain"]
    assert_rows_equal(read_lines(spark, str(tmp_path / "texts")), zip(lines))


def test_previous_versions_are_immutable(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="date")
    initial_rows = [("a", None, 1.0), ("b", day(1), NAN)]
    appended_rows = [("c", day(1), 3.0)]
    assert table.overwrite(frame(DATED_SCHEMA, initial_rows)) == 0
    assert table.append(frame(DATED_SCHEMA, appended_rows)) == 1
    assert table.overwrite(frame(DATED_SCHEMA, [])) == 2
    for version, rows in enumerate([initial_rows, initial_rows + appended_rows, []]):
        assert_rows_equal(table.read(version), rows)
    assert_rows_equal(table.read_added(1), appended_rows)
    assert [row[:2] for row in table.history().collect()] == [
        (2, "overwrite"),
        (1, "append"),
        (0, "overwrite"),
    ]
    with pytest.raises(VersionNotFoundError):
        table.read(3)


def test_failed_write_does_not_commit_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(spark.range(8).selectExpr("1 div (7 - id) AS id"))
    assert table.versions() == [0] and table.read().count() == 2
    assert table.append(spark.range(1)) == 1 and table.read().count() == 3


def test_write_with_latest_idempotency_token_is_skipped(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert [
        table.append(spark.range(1), token)
        for token in ("a", "a", "b", None, None, "b")
    ] == [0, 0, 1, 2, 3, 3]


def test_base_table_is_version_zero_and_is_never_modified(spark, frame, tmp_path):
    base = write_table(
        tmp_path / "base.parquet",
        "feature_store",
        [feature_row("a", day(1)), feature_row("b", None)],
    )
    original_bytes = Path(base).read_bytes()
    table = FeatureTable(
        VersionedTable(spark, str(tmp_path / "copy"), None, "date", base),
        ["id", "hour"],
    )
    table.merge(
        frame(SCHEMAS["feature_store"], [feature_row("c", day(1))]), mostly_new=True
    )
    table.merge(
        frame(SCHEMAS["feature_store"], [feature_row("b", day(2), 5.0)]),
        mostly_new=True,
    )
    assert_rows_equal(
        table.read(),
        [
            feature_row("a", day(1)),
            feature_row("b", day(2), 5.0),
            feature_row("c", day(1)),
        ],
    )
    assert table.read(0).count() == 2 and Path(base).read_bytes() == original_bytes


def test_create_quarantines_primary_key_violations(frame, features):
    accepted = [("a", None, NAN), ("b", day(1), None)]
    rejected = [
        (None, day(1), 1.0),
        ("c", day(1), 1.0),
        ("c", day(1), 1.0),
        ("c", day(1), None),
    ]
    assert features.create(frame(DATED_SCHEMA, accepted * 2 + rejected))
    assert not features.create(frame(DATED_SCHEMA, [("z", day(1), 1.0)]))
    assert_rows_equal(features.read(), accepted)
    assert_rows_equal(features.rejected().read(), rejected)
    assert features.storage.describe().properties == {
        "primary_key": ["k"],
        "description": "Test",
    }


def test_merge_rewrites_only_partitions_with_matching_keys(frame, features):
    features.merge(
        frame(DATED_SCHEMA, [("a", day(1), 1.0), ("b", None, 2.0), ("c", None, 3.0)])
    )
    untouched_files = {
        name for name in features.read().inputFiles() if "2024-03-01" in name
    }
    updates = frame(DATED_SCHEMA, [("b", day(2), None), ("d", day(1), 4.0)])
    features.merge(updates)
    expected = [
        ("a", day(1), 1.0),
        ("b", day(2), None),
        ("c", None, 3.0),
        ("d", day(1), 4.0),
    ]
    actions = ["kept", "updated", "kept", "inserted"]
    assert_rows_equal(
        features.changes(), [(*row, action) for row, action in zip(expected, actions)]
    )
    assert untouched_files and untouched_files <= set(features.read().inputFiles())
    features.merge(updates)
    assert_rows_equal(features.read(), expected)


def test_merge_adds_new_column_and_preserves_existing_columns(frame, features):
    features.merge(frame(DATED_SCHEMA, [("a", day(1), 1.0), ("b", day(2), 2.0)]))
    features.merge(frame("k string, y double", [("a", 9.0)]))
    assert_rows_equal(
        features.read(), [("a", day(1), 1.0, 9.0), ("b", day(2), 2.0, None)]
    )


@pytest.mark.parametrize("keys", [["b", "b"], [None]])
def test_merge_fails_atomically_on_primary_key_violation(frame, features, keys):
    features.merge(frame(DATED_SCHEMA, [("a", day(1), 1.0)]))
    with pytest.raises(PySparkException, match="Null or repeated primary key"):
        features.merge(frame(DATED_SCHEMA, [(key, day(1), 2.0) for key in keys]))
    assert_rows_equal(features.read(), [("a", day(1), 1.0)])


def test_publish_is_idempotent_and_schema_location_cannot_change(spark, tmp_path):
    catalog.ensure_schema(spark, "published", str(tmp_path / "a schema"))
    catalog.ensure_schema(spark, "published", str(tmp_path / "a schema"))
    catalog.publish(spark.range(2), "published.numbers")
    assert catalog.publish(spark.range(5), "published.numbers").count() == 2
    with pytest.raises(ValueError, match="lies at"):
        catalog.ensure_schema(spark, "published", str(tmp_path / "elsewhere"))


def test_published_view_reflects_every_merge(spark, frame, make_workspace):
    rows = [feature_row("a", day(1)), feature_row("b", None)]
    workspace = make_workspace({"feature_store": rows})
    table = workspace.features
    assert_rows_equal(publish_feature_view(workspace), rows)
    assert_rows_equal(read_location(spark, table.storage.location()), rows)

    table.merge(
        frame(SCHEMAS["feature_store"], [feature_row("c", None, NAN)]), mostly_new=True
    )
    assert_rows_equal(spark.table(table.view), [*rows, feature_row("c", None, NAN)])
    assert read_location(spark, table.storage.location()).count() == 3
    table.merge(
        frame("id string, hour int, date date, extra int", [("a", 0, day(2), 7)])
    )
    view_df = spark.sql(f"SELECT id, date, extra FROM {table.view}")
    assert_rows_equal(view_df, [("a", day(2), 7), ("b", None, None), ("c", None, None)])


@pytest.mark.parametrize("n_versions", [0, 1, 2, 3, 4, 5, 50, 5000])
def test_latest_version_is_found_without_directory_listing(
    spark, tmp_path, monkeypatch, n_versions
):
    (tmp_path / "_versions").mkdir()
    for version in range(n_versions):
        (tmp_path / "_versions" / f"{version}.json").touch()
    monkeypatch.setattr(files, "list_names", stop)
    assert VersionedTable(spark, str(tmp_path)).versions() == list(range(n_versions))


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_json(spark, path, {"n": 1})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {"n": 2})
    assert files.read_json(spark, path) == {"n": 1} and files.list_names(
        spark, str(tmp_path)
    ) == ["note.json"]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = scratch.materialize(
        spark.range(1, numPartitions=1), "test"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_scope_cleans_up_only_its_own_paths(spark):
    outer_df = scratch.materialize(spark.range(1), "test")
    with scratch.scratch_scope(spark):
        scoped_path = scratch.scratch_path(spark, "test")
        outer_df.write.parquet(scoped_path)
    assert not files.exists(spark, scoped_path) and outer_df.count() == 1


def test_checkpoint_dir_is_required_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(fake_spark)
