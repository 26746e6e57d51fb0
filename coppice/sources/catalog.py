"""Helpers for publishing tables and views to the session catalog."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coppice.sources.tables import partitioned_writer
from coppice.sources.versioned import VersionedTable
from coppice.support import files


def get_schema_location(spark: SparkSession, schema: str) -> str:
    schema_info = spark.sql(
        "DESCRIBE SCHEMA EXTENDED IDENTIFIER(:schema)", args={"schema": schema}
    )
    return unquote(schema_info.where("info_name = 'Location'").first().info_value)


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the schema at ``location`` if it does not exist; raise ``ValueError`` if it exists elsewhere."""
    expected = files.qualify_path(spark, location)
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION :location",
        args={"schema": schema, "location": expected},
    )
    actual = files.qualify_path(spark, get_schema_location(spark, schema))
    if actual != expected:
        raise ValueError(f"Schema {schema} lies at {actual}, not at {expected}")


def publish(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Save ``df`` as ``schema.table`` unless that table exists, then read the table from the catalog."""
    if not df.sparkSession.catalog.tableExists(name):
        partitioned_writer(df, partition_by).saveAsTable(name, format="parquet")
    return df.sparkSession.table(name)


def create_or_replace_view(
    name: str,
    table: VersionedTable,
    schema: StructType,
    comment: str,
    properties: Mapping[str, str],
) -> None:
    """Create or replace the view ``schema.view``, which reads the files of the table's latest version in place."""
    spark, version = table.spark, table.describe()
    sources = (
        [f"parquet.`{files.qualify_path(spark, version.base)}`"] if version.base else []
    )
    if version.folders:
        root = files.qualify_path(spark, table.path)
        folders = ",".join(version.folders)
        sources.append(
            f"parquet.`{root}/{{{folders}}}` WITH (basePath = {root!r}, mergeSchema = true)"
        )
    selects = (
        _build_select_sql(spark, schema, source)
        for source in sources or ["(SELECT 0 LIMIT 0)"]
    )
    properties_sql = ", ".join(
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in properties.items()
    )
    create_clause = f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_literal(comment)} TBLPROPERTIES ({properties_sql})"
    spark.sql(f"{create_clause} AS {' UNION ALL '.join(selects)}")


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}).collect()
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_select_sql(spark: SparkSession, schema: StructType, source: str) -> str:
    """Build a SELECT that casts ``source`` to ``schema``, filling missing columns with nulls."""
    source_cols = {
        name: f"`{name}`" for name in spark.sql(f"SELECT * FROM {source}").columns
    }
    exprs = (
        f"CAST({source_cols.get(c.name, 'NULL')} AS {c.dataType.simpleString()}) AS `{c.name}`"
        for c in schema
    )
    return f"SELECT {', '.join(exprs)} FROM {source}"
