"""Parse the JSON profiles written by previous monitoring runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_if,
    posexplode,
    schema_of_variant_agg,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructType,
    VariantType,
)

from coppice.functions import documents as json
from coppice.operators.drift import DRIFT_SHARE, SIGNIFICANCE
from coppice.support.bounded import scalar
from coppice.support.scratch import materialize

DRIFT_SECTION_PATH = "$.data_drift"
METRICS_PATH = "$.data_drift.metrics"


def _parse_metrics(json_col: str) -> Column:
    return json.elements(json.get_field(json.parse_json_strict(json_col), METRICS_PATH))


def extract_drift_sections(
    profiles: DataFrame, keep_cols: Sequence[str], json_col: str = "body"
) -> DataFrame:
    """Extract each document's drift ``section`` as a variant, or null if it is missing or not an object."""
    sections = profiles.select(
        *keep_cols,
        json.get_field(json.parse_json_strict(json_col), DRIFT_SECTION_PATH).alias(
            "section"
        ),
    )
    return sections.withColumn(
        "section", when(json.is_object("section"), col("section"))
    )


def extract_drift_sections_json(
    profiles: DataFrame, keep_cols: Sequence[str], json_col: str = "body"
) -> DataFrame:
    """Extract each document's drift ``section`` as raw JSON, preserving the original text exactly."""
    has_section = json.is_object(
        json.get_field(json.parse_json_strict(json_col), DRIFT_SECTION_PATH)
    )
    section = json.get_raw_field(
        when(has_section, col(json_col)), DRIFT_SECTION_PATH.removeprefix("$.")
    )
    return profiles.select(*keep_cols, section.alias("section"))


def extract_feature_metrics(
    profiles: DataFrame, keep_cols: Sequence[str], json_col: str = "body"
) -> DataFrame:
    """Return one typed row per feature in each document. Fields of the wrong type become null."""
    metrics = profiles.select(
        *keep_cols, posexplode(_parse_metrics(json_col)).alias("position", "metric")
    )
    return metrics.where(json.is_object("metric")).select(
        *keep_cols,
        "position",
        json.as_text(json.get_field("metric", "$.feature")).alias("feature"),
        json.as_number(json.get_field("metric", "$.p_value")).alias("p_value"),
        json.as_long_array(json.get_field("metric", "$.hist.reference")).alias(
            "reference_hist"
        ),
        json.as_long_array(json.get_field("metric", "$.hist.current")).alias(
            "current_hist"
        ),
    )


def count_drifted_profiles(
    profiles: DataFrame, by: Sequence[str], json_col: str = "body"
) -> DataFrame:
    """Count profiles per group: in total, with at least one numeric p-value, and with dataset drift."""
    p_values = transform(
        _parse_metrics(json_col),
        lambda metric: json.as_number(json.get_field(metric, "$.p_value")),
    )
    tests = profiles.select(*by, array_compact(p_values).alias("p_values"))
    n_tests = array_size("p_values")
    n_drifted = array_size(F.filter("p_values", lambda p_value: p_value < SIGNIFICANCE))
    return tests.groupBy(*by).agg(
        count("*").alias("n_profiles"),
        count_if(n_tests > 0).alias("n_readable"),
        count_if(try_divide(n_drifted, n_tests) >= DRIFT_SHARE).alias("n_drifted"),
    )


def with_inferred_type(df: DataFrame, column: str) -> DataFrame:
    """Cast a variant column to a nested type, inferring the schema from all of its values."""
    df = materialize(df, "documents")
    merged_ddl = scalar(df, schema_of_variant_agg(column))
    schema = DataType.fromDDL(merged_ddl.replace("OBJECT<", "STRUCT<"))
    typed = (
        col(column)
        .try_cast(_to_storable_type(schema, rename=False))
        .cast(_to_storable_type(schema, rename=True))
    )
    return df.withColumn(column, typed)


def _to_storable_type(data_type: DataType, rename: bool) -> DataType:
    """Return the closest type that a table can store. Untyped and mixed-type fields become strings.

    Column names are case-insensitive, so ``rename`` appends underscores to field names that differ only in case.
    """
    match data_type:
        case StructType(fields=[_, *_]):
            result = StructType()
            for field in sorted(
                data_type, key=lambda field: (field.name.lower(), field.name.swapcase())
            ):
                name = field.name
                while rename and name.lower() in map(str.lower, result.names):
                    name += "_"
                result.add(name, _to_storable_type(field.dataType, rename))
            return result
        case ArrayType():
            return ArrayType(_to_storable_type(data_type.elementType, rename))
        case DecimalType():
            return DoubleType()
        case StructType() | VariantType() | NullType():
            return StringType()
    return data_type
