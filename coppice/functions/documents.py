"""Strictly typed access to JSON documents using Spark's variant type.

Spark's casts are lenient: they coerce the string ``"0.5"`` to a number and the number ``7`` to a string.
These functions return null unless the field already has the requested JSON type.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    concat,
    lit,
    md5,
    schema_of_variant,
    split,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from coppice.functions.columns import ColumnOrName, as_column, let

# The only characters that can appear between object fields, or between a key and its value.
JSON_SEPARATOR_PATTERN = re.compile(r"[\s:,]*")


def parse_json_strict(text: ColumnOrName) -> Column:
    """Parse a string as a variant, returning null unless the entire string is a single valid JSON value.

    Spark's parser ignores anything after the first value. Parsing ``[text, "<its digest>"]`` forces it to
    consume the whole input: the digest is the second element only if there is no trailing content.
    """
    digest = md5(text)
    wrapped = try_parse_json(
        concat(lit("["), as_column(text), lit(',"'), digest, lit('"]'))
    )

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "string") == digest, get_field(pair, "$[0]")
        )

    return let(wrapped, unwrap)


def get_field(document: ColumnOrName, path: str) -> Column:
    return try_variant_get(document, path, "variant")


def elements(value: ColumnOrName) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def is_object(value: ColumnOrName) -> Column:
    return try_variant_get(value, "$", "map<string, variant>").isNotNull()


def as_text(value: ColumnOrName) -> Column:
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def as_number(value: ColumnOrName) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, "$", "double"))


def as_long_array(value: ColumnOrName) -> Column:
    """Convert a variant to ``array<bigint>``, returning null unless every element is a whole number."""
    longs, doubles = (
        try_variant_get(value, "$", f"array<{data_type}>")
        for data_type in ("bigint", "double")
    )

    def parse_array(text: Column) -> Column:
        # Fast path for plain integers: splitting the string is several times faster than casting the variant.
        tokens = when(
            text.rlike(r"^\[(?:-?\d{1,18}+[,\]])++$"),
            split(btrim(text, lit("[]")), ","),
        )
        is_integral = text.rlike(r"^\[[-0-9.E,]*\]$") & (
            longs.cast("array<double>") == doubles
        )
        return coalesce(tokens.cast("array<bigint>"), when(is_integral, longs))

    return let(to_json(value), parse_array)


def get_raw_field(text: ColumnOrName, name: str) -> Column:
    """Extract the raw text of a top-level field from a valid JSON object, or null if the field is missing.

    A variant is unsuitable here because it rounds long numbers and cannot represent unpaired surrogates.
    """

    @arrow_udf("string")
    def extract_field(texts: pa.Array) -> pa.Array:
        return pa.array(
            [doc and _extract_raw_field(doc, name) for doc in texts.to_pylist()],
            pa.string(),
        )

    return extract_field(text)


def _extract_raw_field(text: str, name: str) -> str | None:
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    end = text.index("{") + 1
    while text[start := JSON_SEPARATOR_PATTERN.match(text, end).end()] != "}":
        key, end = decoder.raw_decode(text, start)
        start = JSON_SEPARATOR_PATTERN.match(text, end).end()
        _, end = decoder.raw_decode(text, start)
        if key == name:
            return text[start:end]
    return None
