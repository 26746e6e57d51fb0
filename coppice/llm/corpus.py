"""Corpus table loading and column expressions shared by all text operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from coppice.support.bounded import broadcast_if_small

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Ids may be null or duplicated, so documents use a composite key of id and text hash. Neither key column is null.
DOC_KEY = ["key_id", "key_hash"]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def extract_words(text: Column, separator: str = WHITESPACE_PATTERN) -> Column:
    return array_remove(split(text, separator), "")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster than ``translate``, but is only equivalent for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def doc_key() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions for a corpus. Duplicate rows share the same key."""
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(0)).alias(DOC_KEY[0]),
        xxhash64(doc_id, "text").alias(DOC_KEY[1]),
    ]


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``DOC_KEY`` with materialized ``keys``, broadcast if small to avoid shuffling text."""
    keyed = docs.select(*doc_key(), struct("*").alias("row"))
    return keyed.join(
        broadcast_if_small(keys.select(*DOC_KEY)), DOC_KEY, "left_anti"
    ).select("row.*")
