"""Format chat records with mixed layouts as templated training text with a loss mask."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.llm.chat_layouts import LAYOUTS, Layout, LayoutReader
from coppice.llm.chat_template import ChatTemplate
from coppice.llm.corpus import text_or_empty
from coppice.llm.hashing import SLICE_ROWS, map_texts
from coppice.operators.skew import skew_aware_join
from coppice.support.scratch import materialize

TURNS_PER_PART = 256
# Span index for rows with a null turn number.
MAX_SPAN_INDEX = 2**63 - 1
FORMATTED_SCHEMA = (
    "fingerprint string, layout string, turns array<struct<role: string, text: string>>, "
    "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
)
DIGESTS_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_records(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Parse the JSON ``record`` and add ``fingerprint``, ``layout``, ``turns``, ``formatted`` and ``loss_spans``.

    Existing columns with those names are overwritten; all others are kept. Each row is processed independently, with
    no shuffle or filtering, so duplicates are preserved and empty input gives empty output. Records with an unknown
    layout get only a fingerprint, which can be used to count them. All five columns are null for a null, empty or
    invalid JSON record. A null message role or text becomes an empty string.
    """
    reader = LayoutReader(layouts)
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def format_record(document: str | None) -> tuple:
        fingerprint, layout, turns = reader.read(document)
        return (
            fingerprint,
            layout,
            turns,
            *(template.render(turns) if layout else (None, None)),
        )

    def format_batch(documents: pa.Array) -> list[pa.Array]:
        columns = zip(*map(format_record, documents.to_pylist()))
        return [pa.array(values, field.type) for values, field in zip(columns, schema)]

    formatted = map_texts(format_batch, col("record"), FORMATTED_SCHEMA)
    return records.withColumns({name: formatted[name] for name in schema.names})


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows into ordered ``messages`` per ``conv_id`` and ``part``.

    Large conversations are distributed across tasks in spans of ``turns_per_part`` turn numbers. If ties make a span
    too large, it is sorted (spilling to disk if needed) and split again, so no part exceeds that many messages.
    Concatenating the parts in order gives the full conversation. ``part.whole`` flags single-part conversations with
    a non-null id.

    Null roles and texts become empty strings. Ties are broken by role and text, null turn numbers sort last, and
    duplicates are preserved. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    message = struct(
        text_or_empty("role").alias("role"), text_or_empty().alias("content")
    ).alias("message")
    span = coalesce(floor(col("turn") / turns_per_part), lit(MAX_SPAN_INDEX))
    entries = df.select(
        "conv_id", span.alias("span"), struct("turn", message).alias("entry")
    )
    keys = ["conv_id", "span", "whole"]
    row_index = row_number().over(Window.partitionBy(*keys).orderBy("entry")) - 1
    bucketed = _flag_single_part(entries, turns_per_part).withColumn(
        "cut", floor(row_index / turns_per_part)
    )
    grouped = bucketed.groupBy(*keys, "cut").agg(
        sort_array(collect_list("entry"))["message"].alias("messages")
    )
    return grouped.select(
        "conv_id", struct("span", "cut", "whole").alias("part"), "messages"
    )


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Re-parse formatted parts and return one ``DIGESTS_SCHEMA`` row per conversation to check against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. Single-part conversations need no shuffle. Multi-part conversations
    are shuffled and their parts streamed, so they are never fully loaded into memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGESTS_SCHEMA))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in batch.to_pylist()
            if part["formatted"] is not None
        )
        rows = (
            (conv_id, *_compute_digests(group, template))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for row_batch in batched(rows, SLICE_ROWS):
            yield pa.record_batch(list(zip(*row_batch)), schema=schema)

    parts = formatted.select("conv_id", "part", "formatted", "loss_spans")
    multi_part = (
        parts.where("NOT part.whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts.where("part.whole")
        .mapInArrow(digest, DIGESTS_SCHEMA)
        .union(multi_part.mapInArrow(digest, DIGESTS_SCHEMA))
    )


def _flag_single_part(entries: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a ``whole`` flag for conversations known to fit in one part. The size check does not read the text."""
    is_long = (F.min("span") < F.max("span")) | (count("*") > turns_per_part)
    long_convs = materialize(
        entries.groupBy("conv_id").agg(is_long.alias("is_long")).where("is_long"),
        "long",
    )
    joined = skew_aware_join(
        entries,
        long_convs,
        ["conv_id"],
        "left",
        no_longer_than=long_convs,
        spread_by=["entry"],
    )
    return joined.withColumn("whole", isnotnull("conv_id") & isnull("is_long")).drop(
        "is_long"
    )


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(
                part["formatted"][span["start"] : span["end"]]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
