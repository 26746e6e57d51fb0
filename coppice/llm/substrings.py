"""Corpus-wide substring deduplication using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, so any repeated window contains a full block.

1. The blocks form a hash-sharded index, which is probed with a rolling window at every word of the corpus.
2. Each matched block is extended left and right into its surrounding windows. Identical windows are shuffled to the
   same shard, which finds their first occurrence. Hits are never compared pairwise, so the cost is linear in the
   number of occurrences of a passage.
3. Consecutive windows that match the same source are merged into maximal repeats, and their words are removed.

Documents are partitioned once into chunks of a few megabytes, and all three steps reuse that shuffle. Each chunk
deduplicates the fingerprints it emits, so a frequent passage cannot cause a hot shard. Windows are considered equal if
both their 64-bit fingerprints and their independently hashed shards match, with a false positive rate of about one
window in 10 ** 13.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from coppice.llm import anchors
from coppice.llm.corpus import text_or_empty
from coppice.support.bounded import broadcast_if_small
from coppice.support.scratch import materialize
from coppice.support.session import parallelism

CHUNK_BYTES = 1 << 22
CHUNKS_PER_SHARD = 2
CHUNKS_PER_TASK = 32
ROW_BYTES = 64
DEDUPLICATED_DOCS_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, text string, repeats {anchors.REPEATS_TYPE}"


def find_repeats(
    docs: DataFrame, window: int = 20, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position, and are matched against the original input. For each row
    of ``docs``, returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` with its original whitespace,
    the ``repeats`` (start and length in words, and first occurrence), and all other columns in ``others``.

    Null, empty and short texts are returned unchanged, and long texts are not truncated. Null ids sort last. Rows
    with the same id, including duplicate rows, are tied, so none precedes another. Empty input produces an empty
    result. ``chunk_bytes`` bounds task memory and does not affect the result.
    """
    chunks, n_chunks = assign_chunks(docs, chunk_bytes)
    n_shards = math.ceil(n_chunks / CHUNKS_PER_SHARD)
    n_tasks = max(parallelism(docs.sparkSession), n_chunks // CHUNKS_PER_TASK)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        # Chunks and shards are numbered and evenly sized, so assign them round-robin; hashing would introduce skew.
        return df.repartitionById(n_tasks, key).toDF(*df.columns).groupBy(key)

    def build_probes(chunk_docs: pa.Table) -> pa.Table:
        return anchors.Chunk(chunk_docs, window).probes(n_shards)

    def extend_hits(chunk_docs: pa.Table, chunk_hits: pa.Table) -> pa.Table:
        return anchors.Chunk(chunk_docs, window).claims(chunk_hits, n_shards)

    def deduplicate_chunk(chunk_docs: pa.Table, chunk_matches: pa.Table) -> pa.Table:
        chunk = anchors.Chunk(chunk_docs, window)
        return _remove_chunk_repeats(chunk, chunk.repeats(chunk_matches, n_shards))

    probes = repartition_and_group(chunks, "chunk").applyInArrow(
        build_probes, anchors.PROBES_SCHEMA
    )
    hits = (
        repartition_and_group(probes, "shard")
        .applyInArrow(anchors.find_hits, anchors.HITS_SCHEMA)
        .repartitionById(n_tasks, "chunk")
    )
    candidates = (
        repartition_and_group(chunks, "chunk")
        .cogroup(hits.groupBy("chunk"))
        .applyInArrow(extend_hits, anchors.CLAIMS_SCHEMA)
    )
    sources = repartition_and_group(candidates, "shard").applyInArrow(
        anchors.find_sources, anchors.SOURCES_SCHEMA
    )
    matches = repartition_and_group(
        hits.unionByName(sources, allowMissingColumns=True), "chunk"
    )
    schema = StructType.fromDDL(DEDUPLICATED_DOCS_SCHEMA).add(chunks.schema["others"])
    return (
        repartition_and_group(chunks, "chunk")
        .cogroup(matches)
        .applyInArrow(deduplicate_chunk, schema)
    )


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate texts with ``find_repeats``, keeping all columns and dropping documents that lose every word."""
    deduplicated = find_repeats(docs, window).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = (
        col("text") if name.lower() == "text" else col("others")[name]
        for name in docs.columns
    )
    return deduplicated.select(*columns).toDF(*docs.columns)


def assign_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Return each row's ``chunk``, ``doc_id``, ``text`` and ``others``, along with the number of chunks.

    Rows are assigned to chunks by a hash of their id and text. Duplicate rows that would overflow a chunk are hashed
    by a generated id instead, and materialized so that the assignment is stable across task retries.
    """
    df = docs.select(
        xxhash64("doc_id", "text").alias("lot"),
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").alias("text"),
        struct("*").dropFields("text").alias("others"),
    )
    size = F.sum(octet_length(text_or_empty()) + ROW_BYTES)
    key_stats = df.groupBy("lot").agg(
        size.alias("size"),
        ((count("*") > 1) & (size > chunk_bytes)).alias("is_crowded"),
    )
    n_bytes, has_hot_keys = key_stats.agg(F.sum("size"), bool_or("is_crowded")).first()
    if has_hot_keys:
        hot_keys = broadcast_if_small(
            materialize(key_stats.where("is_crowded").select("lot"), "crowded")
        )
        rekeyed_duplicates = df.join(hot_keys, "lot", "left_semi").withColumn(
            "lot", xxhash64(monotonically_increasing_id())
        )
        df = df.join(hot_keys, "lot", "left_anti").union(
            materialize(rekeyed_duplicates, "copies")
        )
    n_chunks = math.ceil((n_bytes or 1) / chunk_bytes)
    return (
        df.withColumn("chunk", pmod("lot", lit(n_chunks)).cast("int")).drop("lot"),
        n_chunks,
    )


def _remove_chunk_repeats(chunk: anchors.Chunk, repeats: pa.ListArray) -> pa.Table:
    texts = chunk.texts.to_pylist()
    n_removed = np.zeros_like(chunk.n_words)
    offsets = repeats.offsets.to_numpy()
    starts, lengths = (
        repeats.values.field(name).to_numpy() for name in ("start", "length")
    )
    for row in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(offsets[row], offsets[row + 1])
        texts[row], n_removed[row] = _remove_word_ranges(
            texts[row], starts[row_slice], starts[row_slice] + lengths[row_slice]
        )
    return pa.table(
        {
            "doc_id": chunk.documents["doc_id"],
            "n_words": chunk.n_words,
            "n_removed": n_removed,
            "text": pa.array(texts, chunk.texts.type),
            "repeats": repeats,
            "others": chunk.documents["others"],
        }
    )


def _remove_word_ranges(
    text: str, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, int]:
    """Remove sorted, possibly overlapping word ranges, including each word's trailing whitespace.

    Returns the remaining text and the number of words removed.
    """
    encoded = text.encode()
    byte_values = np.frombuffer(b" " + encoded, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_offsets = np.append(
        np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(encoded)
    )
    n_words = len(word_offsets) - 1
    retained_ranges = np.column_stack([np.append(0, ends), np.append(starts, n_words)])
    retained_ranges = retained_ranges[retained_ranges[:, 0] < retained_ranges[:, 1]]
    retained_bytes = b"".join(
        encoded[start:end] for start, end in word_offsets[retained_ranges]
    )
    return retained_bytes.rstrip().decode(), n_words - np.diff(retained_ranges).sum()
