"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

Identical texts are collapsed into one *node*. Nodes whose sketches match in a band share a bucket, and each is
compared with the bucket's *pivot* instead of with every member, so a duplicate group of any size takes linear work.
A bucket that still spans multiple connected components may contain additional edges. These are found exactly by
prefix filtering on the members' rarest shingles (Xiao et al., 2008), which keeps common boilerplate from inflating
the candidate set. Bucket sizes are not capped, and nodes already known to be connected are never compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
)

from coppice.llm.components import connected_components, with_component
from coppice.llm.corpus import DOC_KEY, doc_key, text_or_empty, exclude_documents
from coppice.llm.hashing import as_bytes, slice_batches
from coppice.llm.sketches import (
    compute_lsh_buckets,
    compute_similarity_sketches,
    hash_shingles,
    shingle_set,
)
from coppice.operators.skew import skew_aware_join, find_hot_keys, salted_join
from coppice.support.bounded import broadcast_if_small
from coppice.support.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling and LSH settings. Documents match if their word shingles have Jaccard similarity >= ``percent``.

    With the default bands, the false negative rate is about three in a million for a pair at exactly 80 percent, and
    below one in a hundred million at 85 percent. A lower threshold needs more or narrower bands.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 32
    band_width: int = 5

    def is_reached(self, intersection_size, size, other_size):
        """Return whether two shingle sets meet the Jaccard threshold. Accepts numbers or Columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    Texts are never truncated. A null or empty text has no shingles and matches nothing. Duplicate rows get identical
    results, and rows that share an id are each evaluated on their own text. A row with a null id is assigned to its
    group but is never ``kept``; a group of only such rows has a null ``component_id``. Other columns are ignored, and
    empty input gives an empty result.
    """
    is_kept = coalesce(col("doc_id") == col("component_id"), lit(False))
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each group. All columns are preserved.

    Exactly one row per group remains, even with ties, null ids or duplicate rows. Rows without words are not grouped
    and are always retained.
    """

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            _assign_groups(docs, similarity)
            .where("n_shingles > 0")
            .groupBy(*DOC_KEY, "leads")
            .count()
        )
        return key_counts.where("NOT leads OR count > 1")

    duplicate_keys = materialize_with_cleanup(
        docs.sparkSession, find_duplicate_keys, "surplus"
    )
    keyed = docs.select(*doc_key(), struct("*").alias("row"))
    canonical_copies = keyed.join(
        broadcast_if_small(duplicate_keys.where("leads")), DOC_KEY, "left_semi"
    )
    deduplicated = canonical_copies.groupBy(*DOC_KEY).agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return exclude_documents(docs, duplicate_keys).union(deduplicated.select("row.*"))


def _assign_groups(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``DOC_KEY``, its group's smallest id, and a ``leads`` flag marking the canonical document."""
    sketched = materialize(_compute_sketches(docs, similarity), "sketches")
    sort_key = struct(isnull("doc_id"), "doc_id", *DOC_KEY)
    distinct_texts = (
        sketched.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            F.max("n_shingles").alias("size"),
            any_value("buckets").alias("buckets"),
        )
    )
    nodes = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    components = _find_components(docs, nodes, similarity)
    members = with_component(nodes.select("node", "digest", "first"), components)
    groups = (
        members.groupBy("component")
        .agg(F.min("first").alias("leader"), count("*").alias("n"))
        .where("n > 1")
    )
    with_canonical = _join_summary(members, groups, components, ["component"], "left")
    canonical_by_digest = with_canonical.select(
        "digest", coalesce("leader", "first").alias("leader")
    )
    joined = salted_join(
        sketched, canonical_by_digest, ["digest"], "left", spread_by=DOC_KEY
    )
    min_key = coalesce("leader", sort_key)
    return joined.select(
        "doc_id",
        *DOC_KEY,
        "n_shingles",
        min_key["doc_id"].alias("component_id"),
        (min_key == sort_key).alias("leads"),
    )


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, sizes = hash_shingles(batch["text"], similarity.shingle_words)
            sketches = compute_similarity_sketches(
                shingles, sizes, similarity.n_bands * similarity.band_width
            )
            output = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            yield output.append_column(
                "buckets",
                pa.array(list(compute_lsh_buckets(sketches, similarity.n_bands))),
            )

    digest = unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("digest")
    texts = docs.select(
        col("doc_id").cast("bigint"), *doc_key(), digest, text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        sketch_batches,
        f"{texts.drop('text').schema.toDDL()}, n_shingles bigint, buckets array<bigint>",
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    members = materialize(_shared_buckets(nodes), "buckets")
    node_keys = nodes.select("node", *(f"first.{column}" for column in DOC_KEY))
    candidate_keys = materialize(
        _filter_to_members(node_keys, members, stored=nodes), "wanted"
    )
    candidate_docs = docs.select(*doc_key(), "text").join(
        broadcast_if_small(candidate_keys), DOC_KEY
    )
    texts = materialize(
        candidate_docs.select("node", "text").dropDuplicates(["node"]), "texts"
    )

    non_pivots = members.where("node != pivot")
    size_filter = similarity.is_reached(
        col("pivot_size"), col("size"), col("pivot_size")
    )
    components = connected_components(
        _verified(non_pivots.where(size_filter), texts, similarity)
    )

    texts = materialize(
        _filter_to_members(
            texts,
            _filter_multi_component_buckets(non_pivots, components),
            stored=candidate_keys,
        ),
        "doubtful",
    )
    postings = materialize(_bucket_by_rare_shingles(texts, similarity), "postings")
    for select_pivots in (_select_central_members, _select_minority_members):
        unresolved = materialize(
            _filter_multi_component_buckets(postings, components), "unsettled"
        )
        if unresolved.isEmpty():
            break
        edges = _verified(
            _find_candidate_pairs(unresolved, select_pivots(unresolved), similarity),
            texts,
            similarity,
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        postings = unresolved.drop("component")
    return components


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with more than one node, along with each bucket's pivot.

    The smallest shingle set is the pivot because it has the fewest shingles beyond those the members share.
    """
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    size_then_hash = shiftleft("size", 32) + F.hash("node")
    buckets = members.groupBy("bucket").agg(
        min_by("node", size_then_hash).alias("pivot"),
        F.min("size").alias("pivot_size"),
        count("*").alias("n"),
    )
    return salted_join(
        members, buckets.where("n > 1").drop("n"), ["bucket"], spread_by=["node"]
    )


def _filter_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components, labelled with their component."""
    labelled = with_component(members, components)
    buckets = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return _join_summary(
        labelled, buckets.where("mixed"), members, ["bucket"], "left_semi"
    )


def _bucket_by_rare_shingles(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build the prefix filter index: bucket each node by every shingle that could be its rarest shared with a match.

    ``rest`` counts the node's remaining shingles in rarest-first order, including the current one. It is an upper
    bound on the intersection size.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, sizes = hash_shingles(batch["text"], similarity.shingle_words)
            node_ids = np.repeat(batch["node"].to_numpy(), sizes)
            yield pa.record_batch(
                {
                    "node": node_ids,
                    "size": np.repeat(sizes, sizes),
                    "bucket": hashes.view(np.int64),
                }
            )

    shingles = materialize(
        texts.mapInArrow(explode_shingles, "node bigint, size bigint, bucket bigint"),
        "shingles",
    )
    shared = (
        shingles.groupBy("bucket")
        .agg(count("*").alias("n"), F.min("size").alias("smallest"))
        .where("n > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n"), "bucket")
    ranked = salted_join(shingles, shared, ["bucket"], spread_by=["node"]).withColumn(
        "rest", row_number().over(frequency_window).cast("bigint")
    )
    prefix_filter = similarity.is_reached(
        col("rest"), col("size"), greatest("smallest", "rest")
    )
    return ranked.where(prefix_filter).select("bucket", "node", "size", "rest")


def _select_central_members(members: DataFrame) -> DataFrame:
    """Select each bucket's member with the least unique text, which is the most likely source of edited copies."""
    centrality = struct(col("rest") / col("size"), "node")
    return (
        members.groupBy("bucket")
        .agg(max_by(struct("*"), centrality).alias("member"))
        .select("member.*")
    )


def _select_minority_members(members: DataFrame) -> DataFrame:
    """Select members outside their bucket's largest component. Every cross-component pair includes at least one."""
    counts = members.groupBy("bucket", "component").count()
    largest = counts.groupBy("bucket").agg(
        max_by("component", struct("count", "component")).alias("component")
    )
    return _join_summary(
        members, largest, members, ["bucket", "component"], "left_anti"
    )


def _find_candidate_pairs(
    members: DataFrame, pivots: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each pivot with the members of its bucket that are in another component and could meet the threshold."""
    pivot_structs = pivots.select("bucket", struct("*").alias("other"))
    pairs = _join_summary(members, pivot_structs, members, ["bucket"])
    overlap_filter = similarity.is_reached(
        least("rest", "other.rest"), col("size"), col("other.size")
    )
    return (
        pairs.where(overlap_filter)
        .where("component != other.component")
        .selectExpr("node", "other.node AS pivot")
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs whose full, unhashed shingle sets meet the Jaccard threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, width=similarity.shingle_words)
        )
        for batch in slice_batches(batches):
            sets = zip(
                map(get_shingles, as_bytes(batch["text"])),
                map(get_shingles, as_bytes(batch["pivot_text"])),
            )
            is_match = [
                similarity.is_reached(len(left & right), len(left), len(right))
                for left, right in sets
            ]
            yield batch.select(["node", "pivot"]).filter(pa.array(is_match))

    pairs = materialize(candidates.select("node", "pivot").distinct(), "pairs")
    if pairs.isEmpty():
        return pairs
    with_text = salted_join(
        broadcast_if_small(pairs), texts, ["node"], spread_by=["pivot"]
    )
    hot_keys = find_hot_keys(pairs, ["pivot"])
    text_pairs = salted_join(
        with_text,
        texts.toDF("pivot", "pivot_text"),
        ["pivot"],
        spread_by=["node"],
        hot=hot_keys,
    )
    return materialize(
        text_pairs.mapInArrow(verify_pairs, "node bigint, pivot bigint"), "links"
    )


def _filter_to_members(
    df: DataFrame, members: DataFrame, stored: DataFrame
) -> DataFrame:
    """Semi-join ``df`` to ``members`` on ``node``. ``stored`` contains all their nodes, so it bounds their count."""
    return _join_summary(
        df, members.select("node").distinct(), stored, ["node"], "left_semi"
    )


def _join_summary(
    df: DataFrame,
    summary: DataFrame,
    stored: DataFrame,
    join_keys: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to an aggregate of ``stored``, which bounds the aggregate's size and is sampled for hot keys."""
    return skew_aware_join(
        df,
        summary,
        join_keys,
        how,
        no_longer_than=stored,
        spread_by=["node"],
        sampled=stored,
    )
