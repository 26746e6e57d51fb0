"""A positional inverted index of a corpus, and phrase and proximity search in it. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    get,
    inline,
    min_by,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from coppice.llm.corpus import (
    DOC_KEY,
    doc_key,
    lower_ascii,
    text_or_empty,
    extract_words,
)
from coppice.operators.skew import salted_join
from coppice.support.bounded import MAX_BROADCAST_ROWS, broadcast_if_small
from coppice.support.scratch import materialize

# All of ASCII but digits and lower-case letters.
TERM_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_TERM_BYTES = 16 << 20


def extract_terms(text: Column) -> Column:
    """The runs of letters, digits and characters beyond ASCII, with A to Z lower-cased."""
    return extract_words(lower_ascii(text), TERM_SEPARATOR)


def build_postings(docs: DataFrame) -> DataFrame:
    """One row for every word of every text: the ``DOC_KEY``, its ``position`` from 0, and the ``term``."""
    return docs.select(*doc_key(), "text").select(
        *DOC_KEY, posexplode(extract_terms(text_or_empty())).alias("position", "term")
    )


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Store the postings of a corpus. Each task indexes its own documents, so no term is ever a hot key.

    An index at a ``path`` is meant for many searches and has its files sorted by term. Without one, it is scratch.
    """
    postings = build_postings(docs)
    if path is None:
        return materialize(postings, "postings")
    postings.sortWithinPartitions("term").write.parquet(path)
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Every occurrence of some phrases, each given once as a ``phrase_id`` and a non-empty array of ``terms``.

    The posting lists of a phrase's two rarest terms are shifted by the terms' offsets and intersected. Only the
    starts that survive are looked up in the lists of its commoner terms. With a ``slop``, each term may lie up to
    that many words from the place that the rarest term gives it.

    A match has the ``DOC_KEY``, ``phrase_id``, the positions of its ``first`` and ``last`` word, and whether it is
    ``exact``, with every term in its place.
    """
    slots = materialize(
        phrases.select("phrase_id", posexplode("terms").alias("offset", "term")),
        "slots",
    )
    vocabulary = materialize(slots.select("term").distinct(), "vocabulary")
    postings = _lookup_postings(index, vocabulary)
    plans = materialize(_plan_phrase_search(slots, postings), "plans")
    starts = materialize(_match_lead_terms(index, plans, slop), "starts")
    documents = broadcast_if_small(
        materialize(starts.select(*DOC_KEY).distinct(), "documents")
    )
    candidates = salted_join(
        starts, plans, ["lead_id"], spread_by=[*DOC_KEY, "position"]
    )
    return _verify_candidates(
        candidates, postings.join(documents, DOC_KEY, "left_semi"), slop
    )


def _lookup_postings(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join the index with stored rows by ``term``: in place if they are few and short, else by a salted shuffle."""
    n_rows, n_bytes = wanted.agg(count("*"), F.sum(octet_length("term"))).first()
    if n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_TERM_BYTES:
        return index.join(broadcast(wanted), "term")
    return salted_join(index, wanted, ["term"], spread_by=[*DOC_KEY, "position"])


def _plan_phrase_search(slots: DataFrame, postings: DataFrame) -> DataFrame:
    """Each phrase's ``slots`` by rising frequency in the corpus. A phrase with an unknown term cannot occur.

    The ``lead`` is the two rarest terms and the gap between them. Overlapping phrases often share it, and its id.
    """
    counted = salted_join(
        slots,
        postings.groupBy("term").count(),
        ["term"],
        "left",
        spread_by=["phrase_id"],
    )
    plans = counted.groupBy("phrase_id").agg(
        sort_array(collect_list(struct("count", "term", "offset"))).alias("slots")
    )
    rarest = col("slots")[0]
    second = coalesce(get("slots", 1), col("slots")[0])
    gap = second["offset"] - rarest["offset"]
    lead = struct(
        rarest["term"].alias("rarest"), second["term"].alias("second"), gap.alias("gap")
    )
    return plans.where(rarest["count"].isNotNull()).withColumns(
        {"lead": lead, "lead_id": xxhash64(lead)}
    )


def _match_lead_terms(index: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
    """The positions of each lead's rarest term that have its second term at the right distance."""
    rarest = plans.select("lead_id", col("lead.rarest").alias("term")).distinct()
    second = plans.select(
        "lead_id",
        col("lead.second").alias("term"),
        _explode_slop_positions(col("lead.gap"), slop).alias("gap"),
    )
    shifted = _lookup_postings(index, second.distinct()).withColumn(
        "position", col("position") - col("gap")
    )
    place = ["lead_id", *DOC_KEY, "position"]
    return (
        _lookup_postings(index, rarest).select(*place).intersect(shifted.select(*place))
    )


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """The candidates for which each slot finds a posting."""
    start = col("position") - col("slots")[0]["offset"]
    match = [*DOC_KEY, "phrase_id", "start", "n_terms"]
    slots = candidates.select(
        *DOC_KEY,
        "phrase_id",
        start.alias("start"),
        size("slots").alias("n_terms"),
        inline("slots")
    )
    expected = col("start") + col("offset")
    lookups = slots.withColumn("position", _explode_slop_positions(expected, slop))
    found = lookups.join(postings, [*DOC_KEY, "position", "term"], "left_semi")
    nearest = min_by("position", F.abs(2 * (col("position") - expected) + 0.5))
    placed = found.groupBy(*match, "offset").agg(nearest.alias("position"))
    matches = placed.groupBy(*match).agg(
        count("*").alias("n_found"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        every(col("position") == expected).alias("exact"),
    )
    return matches.where("n_found = n_terms").select(
        *DOC_KEY, "phrase_id", "first", "last", "exact"
    )


def _explode_slop_positions(centre: Column, slop: int) -> Column:
    return explode(sequence(centre - slop, centre + slop))
