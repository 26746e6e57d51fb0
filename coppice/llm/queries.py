"""Predefined queries that run the text operators on a directory of corpus tables. Each takes ``(spark, data_dir)``.

Texts and token ids are reported as digests, so that two runs can be compared without storing their full output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
)

from coppice.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality_rules,
    substrings,
    tokens,
)
from coppice.llm.corpus import read, text_or_empty, extract_words
from coppice.llm.languages import train_language_model
from coppice.llm.quality_classifier import train_quality_classifier
from coppice.llm.url_filters import ALLOW, BLOCK, apply_url_rules
from coppice.support.bounded import create_local_df

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised classifier trained on the same documents."""
    docs = read(spark, data_dir, "documents")
    return (
        train_quality_classifier(docs)
        .score(docs)
        .select("doc_id", "weak_label", "score", "kept")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training.

    Documents with a null id are in neither the training set nor the holdout set.
    """
    docs = read(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = train_language_model(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces no longer than a sequence, with a checksum of each piece's token ids."""
    pieces = tokens.tokenize_into_pieces(
        docs,
        tokens.resolve_tokenizer_path(VOCABULARY_FILE),
        packing.SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 2,048-token sequences."""
    return packing.pack_pieces(
        tokenize_documents(read(spark, data_dir, "documents")).drop("ids")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures, whether it is too short or repetitive, and whether it passes all rules."""
    results = quality_rules.apply_rules(
        read(spark, data_dir, "documents"), report=BASE_MEASURES
    )
    measures = {name: results[name] for name in BASE_MEASURES}
    base_rejection = quality_rules.first_rejecting_rule(
        quality_rules.BASE_RULES, measures
    )
    return results.select(
        "doc_id",
        *BASE_MEASURES,
        base_rejection.isNotNull().alias("base_failed"),
        "kept"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    overlap = decontamination.measure_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80% Jaccard threshold."""
    similarity = near_duplicates.SimilaritySettings(shingle_words=4)
    return near_duplicates.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), similarity
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by 20-gram deduplication, with a digest of the remaining words."""
    deduplicated = substrings.find_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_text = concat_ws(" ", extract_words(text_or_empty()))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )
