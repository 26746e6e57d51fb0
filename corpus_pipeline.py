"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the input to the more expensive stages. It is followed by near-duplicate
removal, substring deduplication, benchmark decontamination and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All stages
except the last preserve the input columns, regardless of their names, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from coppice.llm.corpus import read
from coppice.llm.decontamination import drop_contaminated
from coppice.llm.near_duplicates import drop_near_duplicates
from coppice.llm.packing import pack_pieces
from coppice.llm.quality_rules import drop_rejected
from coppice.llm.queries import tokenize_documents
from coppice.llm.substrings import remove_repeats
from coppice.support.scratch import scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts are too short; duplicates get the same result."""
    return drop_rejected(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (5-word shingle Jaccard similarity >= 0.8): the lowest id, nulls last."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of 20 or more words, keeping the first occurrence, and recompute ``n_chars``.

    Documents emptied by the removal are dropped. Null ids sort last, and rows with the same id are not
    deduplicated against each other.
    """
    deduped = remove_repeats(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains 10 consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, one row per piece. Null text is treated as empty."""
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
