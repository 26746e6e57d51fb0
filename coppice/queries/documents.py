"""Queries that parse the JSON drift profiles from past monitoring runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from coppice.operators import profiles
from coppice.queries.inputs import read
from coppice.sources.tables import Table, read_lines, write_texts
from coppice.support.scratch import scratch_path


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row for each feature reported in a drift profile."""
    return profiles.extract_feature_metrics(
        read(spark, data_dir, "drift_profiles"), ["profile_id"]
    )


def json_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each profile's drift section as a JSON string, if present."""
    sections = profiles.extract_drift_sections_json(
        read(spark, data_dir, "drift_profiles"), ["profile_id"]
    )
    return sections.select("profile_id", isnotnull("section").alias("found"), "section")


def json_inferred_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of drift sections, parsed into a nested column with an inferred schema."""
    sections = profiles.extract_drift_sections(
        read(spark, data_dir, "drift_profiles"), ["profile_id", "name", "written_at"]
    )
    parsed_df = profiles.with_inferred_type(sections, "section").dropna(
        subset="section"
    )
    table = Table(spark, scratch_path(spark, "drift-sections"))
    table.overwrite(parsed_df.withColumnRenamed("section", "data_drift"))
    return table.read()


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiles to text files and read them back as one row per line."""
    folder = scratch_path(spark, "texts")
    write_texts(read(spark, data_dir, "drift_profiles"), "body", folder)
    return read_lines(spark, folder)


def drift_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all profiles, parseable profiles and profiles with dataset drift, per model and day."""
    profiles_df = read(spark, data_dir, "drift_profiles").withColumn(
        "date", col("written_at").cast("date")
    )
    return profiles.count_drifted_profiles(profiles_df, ["name", "date"])
