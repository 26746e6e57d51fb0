"""Bulk queries on the versions and stages of all models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when, zeroifnull

from coppice.operators.keys import join_by_group
from coppice.operators.ordering import row_numbers, with_quantile_buckets
from coppice.operators.runs import pivot_all_runs, artifact, tag
from coppice.support.scratch import materialize

# Model version stages, in lifecycle order.
STAGES = ("None", "Staging", "Production", "Archived")
UNSTAGED, STAGING, PRODUCTION = STAGES[:3]
VERSION_KEY = ("name", "version")


def with_stages(versions: DataFrame, stage_events: DataFrame) -> DataFrame:
    """Add each version's current ``stage`` from its latest stage event, defaulting to ``UNSTAGED``."""
    latest_stages = stage_events.groupBy(*VERSION_KEY).agg(
        max_by("stage", "seq").alias("stage")
    )
    return versions.join(latest_stages, [*VERSION_KEY], "left").fillna(
        {"stage": UNSTAGED}
    )


def get_latest_versions(
    versions: DataFrame, group_by: Sequence[str] = ("name",)
) -> DataFrame:
    """Return the full record of each group's highest version, with the group's row count as ``n_versions``."""
    record = struct(*(column for column in versions.columns if column not in group_by))
    latest = versions.groupBy(*group_by).agg(
        max_by(record, "version").alias("record"), count("*").alias("n_versions")
    )
    return latest.select(*group_by, "record.*", "n_versions")


def get_latest_in_stage(staged_versions: DataFrame, stage: str) -> DataFrame:
    """Return each model's highest version in ``stage``, with its ``run_id`` and ``source``."""
    in_stage = staged_versions.where(col("stage") == stage).select(
        *VERSION_KEY, "run_id", "source"
    )
    return get_latest_versions(in_stage).drop("n_versions")


def get_pending_versions(run_log: DataFrame, versions: DataFrame) -> DataFrame:
    """Return new version records for unregistered runs that have a model name and a model artifact.

    Version numbers are assigned in run start order, continuing from each model's highest existing version.
    """
    runs = pivot_all_runs(
        run_log, name=tag("model_name"), source=artifact("model")
    ).drop("experiment")
    pending = runs.dropna(subset=["name", "source"]).join(
        versions.select("run_id").distinct(), "run_id", "anti"
    )
    bucketed = with_quantile_buckets(materialize(pending, "due-runs"), "first_seq")
    ranked = row_numbers(bucketed, ["name"], ["first_seq"], "place")
    max_versions = versions.groupBy("name").agg(F.max("version").alias("highest"))
    version = (zeroifnull("highest") + col("place")).alias("version")
    return join_by_group(ranked, max_versions, ["name"], "left").select(
        "name", version, "run_id", "source"
    )


def apply_validation_gate(metrics: DataFrame, min_accuracy: float) -> DataFrame:
    """Check each row's ``accuracy`` against the threshold and add its ``validation`` status and resulting ``stage``.

    A version that could not be evaluated gets ``n`` = 0 and is marked as skipped rather than failed.
    """
    passed = col("accuracy") >= min_accuracy
    return metrics.withColumns(
        {
            "n": zeroifnull("n"),
            "validation": when(passed, "passed")
            .when(~passed, "failed")
            .otherwise("skipped"),
            "stage": when(passed, STAGING).otherwise(UNSTAGED),
        }
    )
