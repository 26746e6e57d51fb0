"""Jobs for pre-merge run comparison, model registration and stage promotion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from coppice.operators.runs import compare_with_peers, tag
from coppice.operators.versions import (
    PRODUCTION,
    STAGING,
    UNSTAGED,
    get_pending_versions,
    get_latest_in_stage,
)
from coppice.stores.registry import ModelVersion
from coppice.support.scratch import materialize
from coppice.workspace import Workspace


def compare_automated_runs(workspace: Workspace) -> DataFrame:
    """Compare each automated run with the other runs on its branch, and log the result as a ``comparison`` tag."""
    results = materialize(
        compare_with_peers(workspace.runs.read(), workspace.config.peer_margin),
        "verdicts",
    )
    status = when(col("passed"), "passed").otherwise("failed")
    workspace.runs.log_columns(results, {tag("comparison"): status})
    return results


def register_finished_runs(workspace: Workspace) -> DataFrame:
    """Register every run that logged a model but has no version yet, and return the new versions."""
    pending = materialize(
        get_pending_versions(workspace.runs.read(), workspace.registry.versions.read()),
        "versions",
    )
    if not pending.isEmpty():
        workspace.registry.add(pending)
    return pending.withColumn("stage", lit(UNSTAGED))


def promote_newest(workspace: Workspace) -> ModelVersion | None:
    """Promote the configured model's latest Staging version, if any, to Production."""
    model = workspace.registry.latest(workspace.config.model_name, STAGING)
    if model:
        workspace.registry.move(model, PRODUCTION)
    return model


def promote_every_model(workspace: Workspace) -> None:
    """Promote each model's latest Staging version to Production. All other versions keep their stage."""
    workspace.registry.move_all(
        get_latest_in_stage(workspace.registry.staged(), STAGING), PRODUCTION
    )
