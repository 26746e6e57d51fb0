"""Multi-task release jobs. Tasks share state only through the workspace, and a job restarted with the
same name resumes after its last completed task.
"""

import datetime as dt
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_sub,
    datediff,
    isnotnull,
    lit,
    pmod,
)
from pyspark.sql.types import StructType

from coppice.functions.dates import in_range
from coppice.models.custom import PythonModel
from coppice.models.growing import NoTrainingRows
from coppice.operators.runs import tag
from coppice.operators.versions import PRODUCTION, STAGING, UNSTAGED
from coppice.plans.inference import MONITORING_TABLE, run_inference, score_latest_day
from coppice.plans.ingestion import ingest_arrivals
from coppice.plans.training import new_run_id, register_python_model, train_model
from coppice.plans.validation import current_test_set, validate_model
from coppice.stores.journal import Journal
from coppice.stores.registry import ModelVersion
from coppice.support.bounded import collect_bounded, create_local_df
from coppice.support.scratch import scratch_scope
from coppice.workspace import Workspace

# Anchor periods to a fixed Monday so that their boundaries do not depend on the data.
FIRST_MONDAY = dt.date(1970, 1, 5)
CYCLE_SCHEMA = (
    "period_start date, n_arrivals bigint, trained_version bigint, n_test bigint, accuracy double, "
    "validation string, promoted_version bigint, scored_version bigint, scored_date date, n_scored bigint, "
    "n_drifted int, dataset_drift boolean"
)


@dataclass(frozen=True)
class Release:
    """The idempotent tasks of a named release. Each runs once; later calls return its journaled result."""

    workspace: Workspace
    name: str

    @property
    def journal(self) -> Journal:
        return Journal(
            self.workspace.spark, self.workspace.path(f"releases/{self.name}")
        )

    def train(self) -> ModelVersion:
        """Train and register a model version."""
        return self.register(lambda run_id: train_model(self.workspace, run_id).model)

    def register(self, create_version: Callable[[str], ModelVersion]) -> ModelVersion:
        """Create a version under a new run ID. The ID is journaled first so the run is never registered twice."""
        run_id = self.journal.once("start", new_run_id)

        def get_or_create_version() -> dict:
            return asdict(
                self.workspace.registry.of_run(run_id) or create_version(run_id)
            )

        return ModelVersion(**self.journal.once("train", get_or_create_version))

    def validate(self, model: ModelVersion, test: DataFrame | None = None) -> dict:
        """Validate a model version, by default on the test snapshot written by its training run."""

        def run_validation() -> dict:
            df = (
                self.workspace.snapshots.pinned(
                    self.workspace.runs, model.run_id, "test"
                )
                if test is None
                else test
            )
            result = validate_model(self.workspace, model, df)
            if result is None:
                return {
                    "n_test": 0,
                    "n_correct": 0,
                    "accuracy": None,
                    "validation": "skipped",
                    "stage": UNSTAGED,
                }
            return {
                "n_test": result.evaluation.n,
                "n_correct": result.evaluation.n_correct,
                "accuracy": result.evaluation.accuracy,
                "validation": result.validation,
                "stage": result.stage,
            }

        return self.journal.once("validate", run_validation)

    def promote(self, model: ModelVersion | None = None) -> ModelVersion | None:
        """Promote a Staging version, by default the latest, to Production.

        The selection is journaled before the stage transition. Otherwise a restart would find the previous
        Staging version and promote that too.
        """
        registry = self.workspace.registry

        def select_candidate() -> dict | None:
            candidate = model or registry.latest(
                self.workspace.config.model_name, STAGING
            )
            return candidate and asdict(candidate)

        selection = self.journal.once("choose", select_candidate)
        if selection is None:
            return None
        selected_model = ModelVersion(**selection)

        def transition_to_production() -> None:
            if registry.stage_of(selected_model) == STAGING:
                registry.move(selected_model, PRODUCTION)

        self.journal.once("promote", transition_to_production)
        return selected_model

    def score(self, version: int | None = None) -> dict:
        """Score the latest day and check it for drift, by default with the configured scoring model."""

        def run_scoring() -> dict:
            n_scored = (
                run_inference(self.workspace, version)
                .where(isnotnull("prediction"))
                .count()
            )
            report = self.workspace.read(MONITORING_TABLE).drop("metrics").first()
            return {
                "scored_version": report.version,
                "scored_date": report.date and report.date.isoformat(),
                "n_scored": n_scored,
                "n_drifted": report.n_drifted,
                "dataset_drift": report.dataset_drift,
            }

        return self.journal.once("score", run_scoring)


def train_and_validate(workspace: Workspace, name: str) -> dict:
    """Train and register a model version, then validate it against the accuracy threshold."""
    release = Release(workspace, name)
    model = release.train()
    return {
        "trained_version": model.version,
        "run_id": model.run_id,
    } | release.validate(model)


def release_to_staging(workspace: Workspace, name: str) -> dict:
    """Train and validate a version, then score and monitor the latest day with it, even if validation failed."""
    result = train_and_validate(workspace, name)
    return result | Release(workspace, name).score(result["trained_version"])


def release_python_model(workspace: Workspace, model: PythonModel, name: str) -> dict:
    """Register a custom model, validate it on the current test set, and score the latest day even if it fails.

    Validation and scoring load the model from the new version's source and use its saved feature lookups.
    """
    release = Release(workspace, name)
    registered = release.register(partial(register_python_model, workspace, model))
    result = release.validate(registered, current_test_set(workspace))
    if result["validation"] == "skipped":
        release.journal.once(
            "skip",
            lambda: workspace.runs.log(
                registered.run_id, {tag("validation"): "skipped"}
            ),
        )

    def score() -> dict:
        return {
            "n_scored": score_latest_day(workspace, registered)
            .where(isnotnull("prediction"))
            .count()
        }

    return (
        {"version": registered.version, "run_id": registered.run_id}
        | result
        | release.journal.once("score", score)
    )


def release_to_production(workspace: Workspace, name: str) -> dict | None:
    """Promote the latest Staging version, then score and monitor. Skip both if there is no Staging version."""
    release = Release(workspace, name)
    promoted = release.promote()
    return promoted and {"promoted_version": promoted.version} | release.score()


def run_lifecycle(workspace: Workspace, period_days: int = 7) -> DataFrame:
    """Ingest, retrain, validate, promote, score and monitor for every period in which rows arrived.

    Each period excludes observations dated after its end. Returns one row per period, including periods
    completed by an earlier run. The latest period is still open, so its cycle reruns whenever new rows arrive.
    Once a later period begins, it gets one final cycle if needed; any further late-arriving rows are only ingested.
    """
    arrivals = workspace.read("arrivals")
    arrival_date = col("arrived_at").cast("date")
    period_start = date_sub(
        arrival_date, pmod(datediff(arrival_date, lit(FIRST_MONDAY)), period_days)
    )
    columns = StructType.fromDDL(CYCLE_SCHEMA).names
    rows = []
    counts = dict(
        sorted(
            collect_bounded(
                arrivals.groupBy(period_start).agg(count_distinct("arrival_id")),
                "periods",
            )
        )
    )
    for start, cumulative_count in zip(counts, accumulate(counts.values())):
        end = start + dt.timedelta(days=period_days)
        name = f"cycle-{start}-{period_days}d"
        if start < max(counts):
            cumulative_count = Release(workspace, name).journal.once(
                "close", partial(int, cumulative_count)
            )
        release = Release(
            replace(workspace, until=end), f"{name}/after-{cumulative_count}-arrivals"
        )
        result = _run_cycle(release, arrivals.where(in_range(arrival_date, start, end)))
        scored_date = result["scored_date"] and dt.date.fromisoformat(
            result["scored_date"]
        )
        result |= {
            "period_start": start,
            "n_arrivals": counts[start],
            "scored_date": scored_date,
        }
        rows.append([result.get(column) for column in columns])
    return create_local_df(workspace.spark, rows, CYCLE_SCHEMA)


def _run_cycle(release: Release, batch_df: DataFrame) -> dict:
    # Ingestion skips rows already ingested, so it also picks up rows that arrived after the period closed.
    with scratch_scope(batch_df.sparkSession):
        ingest_arrivals(release.workspace, batch_df)

    def retrain() -> dict:
        try:
            result = train_and_validate(release.workspace, release.name)
        except NoTrainingRows:
            return {"validation": "skipped"}
        # Promote only the version that just passed validation, never an older one left in Staging.
        model = release.workspace.registry.of_run(result["run_id"])
        promoted = release.promote(model) if result["stage"] == STAGING else None
        return result | {"promoted_version": promoted and promoted.version}

    return release.journal.once("retrain", retrain) | release.score()
