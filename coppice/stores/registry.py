"""The model registry: numbered versions of named models and their stage transition events."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from coppice.functions.dates import timestamp_literal, utc_now
from coppice.operators.signatures import Signature
from coppice.operators.versions import STAGES, UNSTAGED, VERSION_KEY, with_stages
from coppice.sources.versioned import VersionedTable
from coppice.stores.events import append_events
from coppice.support.bounded import create_local_df


class ModelNotFoundError(LookupError):
    """Raised when the requested model or model version is not in the registry."""


@dataclass(frozen=True)
class ModelVersion:
    name: str
    version: int
    run_id: str | None
    source: str


@dataclass(frozen=True)
class ModelRegistry:
    versions: VersionedTable
    events: VersionedTable

    def staged(self, name: str | None = None) -> DataFrame:
        """Return model versions with their current ``stage``, optionally filtered by model name."""
        staged_df = with_stages(self.versions.read(), self.events.read())
        return staged_df if name is None else staged_df.where(col("name") == name)

    def latest(self, name: str, stage: str | None = None) -> ModelVersion | None:
        """Return a model's highest version, optionally restricted to one stage."""
        if stage is None:
            return _get_latest_version(self.versions.read(), col("name") == name)
        return _get_latest_version(
            self.staged(name), col("stage") == _validate_stage(stage)
        )

    def numbered(self, name: str, version: int) -> ModelVersion:
        """Look up a model version by number, regardless of its stage."""
        model = _get_latest_version(
            self.versions.read(), (col("name") == name) & (col("version") == version)
        )
        if model:
            return model
        if self.latest(name) is None:
            raise ModelNotFoundError(f"No model is named {name}")
        raise ModelNotFoundError(f"The model {name} has no version {version}")

    def of_run(self, run_id: str) -> ModelVersion | None:
        return _get_latest_version(self.versions.read(), col("run_id") == run_id)

    def stage_of(self, model: ModelVersion) -> str:
        return (
            self.staged(model.name)
            .where(col("version") == model.version)
            .select("stage")
            .first()
            .stage
        )

    def register(
        self, name: str, run_id: str, source: str, signature: Signature
    ) -> ModelVersion:
        """Register the next version of a model. New versions start unstaged."""
        latest = self.latest(name)
        model = ModelVersion(name, latest.version + 1 if latest else 1, run_id, source)
        schema = (
            self.versions.read()
            .select("name", "version", "run_id", "source", "signature")
            .schema
        )
        self.add(
            create_local_df(
                self.versions.spark,
                [(name, model.version, run_id, source, signature)],
                schema,
            )
        )
        return model

    def add(self, versions_df: DataFrame) -> None:
        """Register model versions whose version numbers are already assigned."""
        # Reset the stage: a deleted version's events remain, and a version that reuses its number must not inherit them.
        self.move_all(versions_df, UNSTAGED)
        timestamped_df = versions_df.withColumn(
            "created_at", timestamp_literal(utc_now())
        )
        self.versions.append(timestamped_df.to(self.versions.read().schema))

    def move(self, model: ModelVersion, stage: str) -> None:
        key_df = create_local_df(
            self.events.spark,
            [(model.name, model.version)],
            "name string, version bigint",
        )
        self.move_all(key_df, stage)

    def move_all(self, versions_df: DataFrame, stage: str) -> None:
        """Append one stage transition event per row. Other versions in the target stage are unaffected."""
        events_df = versions_df.select(
            *VERSION_KEY, lit(_validate_stage(stage)).alias("stage")
        )
        append_events(self.events, events_df, "changed_at")


def _validate_stage(stage: str) -> str:
    if stage not in STAGES:
        raise ValueError(f"A stage is one of {STAGES}, not {stage!r}")
    return stage


def _get_latest_version(
    versions_df: DataFrame, condition: Column
) -> ModelVersion | None:
    row = (
        versions_df.where(condition)
        .select(*VERSION_KEY, "run_id", "source")
        .sort(desc("version"))
        .first()
    )
    return row and ModelVersion(*row)
