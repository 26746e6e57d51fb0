"""Workspace providing access to the tables and stores shared by the jobs in one environment."""

import datetime as dt
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from coppice.config import Config
from coppice.operators.labelling import LabelledData
from coppice.operators.lookups import FeatureLookup
from coppice.schemas import FEATURES, KEY, SCHEMAS, SPECIES_BY_FEATURES
from coppice.sources.feature_table import FeatureTable
from coppice.sources.versioned import VersionedTable
from coppice.stores.models import ModelStore
from coppice.stores.registry import ModelRegistry
from coppice.stores.run_log import RunLog
from coppice.stores.snapshots import SnapshotStore
from coppice.support import files
from coppice.support.scratch import scratch_path

SCALED_FEATURES = FeatureLookup("feature_store", FEATURES, KEY)
FEATURE_VIEW = "current_features"
PARTITION_COLUMNS = {
    "raw_data": "date",
    "raw_labels": "date",
    "feature_store": "date",
    "dataset_snapshots": "version",
}


@dataclass(frozen=True)
class Workspace:
    """Versioned tables under one root path. Jobs share no other state, so each can run on a separate cluster.

    If ``until`` is set, jobs see only observations dated before that day, e.g. when replaying history.
    """

    spark: SparkSession
    config: Config
    until: dt.date | None = None

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, environment: str | None = None
    ) -> "Workspace":
        return cls(spark, Config.from_dict(files.read_json(spark, path), environment))

    @classmethod
    def trial(
        cls, spark: SparkSession, data_dir: str, *tables: str, **settings
    ) -> "Workspace":
        """Create a temporary workspace seeded from the given ``<name>.parquet`` tables in ``data_dir``.

        Like any other workspace, it is loaded from a JSON file, here ``config.json`` under its root. It exists
        for the lifetime of the Spark application.
        """
        inputs = {name: f"{data_dir}/{name}.parquet" for name in tables} | settings.pop(
            "inputs", {}
        )
        config = Config(
            scratch_path(spark, "trial"),
            inputs,
            f"trial_{uuid4().hex[:12]}",
            **settings,
        )
        files.write_json(spark, f"{config.root}/config.json", asdict(config))
        return cls.from_file(spark, f"{config.root}/config.json")

    def path(self, name: str) -> str:
        return f"{self.config.root.rstrip('/')}/{name}"

    def table(self, name: str) -> VersionedTable:
        base_path = self.config.inputs.get(name)
        return VersionedTable(
            self.spark,
            self.path(name),
            SCHEMAS.get(name),
            PARTITION_COLUMNS.get(name),
            base_path,
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def labelled(self) -> LabelledData:
        data = LabelledData(
            self.read("raw_data"),
            self.read("raw_labels").select(*KEY, "target"),
            KEY,
            "target",
        )
        return (
            data
            if self.until is None
            else data.where(isnull("date") | (col("date") < self.until))
        )

    @property
    def features(self) -> FeatureTable:
        view = f"{self.config.feature_schema}.{FEATURE_VIEW}"
        return FeatureTable(
            self.table(SCALED_FEATURES.table), KEY, "Scaled flower measurements", view
        )

    @property
    def snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.table("dataset_snapshots"))

    @property
    def runs(self) -> RunLog:
        return RunLog(self.table("run_log"), self.config.experiment)

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.table("model_versions"), self.table("stage_events"))

    @property
    def models(self) -> ModelStore:
        return ModelStore(
            self.table("forest_trees"),
            self.path("models"),
            SPECIES_BY_FEATURES,
            [SCALED_FEATURES],
        )
