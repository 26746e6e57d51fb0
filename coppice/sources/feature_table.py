"""Feature tables: versioned tables that support upserts on a primary key."""

import json
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from coppice.operators.features import FeatureFunction
from coppice.operators.keys import require_primary_key, split_by_key_validity, upsert
from coppice.operators.narrowing import bloom_prefilter
from coppice.sources.catalog import create_or_replace_view, get_table_properties
from coppice.sources.versioned import VersionedTable
from coppice.support.bounded import collect_distinct_values
from coppice.support.scratch import materialize, scratch_scope

# Each row records the version that last wrote it and whether that write was an insert or an update.
_AUDIT_COLUMNS = {"_written_in": "bigint", "_action": "string"}
# Storage metadata saved in the catalog so that a table can be opened by name alone.
_STORAGE_FIELDS = ("path", "schema", "partition_by", "base")


class FeatureTable:
    """A table with one row per primary key. Underscore-prefixed columns are internal and excluded from reads.

    ``view`` is the name under which the table can be published in the catalog.
    """

    def __init__(
        self,
        storage: VersionedTable,
        keys: Sequence[str],
        description: str = "",
        view: str | None = None,
    ):
        self.keys = list(keys)
        self.description = description
        self.view = view
        self.storage = replace(
            storage, properties={"primary_key": self.keys, "description": description}
        )

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "FeatureTable":
        """Open a published feature table by its catalog name."""
        props = get_table_properties(spark, name)
        if "feature_storage" not in props:
            raise ValueError(f"{name} is not a published feature table")
        storage = VersionedTable(spark, **json.loads(props["feature_storage"]))
        return cls(
            storage,
            json.loads(props["primary_key"]),
            spark.catalog.getTable(name).description or "",
            name,
        )

    def read(self, version: int | None = None) -> DataFrame:
        df = self.storage.read(version)
        return df.select(*_public_columns(df))

    def changes(self, version: int | None = None) -> DataFrame:
        """Return a version's rows with the ``action`` it applied to each: ``inserted``, ``updated`` or ``kept``."""
        version_number = self.storage.describe(version).number
        df = _with_audit_columns(self.storage.read(version_number))
        was_written = zeroifnull("_written_in") == version_number
        action = when(was_written, coalesce("_action", lit("inserted"))).otherwise(
            "kept"
        )
        return df.select(*_public_columns(df), action.alias("action"))

    def publish(self) -> DataFrame:
        """Publish the table as a SQL view named ``view``, without copying data. Each merge refreshes the view."""
        storage_metadata = {
            name: getattr(self.storage, name) for name in _STORAGE_FIELDS
        }
        props = {
            "primary_key": json.dumps(self.keys),
            "feature_storage": json.dumps(storage_metadata),
        }
        create_or_replace_view(
            self.view, self.storage, self.read().schema, self.description, props
        )
        return self.storage.spark.table(self.view)

    def rejected(self) -> VersionedTable:
        """Return the quarantine table for rows rejected by ``create``."""
        return VersionedTable(self.storage.spark, f"{self.storage.path}_rejected")

    def create(
        self, source: DataFrame, feature_fn: FeatureFunction = lambda df: df
    ) -> bool:
        """Create the table by applying ``feature_fn`` to ``source``, unless it exists; return whether it was created.

        Source rows that violate the primary key constraint are quarantined first.
        """
        if self.storage.exists():
            return False
        valid_df, rejected_df = split_by_key_validity(source, self.keys)
        self.rejected().overwrite(rejected_df)
        self.storage.overwrite(feature_fn(valid_df))
        return True

    def merge(
        self,
        updates: DataFrame,
        sequence_by: str | None = None,
        mostly_new: bool = False,
        token: str | None = None,
    ) -> int:
        """Upsert ``updates`` by primary key as a new version, creating the table if needed.

        Keys are matched across all dates, but only partitions containing a match are shuffled and rewritten.
        A table backed by an external base is not partitioned yet, so it is fully rewritten without that lookup unless
        ``mostly_new`` is set. With ``sequence_by``, an update applies only if that column exceeds the stored value.
        """
        spark = self.storage.spark
        latest_version = self.storage.latest_version()
        validated_df = require_primary_key(updates, self.keys)

        def apply_upsert(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
            versioned_df = source_df.withColumn(
                "_written_in", lit(latest_version + 1).cast("bigint")
            )
            merged_df = upsert(
                _with_audit_columns(target_df), versioned_df, self.keys, sequence_by
            )
            last_action = when(col("action") == "kept", col("_action")).otherwise(
                col("action")
            )
            return merged_df.withColumn("_action", last_action).drop("action")

        if latest_version is None:
            version = self.storage.overwrite(validated_df, token)
        elif self.storage.describe(latest_version).base and not mostly_new:
            version = self.storage.overwrite(
                apply_upsert(validated_df, self.storage.read(latest_version)), token
            )
        else:
            with scratch_scope(spark):
                validated_df = materialize(validated_df, "updates")
                partitions = self._partitions_holding(validated_df, latest_version)
                version = self.storage.rewrite(
                    partitions, partial(apply_upsert, validated_df), token
                )
        if self.view and spark.catalog.tableExists(self.view):
            self.publish()
        return version

    def _partitions_holding(self, updates: DataFrame, version: int) -> list:
        matched_df = bloom_prefilter(
            self.storage.read(version), updates, self.keys
        ).join(updates, self.keys, "semi")
        return collect_distinct_values(
            matched_df, self.storage.partition_by or lit(0), "partitions"
        )


def _with_audit_columns(df: DataFrame) -> DataFrame:
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in _AUDIT_COLUMNS.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols)


def _public_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if not column.startswith("_")]
