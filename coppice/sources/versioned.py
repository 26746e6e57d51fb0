"""Versioned Parquet tables with time travel by version number.

Each write goes to a new directory and is committed by a manifest that lists the directories to read::

    table/write=v0-6f1c09ab/date=2024-03-01/part-00000.parquet
    table/write=v1-b27e5d40/date=2024-03-02/part-00000.parquet
    table/_versions/0.json
    table/_versions/1.json

Partial writes are therefore never visible, data files are immutable, and each version shares its
unchanged partitions with the previous one. Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from coppice.functions.columns import null_safe_isin
from coppice.functions.dates import utc_now
from coppice.sources.tables import Table, partitioned_writer
from coppice.support import files
from coppice.support.bounded import create_local_df

# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionNotFoundError(LookupError):
    """Raised when the requested table version does not exist."""


@dataclass(frozen=True)
class VersionManifest:
    """Metadata for one version. ``schema`` applies to ``folders``; ``base`` is the path of an unversioned table."""

    number: int
    operation: str
    base: str | None = None
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    written_at: str | None = None
    token: str | None = None
    properties: dict = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``, with versions numbered from 0.

    ``base`` points to an existing Parquet table that serves as version 0. It is read in place and never
    modified, so the versioned table acts as a shallow clone of it.

    Writes accept an optional idempotency ``token``. A write is skipped if its token matches the most recently
    committed one, so a replayed micro-batch does not add duplicates.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    partition_by: str | None = None
    base: str | None = None
    properties: dict = field(default_factory=dict)

    def versions(self) -> list[int]:
        latest = self.latest_version()
        return [] if latest is None else list(range(latest + 1))

    def latest_version(self) -> int | None:
        # Version 0 of a shallow clone has no manifest, and the reader may not know that the table is a clone.
        latest = files.find_last_file_number(
            self.spark, f"{self.path}/_versions", ".json", first=1
        )
        return (
            latest
            if latest or self.base or files.exists(self.spark, self._version_file(0))
            else None
        )

    def exists(self) -> bool:
        return self.latest_version() is not None

    def location(self) -> str:
        """Return the path to pass to ``read_location``: ``base``, if set, until the first write, then ``path``."""
        return self.base if self.base and self.latest_version() == 0 else self.path

    def describe(self, version: int | None = None) -> VersionManifest:
        version_number = self.latest_version() if version is None else version
        if version_number is None:
            raise VersionNotFoundError(f"{self.path} has not been written yet")
        try:
            return VersionManifest(
                **files.read_json(self.spark, self._version_file(version_number))
            )
        except FileNotFoundError:
            if version_number == 0 and self.base:
                return VersionManifest(
                    0, "adopt", base=self.base, properties=self.properties
                )
            raise VersionNotFoundError(
                f"{self.path} has no version {version_number}"
            ) from None

    def history(self) -> DataFrame:
        """Return the operation and write timestamp of each version, newest first."""
        manifests = [self.describe(version) for version in reversed(self.versions())]
        rows = [
            (manifest.number, manifest.operation, manifest.written_at)
            for manifest in manifests
        ]
        return create_local_df(
            self.spark, rows, "version bigint, operation string, written_at string"
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the latest. An unwritten table with a declared schema reads as empty."""
        version_number = self.latest_version() if version is None else version
        if version_number is None and self.schema:
            return create_local_df(self.spark, [], self.schema)
        return self._rows(self.describe(version_number))

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions of the latest version. Other partitions are pruned before file listing."""
        latest = self._latest()
        if latest.number < 0:
            return self.read()
        df = self._rows(replace(latest, folders=self._folders_of(latest, partitions)))
        return df.where(
            null_safe_isin(
                self.partition_by if self.partition_by in df.columns else lit(None),
                partitions,
            )
        )

    def read_added(self, version: int) -> DataFrame:
        """Read only the rows written by the given version."""
        manifest = self.describe(version)
        added_folders = [
            folder
            for folder in manifest.folders
            if folder.startswith(f"write=v{version}-")
        ]
        return self._rows(
            replace(manifest, base=None, folders=added_folders)
            if manifest.schema
            else manifest
        )

    def overwrite(self, df: DataFrame, token: str | None = None) -> int:
        """Commit a version that contains only ``df`` and return its version number."""
        return self._write(
            df, replace(self._latest(), base=None, folders=[]), "overwrite", token
        )

    def append(
        self, df: DataFrame, token: str | None = None, rebalance: bool = True
    ) -> int:
        """Commit a version that appends ``df`` to the latest one. Missing columns are filled with nulls.

        Set ``rebalance=False`` to write without a shuffle, which suits rows that all belong to one partition.
        """
        latest = self._latest()
        if latest.schema:
            empty_df = create_local_df(
                self.spark, [], StructType.fromJson(latest.schema)
            )
            new_columns = [
                column for column in df.schema if column.name not in empty_df.columns
            ]
            aligned_df = empty_df.unionByName(df, allowMissingColumns=True)
            df = aligned_df.to(
                StructType([*empty_df.schema, *new_columns]).toNullable()
            )
        return self._write(df, latest, "append", token, rebalance)

    def rewrite(
        self,
        partitions: Collection,
        transform: Callable[[DataFrame], DataFrame],
        token: str | None = None,
    ) -> int:
        """Commit a version that replaces the rows of the given partitions with ``transform(df)``.

        Rows that are not stored by partition, such as those in ``base``, are all passed to ``transform``.
        """
        latest = self._latest()
        affected_folders = self._folders_of(latest, partitions)
        unchanged_folders = sorted(set(latest.folders) - set(affected_folders))
        affected = replace(
            latest, folders=affected_folders, base=latest.base if partitions else None
        )
        retained = replace(
            latest, folders=unchanged_folders, base=None if partitions else latest.base
        )
        df = (
            self._rows(affected)
            if affected.base or affected.schema
            else self._rows(latest).limit(0)
        )
        return self._write(transform(df), retained, "rewrite", token)

    def _folders_of(
        self, manifest: VersionManifest, partitions: Collection
    ) -> list[str]:
        if self.partition_by is None:
            return manifest.folders if partitions else []
        partition_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in manifest.folders
            if unquote(folder.rpartition("=")[2]) in partition_values
        ]

    def _version_file(self, version: int | None) -> str:
        return f"{self.path}/_versions/{version}.json"

    def _latest(self) -> VersionManifest:
        version = self.latest_version()
        return (
            VersionManifest(-1, "none") if version is None else self.describe(version)
        )

    def _rows(self, manifest: VersionManifest) -> DataFrame:
        base_df = (
            Table(self.spark, manifest.base, self.schema).read()
            if manifest.base
            else None
        )
        if manifest.schema is None:
            return base_df
        schema = StructType.fromJson(manifest.schema)
        paths = [f"{self.path}/{folder}" for folder in manifest.folders]
        versioned_df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .to(schema)
        )
        return (
            versioned_df
            if base_df is None
            else base_df.unionByName(versioned_df, allowMissingColumns=True)
        )

    def _write(
        self,
        df: DataFrame,
        retained: VersionManifest,
        operation: str,
        token: str | None,
        rebalance: bool = True,
    ) -> int:
        if token is not None and token == retained.token:
            return retained.number
        version = retained.number + 1
        folder = f"write=v{version}-{uuid4().hex[:8]}"
        partitioned_writer(df, self.partition_by, rebalance).parquet(
            f"{self.path}/{folder}"
        )
        added_folders = [folder]
        if self.partition_by:
            added_folders = [
                f"{folder}/{name}"
                for name in files.list_names(self.spark, f"{self.path}/{folder}")
            ]
        manifest = VersionManifest(
            version,
            operation,
            base=retained.base,
            folders=retained.folders + added_folders,
            schema=df.schema.toNullable().jsonValue(),
            written_at=utc_now().isoformat(timespec="seconds"),
            token=token or retained.token,
            properties=self.properties,
        )
        files.write_json(self.spark, self._version_file(version), asdict(manifest))
        return version


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read a location logged by a run: either the latest version of a versioned table or a plain Parquet table."""
    table = VersionedTable(spark, location)
    return table.read() if table.exists() else spark.read.parquet(location)
