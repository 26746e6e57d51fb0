"""Versioned snapshots of the training and test datasets, used to track each model's data lineage."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coppice.operators.runs import tag
from coppice.sources.versioned import VersionedTable
from coppice.stores.run_log import RunLog
from coppice.support.bounded import scalar


@dataclass(frozen=True)
class SnapshotStore:
    """Dataset snapshots stored in a single table and identified by ``path`` and ``version``."""

    table: VersionedTable

    def latest_version(self, path: str) -> int | None:
        return scalar(self.table.read().where(col("path") == path), F.max("version"))

    def read(self, path: str | None, version: int | None) -> DataFrame:
        """Read a snapshot, or return an empty DataFrame if it does not exist."""
        snapshot_filter = (col("path") == lit(path)) & (col("version") == lit(version))
        return self.table.read().where(snapshot_filter).drop("path", "version")

    def latest(self, path: str) -> DataFrame:
        return self.read(path, self.latest_version(path))

    def pinned(self, run_log: RunLog, run_id: str | None, dataset: str) -> DataFrame:
        """Read the ``train`` or ``test`` snapshot pinned by a run's tags, even if newer versions exist."""
        tags = run_log.current(
            run_id,
            path=tag(f"{dataset}_dataset_path"),
            version=tag(f"{dataset}_dataset_version"),
        )
        return self.read(tags["path"], _parse_version(tags["version"]))

    def write(self, path: str, df: DataFrame) -> int:
        """Save the feature and label columns as the dataset's next version and return the version number."""
        latest = self.latest_version(path)
        version = 0 if latest is None else latest + 1
        snapshot_df = df.withColumns({"path": lit(path), "version": lit(version)})
        self.table.append(snapshot_df.to(self.table.read().schema), rebalance=False)
        return version


def _parse_version(text: str | None) -> int | None:
    """Parse a version in canonical decimal form. Return ``None`` for anything else, such as ``07`` or ``7.0``."""
    is_canonical_int = text is not None and re.fullmatch("0|-?[1-9][0-9]{0,18}", text)
    return int(text) if is_canonical_int and abs(int(text)) < 2**63 else None
