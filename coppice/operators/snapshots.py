"""Dataset snapshots and the lineage of the model versions trained or tested on them.

A snapshot consists of all rows with the same ``path`` and ``version``. A run references a snapshot with
two tags: the path, and the version as a decimal string.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnull,
    lag,
    row_number,
    when,
)

from coppice.operators import drift
from coppice.operators.keys import join_by_group
from coppice.operators.runs import pivot_logged_values, tag
from coppice.support.scratch import materialize

SNAPSHOT_REF_COLUMNS = ("pinned_path", "pinned_version")


def history(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's row count, ``recency`` rank (1 is the latest) and its dataset's latest version."""
    row_counts = snapshots.groupBy("path", "version").agg(count("*").alias("n_rows"))
    newest_first = Window.partitionBy("path").orderBy(desc("version"))
    return row_counts.withColumns(
        {
            "recency": row_number().over(newest_first),
            "latest_version": F.max("version").over(newest_first),
        }
    )


def with_snapshot_refs(
    versions: DataFrame, run_log: DataFrame, dataset: str
) -> DataFrame:
    """Add the ``train`` or ``test`` snapshot reference logged by each model version's run."""
    refs = pivot_logged_values(
        run_log,
        pinned_path=tag(f"{dataset}_dataset_path"),
        pinned_version=tag(f"{dataset}_dataset_version"),
    )
    return join_by_group(versions, refs.drop("experiment"), ["run_id"], "left")


def key_by_snapshot_ref(snapshots: DataFrame) -> DataFrame:
    """Rename ``path`` and ``version`` to the snapshot reference columns, casting the version to string."""
    with_string_version = snapshots.withColumn("version", col("version").cast("string"))
    return with_string_version.withColumnsRenamed(
        dict(zip(("path", "version"), SNAPSHOT_REF_COLUMNS))
    )


def training_lineage(
    versions: DataFrame, run_log: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return each model version's training snapshot and its status: untracked, missing, outdated or current."""
    lineage = join_by_group(
        with_snapshot_refs(versions, run_log, "train"),
        key_by_snapshot_ref(history(snapshots)),
        SNAPSHOT_REF_COLUMNS,
        "left",
    )
    status = (
        when(isnull("pinned_path") | isnull("pinned_version"), "untracked")
        .when(isnull("recency"), "missing")
        .when(col("recency") == 1, "current")
        .otherwise("outdated")
    )
    return lineage.select(
        "name",
        "version",
        col("pinned_path").alias("train_dataset_path"),
        col("pinned_version").alias("train_dataset_version"),
        status.alias("status"),
        "n_rows",
        (col("recency") - 1).cast("bigint").alias("n_newer"),
    )


def drift_between_versions(snapshots: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the per-feature Wasserstein distance between each snapshot and the previous retained one."""
    previous = lag("version").over(Window.partitionBy("path").orderBy("version"))
    version_pairs = (
        snapshots.select("path", "version")
        .distinct()
        .withColumn("previous_version", previous)
        .dropna()
    )
    exploded = version_pairs.withColumn(
        "member", explode(array("previous_version", "version"))
    )
    joined = snapshots.withColumnRenamed("version", "member").join(
        materialize(exploded, "steps"), ["path", "member"]
    )
    is_current = col("member") == col("version")
    return drift.wasserstein(
        joined, is_current, features, ["path", "version", "previous_version"]
    )


def drift_from_training_data(
    versions: DataFrame,
    run_log: DataFrame,
    snapshots: DataFrame,
    current: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Test ``current`` for drift against each model version's training snapshot.

    Each snapshot is tested once, even if several models reference it. The KS test is symmetric, so
    ``current`` can serve as the shared side of every comparison.
    """
    refs = materialize(with_snapshot_refs(versions, run_log, "train"), "pins")
    training_data = join_by_group(
        key_by_snapshot_ref(snapshots),
        refs.select(*SNAPSHOT_REF_COLUMNS).distinct(),
        SNAPSHOT_REF_COLUMNS,
        "left_semi",
    )
    ks_results = drift.ks_test(
        drift.two_sides(current, training_data, features, SNAPSHOT_REF_COLUMNS),
        features,
        SNAPSHOT_REF_COLUMNS,
    )
    drift_summary = drift.dataset_verdict(ks_results, SNAPSHOT_REF_COLUMNS)
    return join_by_group(refs, drift_summary, SNAPSHOT_REF_COLUMNS, "left").fillna(
        {"n_tested": 0, "n_drifted": 0}
    )
