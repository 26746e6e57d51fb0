"""Precomputed drift baselines that are reused across batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coppice.operators.drift.ks import ks_from_bucketed_values
from coppice.operators.drift.sides import (
    compute_bucket_edges,
    bucketize_values,
    split_sides,
    sum_weights,
)
from coppice.operators.ordering import BUCKET
from coppice.support import files


@dataclass(frozen=True)
class Baseline:
    """Stored bucket ``edges``, per-bucket ``totals``, and distinct ``values`` with their weights."""

    features: Sequence[str]
    edges: Sequence[float]
    totals: DataFrame
    values: DataFrame

    @classmethod
    def prepared(
        cls,
        spark: SparkSession,
        path: str,
        features: Sequence[str],
        read_rows: Callable[[], DataFrame],
    ) -> "Baseline":
        """Load the baseline stored under ``path``, building it from ``read_rows`` only if it does not exist."""
        manifest_path = f"{path}/baseline.json"
        if not files.exists(spark, manifest_path):
            files.write_json(
                spark,
                manifest_path,
                _prepare_baseline(read_rows(), features, f"{path}/{uuid4().hex}"),
            )
        manifest = files.read_json(spark, manifest_path)
        return cls(
            features,
            manifest["edges"],
            spark.read.parquet(manifest["totals"]),
            spark.read.parquet(manifest["values"]),
        )

    def ks_test(self, current_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Run ``ks_test`` against this baseline. The stored values are scanned once, and few of them are shuffled."""
        current_values = bucketize_values(
            split_sides(current_df, lit(True)), self.features, by, self.edges
        )
        values, totals = (
            current_values.unionByName(df, allowMissingColumns=True)
            for df in (self.values, self.totals)
        )
        return ks_from_bucketed_values(values, totals, self.features, by)


def _prepare_baseline(df: DataFrame, features: Sequence[str], path: str) -> dict:
    baseline_df = split_sides(df, lit(False))
    group_keys = ["is_current", "feature", BUCKET]
    manifest = {
        "edges": compute_bucket_edges(baseline_df, features),
        "values": f"{path}/values",
        "totals": f"{path}/totals",
    }
    values = bucketize_values(baseline_df, features, [], manifest["edges"]).where(
        "n_ref > 0"
    )
    values.groupBy(*group_keys, "value").agg(*sum_weights()).write.parquet(
        manifest["values"]
    )
    df.sparkSession.read.parquet(manifest["values"]).groupBy(group_keys).agg(
        *sum_weights()
    ).write.parquet(manifest["totals"])
    return manifest
