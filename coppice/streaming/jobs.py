"""Incremental Structured Streaming jobs.

Data can arrive arbitrarily late, so no watermark could safely evict streaming state, and a state store
would grow as large as the data. These jobs keep their state in the tables they write instead.
Each micro-batch scans those tables for its own keys or dates and shuffles only the matching rows.
"""

from uuid import NAMESPACE_OID, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct

from coppice.functions.columns import all_present, null_safe_isin
from coppice.operators.drift import Baseline
from coppice.operators.keys import get_top_row_per_key
from coppice.operators.labelling import LabelledData
from coppice.operators.lookups import prefilter_reader
from coppice.operators.narrowing import bloom_prefilter
from coppice.plans.features import OBSERVATION_ORDER, scale_measurements
from coppice.plans.inference import score, get_scoring_model, read_training_snapshot
from coppice.plans.ingestion import ingest_arrivals
from coppice.schemas import FEATURES, KEY, MEASUREMENTS, SCHEMAS
from coppice.sources.versioned import VersionedTable
from coppice.streaming.feeds import FileStreamSource, process_available_batches
from coppice.support.bounded import collect_distinct_values
from coppice.support.scratch import materialize
from coppice.workspace import Workspace


def _checkpoint_path(workspace: Workspace, job: str) -> str:
    return workspace.path(f"streams/{job}/checkpoint")


def _memory(
    workspace: Workspace, job: str, table: str, partition_by: str | None = None
) -> VersionedTable:
    """Return the state table that holds the rows a job has processed so far from one input."""
    return VersionedTable(
        workspace.spark,
        workspace.path(f"streams/{job}/{table}"),
        SCHEMAS[table],
        partition_by,
    )


def ingest_new_arrivals(workspace: Workspace, arrivals: FileStreamSource) -> None:
    """Ingest readings exactly once, even with duplicate or late deliveries."""
    stream_df = arrivals.read(workspace.spark, SCHEMAS["arrivals"])
    process_available_batches(
        stream_df,
        _checkpoint_path(workspace, "ingest"),
        lambda batch_df, _: ingest_arrivals(workspace, batch_df),
    )


def merge_new_features(workspace: Workspace, observations: FileStreamSource) -> None:
    """Upsert features from new observations into the feature table.

    Each row stores its source observation and is replaced only by one that is greater by ``OBSERVATION_ORDER``,
    so the result does not depend on arrival order.
    """

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        deduplicated_df = get_top_row_per_key(batch_df, KEY, OBSERVATION_ORDER)
        updates_df = scale_measurements(
            deduplicated_df.withColumn("_observed", struct(*OBSERVATION_ORDER)),
            "_observed",
        )
        workspace.features.merge(updates_df, sequence_by="_observed", token=token)

    process_available_batches(
        observations.read(workspace.spark, SCHEMAS["raw_data"]),
        _checkpoint_path(workspace, "features"),
        upsert_batch,
    )


def score_new_observations(
    workspace: Workspace, observations: FileStreamSource
) -> DataFrame:
    """Score each observation once with the current model and features, and return all scores so far."""
    model = get_scoring_model(workspace)
    scores_table = workspace.table("scored_stream")

    def score_batch(batch_df: DataFrame, token: str) -> None:
        keys_df = materialize(batch_df, "batch")
        scores_table.append(
            score(
                workspace,
                keys_df,
                model,
                prefilter_reader(keys_df, KEY, workspace.read),
            ),
            token,
        )

    stream_df = observations.read(workspace.spark, SCHEMAS["raw_data"]).select(
        *KEY, "date"
    )
    process_available_batches(
        stream_df, _checkpoint_path(workspace, "scoring"), score_batch
    )
    return scores_table.read()


def pair_new_rows(
    workspace: Workspace, observations: FileStreamSource, labels: FileStreamSource
) -> DataFrame:
    """Incrementally join observations to labels and return all pairs so far.

    Each pair is appended exactly once, regardless of which side arrives first.
    """
    sources = {"raw_data": observations, "raw_labels": labels}
    streams = [
        source.read(workspace.spark, SCHEMAS[name])
        .where(all_present(KEY))
        .select(struct("*").alias(name))
        for name, source in sources.items()
    ]
    pairs_table = workspace.table("labelled_history")

    def update_state(
        batch_df: DataFrame, name: str, token: str
    ) -> tuple[DataFrame, DataFrame]:
        """Append one join side's rows to its state table and return its previous rows and its new rows."""
        state_table = _memory(workspace, "labels", name)
        version = state_table.append(
            batch_df.where(isnotnull(name)).select(f"{name}.*"), token
        )
        new_df = state_table.read_added(version)
        return state_table.read(version - 1) if version else new_df.limit(0), new_df

    def join_batch(batch_df: DataFrame, token: str) -> None:
        (old_obs_df, new_obs_df), (old_labels_df, new_labels_df) = (
            update_state(batch_df, name, token) for name in sources
        )
        candidate_obs_df = materialize(
            bloom_prefilter(old_obs_df, new_labels_df, KEY), "observations"
        )
        candidate_labels_df = materialize(
            bloom_prefilter(old_labels_df, new_obs_df, KEY), "labels"
        )
        join_inputs = (
            (new_obs_df, candidate_labels_df.union(new_labels_df)),
            (candidate_obs_df, new_labels_df),
        )
        new_obs_pairs_df, old_obs_pairs_df = (
            LabelledData(*inputs, KEY, "target").pairs() for inputs in join_inputs
        )
        pairs_table.append(
            new_obs_pairs_df.union(old_obs_pairs_df).select(
                *KEY, "date", *MEASUREMENTS, "target"
            ),
            token,
        )

    process_available_batches(
        streams[0].unionByName(streams[1], allowMissingColumns=True),
        _checkpoint_path(workspace, "labels"),
        join_batch,
    )
    return pairs_table.read()


def monitor_new_features(
    workspace: Workspace, feature_rows: FileStreamSource
) -> DataFrame:
    """Update the daily drift tests against the scoring model's training snapshot and return all results.

    Each micro-batch reads and retests only the dates it contains, so a new model applies to a date only once that
    date receives new rows. The baseline is built from the snapshot only on the first run with each model.
    """
    model = get_scoring_model(workspace)
    baseline_path = workspace.path(
        f"streams/drift/baselines/{uuid5(NAMESPACE_OID, repr(model))}"
    )
    baseline = Baseline.prepared(
        workspace.spark,
        baseline_path,
        FEATURES,
        lambda: read_training_snapshot(workspace, model),
    )
    state_table = _memory(workspace, "drift", "feature_store", "date")
    drift_table = workspace.table("daily_drift")

    def update_drift(batch_df: DataFrame, token: str) -> None:
        state_table.append(batch_df, token)
        dates = collect_distinct_values(batch_df, "date", "dates")
        updates_df = baseline.ks_test(state_table.read_partitions(dates), ["date"])
        drift_table.overwrite(
            drift_table.read()
            .where(~null_safe_isin("date", dates))
            .unionByName(updates_df),
            token,
        )

    stream_df = feature_rows.read(workspace.spark, SCHEMAS["feature_store"])
    process_available_batches(
        stream_df.dropna(subset="date").select("date", *FEATURES),
        _checkpoint_path(workspace, "drift"),
        update_drift,
    )
    return drift_table.read()
