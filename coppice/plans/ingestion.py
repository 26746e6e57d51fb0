"""Jobs that ingest incoming or synthetic labelled batches into the raw, label and feature tables."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.functions.dates import timestamp_literal, utc_now
from coppice.models.sampling import repeat_labels, sample_mixtures
from coppice.operators.batches import with_date_and_hour, with_ids
from coppice.plans.features import ensure_feature_schema, scale_measurements
from coppice.plans.synthesis import load_or_fit_mixtures
from coppice.schemas import FEATURES, KEY, SOURCE_COLUMN_TO_MEASUREMENT, MEASUREMENTS
from coppice.sources.versioned import VersionedTable
from coppice.support.bounded import collect_distinct_values
from coppice.support.scratch import materialize
from coppice.workspace import Workspace

logger = logging.getLogger(__name__)

INGESTED_TABLES = ("raw_data", "raw_labels", "feature_store")


def prepare_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate incoming readings, rename the measurement columns, and add ``date``, ``hour`` and ``id``."""
    readings = arrivals.distinct().withColumnsRenamed(SOURCE_COLUMN_TO_MEASUREMENT)
    return with_ids(
        with_date_and_hour(readings, "arrived_at"), "arrival", ["arrival_id"]
    )


def ingest(workspace: Workspace, batch: DataFrame) -> None:
    """Write a labelled batch that has ``id``, ``date`` and ``hour`` columns, skipping rows already ingested.

    Ingestion is idempotent: rows can be redelivered at any time, and a run that failed between table writes can be
    retried. A row's id determines its date, so only the batch's date partitions are checked for existing rows. The
    batch is scanned twice, so it should be materialized.
    """
    raw = workspace.table("raw_data")
    labels = workspace.table("raw_labels")
    dates = collect_distinct_values(batch, "date", "dates")

    def filter_new_rows(table: VersionedTable, df: DataFrame) -> DataFrame:
        return df.join(
            table.read_partitions(dates).select(*KEY).distinct(), [*KEY], "anti"
        )

    new_df = materialize(filter_new_rows(raw, batch), "batch")
    n_new = new_df.count()
    logger.info("Ingesting %d new rows from a batch with %d dates", n_new, len(dates))
    if n_new == 0:
        return
    # Labels are partitioned by observation date. Write observations last, as they mark a row as fully ingested.
    labels.append(filter_new_rows(labels, new_df).select(*KEY, "target", "date"))
    ensure_feature_schema(workspace)
    workspace.features.merge(scale_measurements(new_df), mostly_new=True)
    raw.append(new_df.select("id", "date", "hour", *MEASUREMENTS))


def ingest_arrivals(
    workspace: Workspace, arrivals: DataFrame | None = None
) -> DataFrame:
    """Ingest incoming readings (the whole ``arrivals`` table by default) and return them with their keys."""
    batch = materialize(
        prepare_arrivals(workspace.read("arrivals") if arrivals is None else arrivals),
        "arrivals",
    )
    ingest(workspace, batch)
    return batch


def ingest_synthetic_batch(
    workspace: Workspace, run_time: dt.datetime | None = None
) -> DataFrame:
    """Generate, ingest and return a class-balanced synthetic batch.

    ``run_time`` sets the batch's timestamp and seed, so each run generates new rows and a rerun adds none.
    """
    run_time = run_time or utc_now()
    batch_name = f"synthetic/{run_time.isoformat()}"
    mixtures = load_or_fit_mixtures(workspace)
    class_sizes = dict.fromkeys(
        collect_distinct_values(mixtures, "label", "classes"),
        workspace.config.synthetic_rows_per_class,
    )
    samples = sample_mixtures(
        repeat_labels(workspace.spark, class_sizes), mixtures, MEASUREMENTS, batch_name
    )
    keyed_samples = with_ids(
        with_date_and_hour(samples, timestamp_literal(run_time)),
        batch_name,
        ["label", "draw"],
    )
    batch = keyed_samples.select(
        *KEY, "date", *MEASUREMENTS, col("label").cast("bigint").alias("target")
    )
    batch = materialize(batch, "synthetic")
    ingest(workspace, batch)
    return batch


def read_ingested_rows(
    workspace: Workspace, batch: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join the stored raw, label and feature rows for an ingested batch, reading only its date partitions."""
    dates = collect_distinct_values(batch, "date", "dates")
    raw, labels, features = (
        workspace.table(name).read_partitions(dates) for name in INGESTED_TABLES
    )
    joined = (
        batch.select(*KEY, *extra_columns)
        .join(raw, [*KEY])
        .join(labels.select(*KEY, "target"), [*KEY])
        .join(features.select(*KEY, *FEATURES), [*KEY])
    )
    return joined.select(
        *extra_columns, "id", "date", "hour", "target", *MEASUREMENTS, *FEATURES
    )
