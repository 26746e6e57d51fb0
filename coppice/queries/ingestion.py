"""Queries for ingesting incoming and synthetic batches."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from coppice.functions.dates import epoch_seconds, year_month
from coppice.operators.batches import with_date_and_hour
from coppice.plans.ingestion import (
    INGESTED_TABLES,
    ingest_arrivals,
    ingest_synthetic_batch,
    prepare_arrivals,
    read_ingested_rows,
)
from coppice.queries.inputs import read
from coppice.schemas import MEASUREMENTS
from coppice.workspace import Workspace


def stamp_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date, hour, year-month and epoch seconds columns for each distinct arrival."""
    arrivals = with_date_and_hour(
        read(spark, data_dir, "arrivals").select("arrival_id", "arrived_at").distinct(),
        "arrived_at",
    )
    return arrivals.withColumns(
        {"month": year_month("arrived_at"), "unix_ts": epoch_seconds("arrived_at")}
    )


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare arrivals for ingestion by renaming columns and adding date, hour and row ID. Nothing is written."""
    arrivals = prepare_arrivals(read(spark, data_dir, "arrivals"))
    return arrivals.select("arrival_id", "id", "date", "hour", "target", *MEASUREMENTS)


def ingest_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all arrivals and read them back from the raw, label and feature tables."""
    workspace = Workspace.trial(spark, data_dir, "arrivals", *INGESTED_TABLES)
    return read_ingested_rows(workspace, ingest_arrivals(workspace), "arrival_id")


def synthesize_and_ingest_job(
    spark: SparkSession,
    data_dir: str,
    run_time: dt.datetime = dt.datetime(2024, 3, 18, 6),
) -> DataFrame:
    """Sample a synthetic batch from the fitted per-species distributions, ingest it and read it back."""
    workspace = Workspace.trial(spark, data_dir, "specimens", *INGESTED_TABLES)
    return read_ingested_rows(workspace, ingest_synthetic_batch(workspace, run_time))
