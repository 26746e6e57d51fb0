"""Experiment tracking for training runs: parameters, metrics, tags and artifacts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from coppice.functions.columns import ColumnOrName, as_column
from coppice.operators.keys import join_by_group
from coppice.operators.runs import LogField, pivot_logged_values
from coppice.sources.versioned import VersionedTable
from coppice.stores.events import append_events
from coppice.support.bounded import create_local_df


@dataclass(frozen=True)
class RunLog:
    """A log of training runs. New runs are assigned to ``experiment``; existing runs keep their original one."""

    table: VersionedTable
    experiment: str

    def read(self) -> DataFrame:
        return self.table.read()

    def current(self, run_id: str | None, /, **fields: LogField) -> dict:
        """Return a run's current value for each field, or ``None`` if the field was never logged."""
        row = pivot_logged_values(
            self.read().where(col("run_id") == lit(run_id)), **fields
        ).first()
        return {name: row and row[name] for name in fields}

    def log(self, run_id: str, values: Mapping[LogField, object]) -> None:
        """Log values for one run."""
        rows = [
            (
                (run_id, field.kind, field.key, None, float(value))
                if field.kind == "metric"
                else (run_id, field.kind, field.key, str(value), None)
            )
            for field, value in values.items()
            if value is not None
        ]
        schema = "run_id string, kind string, key string, text_value string, metric_value double"
        self._append(
            create_local_df(self.table.spark, rows, schema),
            self.read().where(col("run_id") == run_id),
        )

    def log_columns(
        self, runs_df: DataFrame, columns: Mapping[LogField, ColumnOrName]
    ) -> None:
        """Log one value per field for each row of ``runs_df`` with a non-null ``run_id``."""
        entries = (
            struct(
                lit(field.kind).alias("kind"),
                lit(field.key).alias("key"),
                (lit(None) if field.kind == "metric" else as_column(value))
                .cast("string")
                .alias("text_value"),
                (as_column(value) if field.kind == "metric" else lit(None))
                .cast("double")
                .alias("metric_value"),
            )
            for field, value in columns.items()
        )
        self._append(
            runs_df.dropna(subset="run_id").select("run_id", inline(array(*entries))),
            self.read(),
        )

    def _append(self, entries_df: DataFrame, existing_df: DataFrame) -> None:
        joined_df = join_by_group(
            entries_df,
            existing_df.select("run_id", "experiment").distinct(),
            ["run_id"],
            "left",
        )
        append_events(
            self.table, joined_df.fillna({"experiment": self.experiment}), "logged_at"
        )
