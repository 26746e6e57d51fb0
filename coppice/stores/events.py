"""Append events to tables ordered by a ``seq`` sequence number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.dates import timestamp_literal, utc_now
from coppice.operators.ordering import with_sequence_numbers
from coppice.sources.versioned import VersionedTable
from coppice.support.bounded import scalar


def append_events(
    table: VersionedTable, events_df: DataFrame, timestamp_column: str
) -> None:
    """Append events in a single commit, giving each a unique ``seq`` greater than all existing values."""
    existing_df = table.read()
    sequenced_df = with_sequence_numbers(
        events_df, "seq", after=scalar(existing_df, F.max("seq")) or 0
    )
    table.append(
        sequenced_df.withColumn(timestamp_column, timestamp_literal(utc_now())).to(
            existing_df.schema
        )
    )
