"""Date and time helpers for timezone-naive UTC timestamps, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    lpad,
    minute,
    month,
    second,
    trunc,
    unix_date,
    year,
)

from coppice.functions.columns import ColumnOrName, all_of, as_column


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMM``, such as ``202403``."""
    day = as_column(timestamp).cast("date")
    return lpad((year(day) * 100 + month(day)).cast("string"), 6, "0")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since 1970-01-01 00:00 UTC."""
    days = unix_date(as_column(timestamp).cast("date")).cast("bigint")
    return ((days * 24 + hour(timestamp)) * 60 + minute(timestamp)) * 60 + second(
        timestamp
    )


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def in_range(
    column: ColumnOrName, start: dt.date | None = None, end: dt.date | None = None
) -> Column:
    """Check whether a date or timestamp is in the half-open range ``[start, end)``. Both bounds are optional."""
    conditions = [] if start is None else [as_column(column) >= start]
    return all_of(conditions if end is None else [*conditions, as_column(column) < end])
