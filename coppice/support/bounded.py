"""Size-bounded helpers for collecting results to the driver and sending parameters to executors."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Classes, dates and model parameters number in the tens or thousands; more suggests the wrong column was used.
MAX_COLLECTED_ROWS = 100_000
# Broadcasting this many keys takes a few tens of megabytes per executor.
MAX_BROADCAST_ROWS = 500_000


class TooManyRowsError(ValueError):
    """Raised when a result exceeds its row limit."""


def scalar(df: DataFrame, agg_expr: Column):
    """Evaluate one aggregate expression over the whole DataFrame and return its value."""
    return df.agg(agg_expr).first()[0]


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Raise ``TooManyRowsError`` rather than truncate if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit:,} {description}")
    return rows


def collect_distinct_values(
    df: DataFrame, column: Column | str, description: str
) -> list:
    """Collect the distinct values of a low-cardinality column, such as dates, sorted with ``None`` last."""
    values = [
        row[0] for row in collect_bounded(df.select(column).distinct(), description)
    ]
    return sorted(values, key=lambda value: (value is None, value))


def batch_keys_by_size(sizes: Mapping, limit: int) -> list[list]:
    """Split keys, in order, into batches with a total size of at most ``limit``. An oversized key gets its own batch."""
    batches, batch_size = [], 0
    for key, size in sizes.items():
        if not batches or batch_size + size > limit:
            batches.append([])
            batch_size = 0
        batches[-1].append(key)
        batch_size += size
    return batches


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Using Arrow makes it a local relation with known size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def can_broadcast(keys_df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame has few enough rows to broadcast."""
    return keys_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small. Otherwise joins shuffle as usual."""
    return broadcast(keys_df) if can_broadcast(keys_df) else keys_df
