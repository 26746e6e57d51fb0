"""Unversioned tables: directories of files in any format that Spark can read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\ufeff"


def partitioned_writer(
    df: DataFrame, partition_by: str | None, rebalance: bool = True
) -> DataFrameWriter:
    """Return a writer that produces a few well-sized files per partition value.

    Unlike repartitioning, rebalancing splits a skewed partition value across multiple tasks.
    Skip it when all rows share one value: each task then writes its own file, which preserves read parallelism.
    """
    if partition_by is None:
        return df.write
    return (df.hint("rebalance", partition_by) if rebalance else df).write.partitionBy(
        partition_by
    )


@dataclass(frozen=True)
class Table:
    """A path-based table in any format that Spark can read. The schema is inferred if not provided."""

    spark: SparkSession
    path: str
    schema: str | StructType | None = None
    format: str = "parquet"
    partition_by: str | None = None

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, format=self.format, schema=self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows without merging or deduplicating them."""
        partitioned_writer(df, self.partition_by).save(
            self.path, format=self.format, mode="append"
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Use a versioned table if readers must not see partial writes."""
        writer = partitioned_writer(df, self.partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(self.path, format=self.format, mode="overwrite")


def write_texts(df: DataFrame, column: str, folder: str) -> None:
    """Write each non-null value of a string column as UTF-8, followed by a line feed."""
    text = col(column)
    # Line readers strip a BOM at the start of a file, so add an extra one if the first value begins with a BOM.
    is_first_in_partition = monotonically_increasing_id() % (1 << 33) == 0
    extra_bom = when(
        is_first_in_partition & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    df.where(text.isNotNull()).select(
        concat(extra_bom, text).alias("value")
    ).write.text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of text files as one ``value`` row per line. Lines end at LF, CR or CRLF."""
    return spark.read.text(folder)
