"""Parquet file stream sources and a runner that processes all available micro-batches."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from coppice.sources.tables import Table
from coppice.support import files
from coppice.support.scratch import scratch_path, scratch_scope


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source of Parquet files, which must land atomically in ``folder`` or its partitions.

    ``files_per_batch`` limits the size of each micro-batch.
    """

    folder: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        # By default, Spark ignores files whose timestamp is more than a week older than the newest file's.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )


def replay_table(table: Table, n_batches: int = 3) -> FileStreamSource:
    """Return a source that replays a Parquet table in several micro-batches, for backfilling an incremental job.

    The table is streamed in place unless it has too few files, in which case it is first split into a scratch copy.
    """
    df = table.read()
    if len(df.inputFiles()) < n_batches:
        table = replace(table, path=scratch_path(table.spark, "feed"))
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            table.path
        )
    n_files = len(table.read().inputFiles())
    return FileStreamSource(
        table.path,
        min(math.ceil(n_files / n_batches), FileStreamSource.files_per_batch),
    )


def process_available_batches(
    stream_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``handler(batch_df, token)`` on each micro-batch of data that is new since the last run, then stop.

    An interrupted batch is replayed with the same rows and the same idempotency token.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = files.read_json(stream_df.sparkSession, f"{checkpoint}/metadata")[
            "id"
        ]
        with scratch_scope(stream_df.sparkSession):
            handler(batch_df, f"{query_id}/{batch_id}")

    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()
