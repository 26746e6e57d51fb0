"""Spark sessions for the CLI and tests. This is the only module that modifies session configuration."""

from pyspark.sql import SparkSession

DEFAULTS = {
    # AQE can split a skewed key in a chain of joins only if it is allowed to add a shuffle between them.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE detects skew by compressed size. Rows sharing a key compress so well that the default 5x median misses them.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def with_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default configuration without overriding values already set on the session."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Listing local directories on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Recording the Python call site of every expression more than doubles the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("coppice")
    return with_defaults(
        builder.config(map=local_conf | (settings or {})).getOrCreate()
    )


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a fully parallel stage in this session."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
