"""DuckDB reference SQL for the storage queries."""

from coppice.queries.common_sql import FEATURES, MEASUREMENTS

OVERWRITE_ROUNDTRIP = (
    "SELECT unnest(['parquet', 'orc', 'json']) AS format, * FROM raw_data"
)

APPEND_BATCHES = """
SELECT date, hour, count(*) * if(date = (SELECT max(date) FROM raw_data), 2, 1) AS n
FROM raw_data
GROUP BY date, hour
"""

SNAPSHOT_READ = f"""
SELECT dense_rank() OVER (ORDER BY version) - 1 AS table_version, version, {FEATURES}, target
FROM dataset_snapshots
WHERE path = 'prod/train_dataset'
QUALIFY dense_rank() OVER (ORDER BY version DESC) = 2
"""

SNAPSHOT_HISTORY = """
SELECT path, version, count(*) AS n_rows,
    (row_number() OVER (PARTITION BY path ORDER BY version DESC))::INT AS recency,
    max(version) OVER (PARTITION BY path) AS latest_version
FROM dataset_snapshots
GROUP BY path, version
"""

SNAPSHOT_LATEST = f"SELECT path, version, n_rows FROM ({SNAPSHOT_HISTORY}) WHERE version = latest_version"

CATALOG_TABLE = f"SELECT id, hour, date, {FEATURES} FROM feature_store"

UNION_BATCHES = f"""
SELECT origin, id, date, hour, arrival_id, batch_id, arrived_at, specimen_id, {MEASUREMENTS}, target
FROM (
    SELECT 'raw_data' AS origin, * FROM raw_data
    UNION ALL BY NAME
    SELECT 'arrivals' AS origin, arrival_id, batch_id, arrived_at, target,
        sepal_length_cm AS sepal_length, sepal_width_cm AS sepal_width,
        petal_length_cm AS petal_length, petal_width_cm AS petal_width
    FROM arrivals
    UNION ALL BY NAME
    SELECT 'specimens' AS origin, specimen_id, {MEASUREMENTS}, label AS target FROM specimens
)
"""

PREVIEW_ROWS = f"""
SELECT (row_number() OVER (ORDER BY id, hour, date, {MEASUREMENTS}))::INT AS position, *
FROM raw_data
QUALIFY position <= 5
"""

TABLE_EXTENT = """
SELECT 'raw_data' AS table_name, count(*) AS n_rows, max(date) AS newest_date FROM raw_data
UNION ALL
SELECT 'feature_store', count(*), max(date) FROM feature_store
"""
