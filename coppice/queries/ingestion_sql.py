"""DuckDB SQL reference implementations of the ingestion queries."""

from coppice.queries.common_sql import SCALED_FEATURE_EXPRS

STAMP_ARRIVALS = """
SELECT DISTINCT arrival_id, arrived_at, arrived_at::DATE AS date, hour(arrived_at)::INT AS hour,
    strftime(arrived_at, '%Y%m') AS month, epoch(date_trunc('second', arrived_at))::BIGINT AS unix_ts
FROM arrivals
"""

ASSIGN_ROW_ID = """
SELECT arrival_id,
    concat_ws('-', digest[1:8], digest[9:12], '3' || digest[14:16], '8' || digest[18:20], digest[21:32]) AS id,
    arrived_at::DATE AS date, hour(arrived_at)::INT AS hour, target,
    sepal_length_cm AS sepal_length, sepal_width_cm AS sepal_width,
    petal_length_cm AS petal_length, petal_width_cm AS petal_width
FROM (SELECT DISTINCT *, md5('arrival:' || arrival_id) AS digest FROM arrivals)
"""

INGESTED_ARRIVALS = f"SELECT *, {SCALED_FEATURE_EXPRS} FROM ({ASSIGN_ROW_ID})"
