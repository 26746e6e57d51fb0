"""DuckDB SQL reference implementations of the feature queries."""

from coppice.queries.common_sql import SCALED_FEATURE_EXPRS, FEATURES


def _upsert_sql(condition: str, target_table: str = "feature_store") -> str:
    return f"""
WITH winners AS (
    SELECT id, hour, date, {SCALED_FEATURE_EXPRS}
    FROM raw_data
    WHERE id IS NOT NULL AND hour IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY id, hour
        ORDER BY date DESC, sepal_length DESC, sepal_width DESC, petal_length DESC, petal_width DESC
    ) = 1
)
SELECT *, 'updated' AS action FROM winners SEMI JOIN {target_table} USING (id, hour)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN {target_table} USING (id, hour)
UNION ALL
SELECT id, hour, date, {FEATURES}, 'kept' FROM {target_table} ANTI JOIN winners USING (id, hour)
"""


def _minmax_scale_expr(column: str) -> str:
    min_expr, max_expr = (
        f"{agg_func}({column}) FILTER (isfinite({column})) OVER batch"
        for agg_func in ("min", "max")
    )
    return f"CASE WHEN isfinite({column}) THEN if({min_expr} = {max_expr}, 0, ({column} - {min_expr}) / ({max_expr} - {min_expr})) END"


SCALED_FEATURES = f"SELECT id, hour, date, {SCALED_FEATURE_EXPRS} FROM raw_data"

TIME_RANGE_FILTER = f"{SCALED_FEATURES} WHERE date >= '2024-03-04'"

FEATURE_FUNCTION = """
SELECT id, hour, date,
    CASE WHEN isfinite(sepal_length) AND isfinite(sepal_width) AND sepal_width <> 0
        THEN sepal_length / sepal_width END AS sepal_ratio,
    CASE WHEN isfinite(petal_length) AND isfinite(petal_width) THEN petal_length * petal_width END AS petal_area
FROM raw_data
"""

FEATURE_KEY_VIOLATIONS = """
SELECT id, hour,
    CASE WHEN id IS NULL OR hour IS NULL THEN 'null_key' WHEN count(DISTINCT r) > 1 THEN 'conflict'
        WHEN count(*) > 1 THEN 'repeat' END AS problem,
    count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM raw_data r
GROUP BY id, hour
HAVING problem IS NOT NULL
"""

FEATURE_TABLE_CREATE = f"""
SELECT id, hour, date, {SCALED_FEATURE_EXPRS}
FROM (SELECT DISTINCT * FROM raw_data)
WHERE id IS NOT NULL AND hour IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY id, hour) = 1
"""

FEATURE_TABLE_UPSERT = _upsert_sql("true")

FEATURE_RANGE_REFRESH = f"""
SELECT * EXCLUDE (action), action <> 'kept' AS refreshed
FROM ({_upsert_sql("date >= '2024-03-04' AND date < '2024-03-11'")})
"""

REFRESHED_FEATURES = f"SELECT * EXCLUDE (refreshed) FROM ({FEATURE_RANGE_REFRESH})"

_IS_LATEST_DATE = "coalesce(date = (SELECT max(date) FROM raw_data), false)"

FEATURES_AFTER_EACH_BATCH = f"""
WITH backfilled AS ({_upsert_sql(f"NOT {_IS_LATEST_DATE}")}), up_to_date AS ({_upsert_sql(_IS_LATEST_DATE, "backfilled")})
SELECT 1 AS after_batch, * EXCLUDE (action) FROM backfilled
UNION ALL
SELECT 2, * EXCLUDE (action) FROM up_to_date
"""

FEATURE_TABLE_HISTORY = """
WITH weekly_keys AS (
    SELECT DISTINCT id, hour, date_trunc('week', date)::DATE AS week_start
    FROM raw_data
    WHERE id IS NOT NULL AND hour IS NOT NULL AND date IS NOT NULL
),
flagged AS (
    SELECT week_start,
        week_start = min(week_start) OVER (PARTITION BY id, hour)
            AND NOT EXISTS (FROM feature_store f WHERE f.id = k.id AND f.hour = k.hour) AS is_new
    FROM weekly_keys k
),
versions AS (
    SELECT 0::BIGINT AS version, NULL::DATE AS week_start, count(*) AS n_inserted, 0::BIGINT AS n_updated
    FROM feature_store
    UNION ALL
    SELECT row_number() OVER (ORDER BY week_start), week_start, count(*) FILTER (is_new), count(*) FILTER (NOT is_new)
    FROM flagged
    GROUP BY week_start
)
SELECT *, (sum(n_inserted) OVER (ORDER BY version))::BIGINT AS n_rows, version = max(version) OVER () AS is_latest
FROM versions
"""

MINMAX_FIT = """
SELECT measurement, count(*) FILTER (isfinite(x)) AS n, (SELECT count(*) FROM raw_data) - n AS n_skipped,
    min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value
FROM (FROM raw_data UNION ALL BY NAME SELECT NULL AS id)
UNPIVOT INCLUDE NULLS (x FOR measurement IN (sepal_length, sepal_width, petal_length, petal_width))
GROUP BY measurement
"""

MINMAX_SCALE = f"""
SELECT arrival_id, batch_id,
    {_minmax_scale_expr("sepal_length_cm")} AS sl_norm,
    {_minmax_scale_expr("sepal_width_cm")} AS sw_norm,
    {_minmax_scale_expr("petal_length_cm")} AS pl_norm,
    {_minmax_scale_expr("petal_width_cm")} AS pw_norm
FROM (SELECT DISTINCT * FROM arrivals)
WINDOW batch AS (PARTITION BY batch_id)
"""
