"""DuckDB SQL equivalents of the drift profile queries."""

_METRICS_CTE = """arrays AS (
    SELECT profile_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data_drift.metrics[*]') AS items
    FROM drift_profiles
),
items AS (
    SELECT profile_id, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS item FROM arrays
),
metrics AS (
    SELECT *,
        CASE WHEN json_type(item, '$.p_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (item ->> '$.p_value')::DOUBLE END AS p_value
    FROM items
    WHERE json_type(item) = 'OBJECT'
)"""


def _integer_array_expr(path: str) -> str:
    return f"""CASE WHEN json_type(item, '{path}') = 'ARRAY' AND list_has_all(
        ['BIGINT', 'UBIGINT'], json_type(item, '{path}[*]')
    ) THEN (item -> '{path}')::BIGINT[] END"""


JSON_SCAN = f"""
WITH {_METRICS_CTE}
SELECT profile_id, position,
    CASE WHEN json_type(item, '$.feature') = 'VARCHAR' THEN item ->> '$.feature' END AS feature,
    p_value,
    {_integer_array_expr("$.hist.reference")} AS reference_hist,
    {_integer_array_expr("$.hist.current")} AS current_hist
FROM metrics
"""

TEXT_SCAN = r"""
SELECT unnest(regexp_split_to_array(body || chr(10), '\r\n|\r|\n')[:-2]) AS value
FROM drift_profiles
"""

DRIFT_PROFILE_SUMMARY = f"""
WITH {_METRICS_CTE},
tests AS (
    SELECT profile_id, count(p_value) AS n_tests, count(*) FILTER (p_value < 0.05) AS n_low FROM metrics GROUP BY ALL
)
SELECT name, written_at::DATE AS date, count(*) AS n_profiles,
    count(*) FILTER (n_tests > 0) AS n_readable,
    count(*) FILTER (n_tests > 0 AND 2 * n_low >= n_tests) AS n_drifted
FROM drift_profiles LEFT JOIN tests USING (profile_id)
GROUP BY ALL
"""
