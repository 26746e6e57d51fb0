"""DuckDB SQL reference implementations of the exact drift queries.

Each query first defines a ``sides`` CTE: feature rows with a comparison group key ``g`` and an ``is_current`` flag.
"""

from coppice.queries.common_sql import (
    FEATURES,
    LABELLED_ROWS_CTE,
    RUNS_CTE,
    STAGED_VERSIONS_CTE,
    STORED_FEATURES_CTE,
    model,
    scored_cte,
)

# Add a row with null features so that every feature is reported even for empty tables.
_PLACEHOLDER_ROW = "UNION ALL BY NAME SELECT 0 AS g"

_READINGS_CTE = f"readings AS (SELECT * FROM sides UNPIVOT INCLUDE NULLS (x FOR feature IN ({FEATURES})))"

_DRIFT_TESTS_CTE = f"""{_READINGS_CTE},
sizes AS (
    SELECT g, feature,
        count(*) FILTER (isfinite(x) AND NOT is_current) AS n_ref,
        count(*) FILTER (isfinite(x) AND is_current) AS n_cur,
        stddev_pop(x) FILTER (isfinite(x) AND NOT is_current) AS spread
    FROM readings
    GROUP BY g, feature
),
gaps AS (
    SELECT g, feature, coalesce(lead(x) OVER rising - x, 0) AS width,
        abs(count(*) FILTER (NOT is_current) OVER rising / nullif(n_ref, 0)
            - count(*) FILTER (is_current) OVER rising / nullif(n_cur, 0)) AS gap
    FROM readings JOIN sizes USING (g, feature)
    WHERE isfinite(x)
    WINDOW rising AS (PARTITION BY g, feature ORDER BY x)
),
distances AS (
    SELECT *, ks * sqrt(n_ref * n_cur / (n_ref + n_cur)) AS statistic, distance / greatest(spread, 0.001) AS normed
    FROM sizes LEFT JOIN (
        SELECT g, feature, max(gap) AS ks, sum(gap * width) AS distance FROM gaps GROUP BY g, feature
    ) USING (g, feature)
),
tests AS (
    SELECT *,
        CASE WHEN statistic < 0.2 THEN 1 WHEN statistic >= 0.2 THEN least(1, greatest(0, list_sum(
            [2 * pow(-1, k - 1) * exp(-2 * k * k * statistic * statistic) FOR k IN range(1, 101)]
        ))) END AS p_value
    FROM distances
)"""

_DRIFT_SUMMARY_COLUMNS = """count(p_value)::INT AS n_tested, count(*) FILTER (p_value < 0.05)::INT AS n_drifted,
    n_drifted / nullif(n_tested, 0) AS share_drifted, share_drifted >= 0.5 AS dataset_drift"""

_TRAINING_ROWS_CTE = f"""{RUNS_CTE},
training_rows AS (
    SELECT run_id, {FEATURES}
    FROM runs JOIN dataset_snapshots ON path = train_dataset_path AND version::VARCHAR = train_dataset_version
)"""

_BASELINE_CTE = f"""{_TRAINING_ROWS_CTE}, {model()},
baseline AS (SELECT {FEATURES} FROM training_rows SEMI JOIN model USING (run_id))"""

_LATEST_LABELLED_DAY_CTE = f"""{LABELLED_ROWS_CTE}, {STORED_FEATURES_CTE},
sides AS (
    SELECT 0 AS g, is_latest AS is_current, {FEATURES} FROM pairs LEFT JOIN stored_features USING (id, hour)
    {_PLACEHOLDER_ROW}
)"""

_LATEST_STORED_DAY_CTE = f"""sides AS (
    SELECT 0 AS g, coalesce(date = max(date) OVER (), false) AS is_current, {FEATURES} FROM feature_store
    {_PLACEHOLDER_ROW}
)"""

_DAILY_COMPARISON_CTE = f"""{_BASELINE_CTE},
sides AS (
    SELECT date AS g, true AS is_current, {FEATURES} FROM feature_store WHERE date IS NOT NULL
    UNION ALL
    SELECT date, false, {FEATURES} FROM baseline, (SELECT DISTINCT date FROM feature_store WHERE date IS NOT NULL)
)"""

_KS_COLUMNS = "feature, n_ref, n_cur, ks, p_value, p_value < 0.05 AS drifted"
_DISTANCE_COLUMNS = "n_ref, n_cur, distance, normed, normed >= 0.1 AS drifted"

DRIFT_KS = f"WITH {_LATEST_LABELLED_DAY_CTE}, {_DRIFT_TESTS_CTE} SELECT {_KS_COLUMNS} FROM tests"

DRIFT_SUMMARY = f"WITH {_LATEST_LABELLED_DAY_CTE}, {_DRIFT_TESTS_CTE} SELECT {_DRIFT_SUMMARY_COLUMNS} FROM tests"

DRIFT_WASSERSTEIN = f"WITH {_LATEST_STORED_DAY_CTE}, {_DRIFT_TESTS_CTE} SELECT feature, {_DISTANCE_COLUMNS} FROM tests"

DAILY_DRIFT_TESTS = f"WITH {_DAILY_COMPARISON_CTE}, {_DRIFT_TESTS_CTE} SELECT g AS date, {_KS_COLUMNS} FROM tests"

DRIFT_SUMMARY_BY_DAY = f"WITH {_DAILY_COMPARISON_CTE}, {_DRIFT_TESTS_CTE} SELECT g AS date, {_DRIFT_SUMMARY_COLUMNS} FROM tests GROUP BY g"

DRIFT_HISTOGRAMS = f"""
WITH {_LATEST_STORED_DAY_CTE}, {_READINGS_CTE},
ranged AS (
    SELECT feature, if(is_current, 'current', 'reference') AS side, x,
        if(min(x) OVER own = max(x) OVER own, 0.5, 0) AS margin,
        min(x) OVER own - margin AS lo, max(x) OVER own + margin AS hi
    FROM readings
    WHERE isfinite(x)
    WINDOW own AS (PARTITION BY feature, is_current)
)
SELECT feature, side, bin::INT AS bin, lo + bin * ((hi - lo) / 10) AS lower_edge, (hi - lo) / 10 AS width,
    count(*) FILTER (least(floor(10 * (x - lo) / (hi - lo)), 9) = bin) AS n,
    n / (width * count(*)) AS density
FROM ranged, range(10) bins(bin)
GROUP BY feature, side, bin, lo, hi
"""

DRIFT_REPORT = f"""
WITH {LABELLED_ROWS_CTE}, {STORED_FEATURES_CTE}, {_BASELINE_CTE},
sides AS (
    SELECT 0 AS g, true AS is_current, {FEATURES}
    FROM pairs LEFT JOIN stored_features USING (id, hour) WHERE is_latest
    UNION ALL
    SELECT 0, false, * FROM baseline
    {_PLACEHOLDER_ROW}
),
{_DRIFT_TESTS_CTE}
SELECT {_KS_COLUMNS}, (count(*) FILTER (p_value < 0.05) OVER ())::INT AS n_drifted, n_drifted >= 2 AS dataset_drift
FROM tests
"""

OLDEST_VERSION_SCORES_AND_DRIFT = f"""
WITH RECURSIVE model AS (FROM model_versions WHERE name = 'species_forest' ORDER BY version LIMIT 1),
{scored_cte("raw_data")}, {_TRAINING_ROWS_CTE},
sides AS (FROM (
    SELECT 0 AS g, true AS is_current, {FEATURES} FROM inputs
    UNION ALL
    SELECT 0, false, {FEATURES} FROM training_rows SEMI JOIN model USING (run_id)
)),
{_DRIFT_TESTS_CTE}
SELECT id, hour, date, {FEATURES}, version, prediction,
    (SELECT count(*) FROM tests WHERE p_value < 0.05)::INT AS n_drifted
FROM scored
WHERE version IS NOT NULL
"""

SNAPSHOT_DRIFT = f"""
WITH steps AS (
    SELECT path, version, lag(version) OVER (PARTITION BY path ORDER BY version) AS previous_version
    FROM (SELECT DISTINCT path, version FROM dataset_snapshots)
    QUALIFY previous_version IS NOT NULL
),
sides AS (
    SELECT t AS g, s.version = t.version AS is_current, {FEATURES}
    FROM steps t JOIN dataset_snapshots s ON s.path = t.path AND s.version IN (t.version, t.previous_version)
),
{_DRIFT_TESTS_CTE}
SELECT g.path AS path, g.version AS version, feature, g.previous_version AS previous_version, {_DISTANCE_COLUMNS}
FROM tests
"""

PRODUCTION_MODEL_DRIFT = f"""
WITH {STAGED_VERSIONS_CTE}, {_TRAINING_ROWS_CTE},
live AS (SELECT * FROM staged WHERE stage = 'Production' QUALIFY version = max(version) OVER (PARTITION BY name)),
sides AS (
    SELECT name AS g, false AS is_current, {FEATURES} FROM live LEFT JOIN training_rows USING (run_id)
    UNION ALL
    SELECT name, true, {FEATURES} FROM live, feature_store WHERE date = (SELECT max(date) FROM feature_store)
),
{_DRIFT_TESTS_CTE}
SELECT * EXCLUDE (share_drifted)
FROM (SELECT name, version, {_DRIFT_SUMMARY_COLUMNS} FROM live JOIN tests ON name = g GROUP BY name, version)
"""
