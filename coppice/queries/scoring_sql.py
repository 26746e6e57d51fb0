"""DuckDB reference SQL for the scoring queries."""

from coppice.queries.common_sql import (
    CLASSES_CTE,
    FEATURES,
    FINITE_FEATURES,
    MEASUREMENTS,
    LABELLED_ROWS_CTE,
    STAGED_VERSIONS_CTE,
    STORED_FEATURES_CTE,
    model,
    predictions_cte,
    scored_cte,
)

FOREST_PREDICT = f"""
WITH RECURSIVE {CLASSES_CTE}, {model()}, {scored_cte("(SELECT id, hour FROM feature_store)")}
SELECT id, hour, p0, p1, p2, prediction, species FROM scored LEFT JOIN classes ON prediction = class_id
"""

SCORE_BATCH = f"""
WITH RECURSIVE {STAGED_VERSIONS_CTE}, {model(stage="Production")}, {scored_cte("raw_data")}
SELECT id, hour, date, {MEASUREMENTS}, {FEATURES}, version, prediction FROM scored
"""

SCORED_BY_PREVIOUS_VERSION = f"""
WITH RECURSIVE model AS (
    FROM (FROM model_versions WHERE name = 'species_forest' ORDER BY version DESC LIMIT 2) ORDER BY version LIMIT 1
), {scored_cte("raw_data")}
SELECT id, hour, date, {MEASUREMENTS}, {FEATURES}, version, prediction FROM scored
"""

SCORED_NEWEST_DAY = f"""
WITH RECURSIVE {LABELLED_ROWS_CTE}, {model()}, {scored_cte("(SELECT * FROM pairs WHERE is_latest)")}
SELECT id, hour, date, {MEASUREMENTS}, {FEATURES}, version, prediction FROM scored
"""

SHADOW_SCORING = f"""
WITH RECURSIVE {STAGED_VERSIONS_CTE}, {model("production", "Production")}, {model("staging", "Staging")}, {STORED_FEATURES_CTE},
inputs AS (
    SELECT *, unnest([(SELECT source FROM production), (SELECT source FROM staging)]) AS source FROM stored_features
),
{predictions_cte("inputs")}
SELECT date, p.prediction AS production_prediction, s.prediction AS staging_prediction,
    count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY date) AS share
FROM raw_data
JOIN stored_features USING (id, hour)
JOIN (FROM predictions SEMI JOIN production USING (source)) p USING ({FEATURES})
JOIN (FROM predictions SEMI JOIN staging USING (source)) s USING ({FEATURES})
GROUP BY date, p.prediction, s.prediction
"""

DAILY_ACCURACY_BACKTEST = f"""
WITH RECURSIVE {LABELLED_ROWS_CTE}, {STAGED_VERSIONS_CTE}, {model(stage="Production")}, {scored_cte("pairs")}
SELECT date, count(*) AS n_pairs,
    count(prediction) FILTER (target IN (0, 1, 2)) AS n_scored,
    count(*) FILTER (prediction = target) AS n_correct,
    n_correct / nullif(n_scored, 0) AS accuracy,
    accuracy >= 0.8 AS passed
FROM scored
GROUP BY date
"""

PETAL_LENGTH_RULE = f"""CASE WHEN {FINITE_FEATURES}
    THEN CASE WHEN pl_norm < 6.6 THEN 0 WHEN pl_norm < 10.6 THEN 1 ELSE 2 END END::DOUBLE"""

CUSTOM_MODEL_SCORING = (
    f"SELECT *, {PETAL_LENGTH_RULE} AS prediction FROM dataset_snapshots"
)

CUSTOM_MODEL_RELEASE = f"""
WITH {STORED_FEATURES_CTE}, {model()},
test_set AS (FROM dataset_snapshots WHERE path = 'prod/test_dataset' QUALIFY version = max(version) OVER ()),
gate AS (SELECT avg(({PETAL_LENGTH_RULE} = target)::INT) AS test_accuracy FROM test_set WHERE target IN (0, 1, 2))
SELECT id, hour, date, coalesce((SELECT version FROM model), 0) + 1 AS version, test_accuracy,
    if(test_accuracy >= 0.8, 'Staging', 'None') AS stage, {PETAL_LENGTH_RULE} AS prediction
FROM raw_data LEFT JOIN stored_features USING (id, hour), gate
"""

_PARAMETERIZED_RULE = f"""CASE WHEN {FINITE_FEATURES}
    THEN CASE WHEN pl_norm < a THEN 0 WHEN pl_norm < b THEN 1 ELSE 2 END END::DOUBLE"""

GATED_RULE_SCORES = f"""
WITH {LABELLED_ROWS_CTE}, {STORED_FEATURES_CTE}, {model()},
rules(place, a, b) AS (VALUES (1, 6.6::DOUBLE, 10.6::DOUBLE), (2, 3.3, 5.3)),
test_set AS (FROM dataset_snapshots WHERE path = 'prod/test_dataset' QUALIFY version = max(version) OVER ()),
gates AS (
    SELECT place, a, b, count(target) AS n_test, avg(({_PARAMETERIZED_RULE} = target)::INT) AS accuracy
    FROM rules LEFT JOIN test_set ON target IN (0, 1, 2) AND {FINITE_FEATURES}
    GROUP BY place, a, b
)
SELECT coalesce((SELECT version FROM model), 0) + place AS version, n_test, accuracy,
    CASE WHEN n_test = 0 THEN 'skipped' WHEN accuracy >= 0.8 THEN 'passed' ELSE 'failed' END AS validation,
    if(accuracy >= 0.8, 'Staging', 'None') AS stage, id, hour, date, {FEATURES}, {_PARAMETERIZED_RULE} AS prediction
FROM pairs LEFT JOIN stored_features USING (id, hour), gates
WHERE is_latest
"""

SIGNATURE_CHECK = f"""
WITH {STORED_FEATURES_CTE},
inputs AS (SELECT {FEATURES} FROM raw_data LEFT JOIN stored_features USING (id, hour)),
bad AS (
    SELECT feature, count(*) FILTER (isfinite(x) IS NOT true) AS n_bad
    FROM inputs UNPIVOT INCLUDE NULLS (x FOR feature IN ({FEATURES}))
    GROUP BY feature
),
entries AS (
    SELECT name, (generate_subscripts(signature, 1) - 1)::INT AS position, version, unnest(signature, max_depth := 2)
    FROM (SELECT * FROM model_versions QUALIFY version = max(version) OVER (PARTITION BY name))
)
SELECT name, position, version, feature, dtype, n_bad,
    CASE WHEN n_bad IS NULL THEN 'missing_column' WHEN dtype IS DISTINCT FROM 'double' THEN 'wrong_type'
        WHEN n_bad > 0 THEN 'bad_values' ELSE 'ok' END AS status
FROM entries LEFT JOIN bad USING (feature)
"""
