"""DuckDB SQL reference implementations of the evaluation queries."""

from coppice.queries.common_sql import (
    CLASSES_CTE,
    FEATURES,
    RUNS_CTE,
    STAGED_VERSIONS_CTE,
    model,
    predictions_cte,
)

_VALID_SCORES_CTE = "counted AS (SELECT * FROM holdout_scores WHERE target IN (0, 1, 2) AND prediction IN (0, 1, 2))"

_CLASS_SCORES_CTE = """per_class AS (SELECT *, unnest([0, 1, 2]) AS class_id FROM holdout_scores),
scores AS (
    SELECT name, version, class_id, probability[class_id + 1] AS score, target = class_id AS is_positive
    FROM per_class
    WHERE target IN (0, 1, 2) AND isfinite(score)
)"""

_VALIDATION_COLUMNS = """CASE WHEN accuracy >= 0.8 THEN 'passed' WHEN accuracy < 0.8 THEN 'failed' ELSE 'skipped' END
        AS validation,
    if(accuracy >= 0.8, 'Staging', 'None') AS stage"""

# The confusion matrix of `model` on the current test set.
_TEST_CONFUSION_MATRIX_CTE = f"""{CLASSES_CTE},
inputs AS (
    SELECT *, (SELECT source FROM model) AS source FROM dataset_snapshots
    WHERE path = 'prod/test_dataset' QUALIFY version = max(version) OVER ()
),
{predictions_cte("inputs")},
tested AS (SELECT * FROM inputs JOIN predictions USING (source, {FEATURES}) WHERE target IN (0, 1, 2)),
matrix AS (
    SELECT t.species AS true_class, p.species AS predicted_class,
        (SELECT count(*) FROM tested WHERE target = t.class_id AND prediction = p.class_id) AS n
    FROM classes t, classes p
    WHERE EXISTS (FROM tested)
),
results AS (
    SELECT *, n / sum(n) OVER () AS share,
        sum(n) FILTER (true_class = predicted_class) OVER () / sum(n) OVER () AS accuracy
    FROM matrix
)"""

MODEL_ACCURACY = """
SELECT name, version,
    count(*) FILTER (target IN (0, 1, 2) AND prediction IN (0, 1, 2)) AS n,
    count(*) - n AS n_skipped,
    count(*) FILTER (target IN (0, 1, 2) AND prediction = target) AS n_correct,
    n_correct / nullif(n, 0) AS accuracy
FROM holdout_scores
GROUP BY name, version
"""

CONFUSION_MATRIX = """
SELECT name, version, true_class, predicted_class,
    count(*) FILTER (target = true_class AND prediction = predicted_class) AS n
FROM holdout_scores, unnest([0, 1, 2]) t(true_class), unnest([0, 1, 2]) p(predicted_class)
GROUP BY ALL
"""

CONFUSION_NORMALIZED = f"""
WITH {CLASSES_CTE}, {_VALID_SCORES_CTE}
SELECT name, version, species AS true_class,
    count(*) FILTER (target = class_id AND prediction = 0) / count(*) AS setosa,
    count(*) FILTER (target = class_id AND prediction = 1) / count(*) AS versicolor,
    count(*) FILTER (target = class_id AND prediction = 2) / count(*) AS virginica
FROM counted, classes
GROUP BY name, version, species
"""

WEIGHTED_METRICS = f"""
WITH {CLASSES_CTE}, {_VALID_SCORES_CTE},
per_class AS (
    SELECT name, version,
        count(*) FILTER (target = class_id) AS support,
        count(*) FILTER (target = class_id AND prediction = class_id) AS hits,
        coalesce(hits / nullif(count(*) FILTER (prediction = class_id), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r
    FROM counted, classes
    GROUP BY name, version, class_id
)
SELECT name, version, sum(support)::BIGINT AS n,
    sum(support * p) / n AS weighted_precision,
    sum(support * r) / n AS weighted_recall,
    sum(support * coalesce(2 * p * r / nullif(p + r, 0), 0)) / n AS weighted_f1
FROM per_class
GROUP BY name, version
"""

LOG_LOSS = """
WITH given AS (
    SELECT name, version, target IN (0, 1, 2) AND probability IS NOT NULL AS counts,
        coalesce(nullif(probability[try_cast(target AS INT) + 1], 'NaN'), 0) AS p
    FROM holdout_scores
)
SELECT name, version, count(*) FILTER (counts) AS n,
    avg(-ln(least(greatest(p, 1e-15), 1))) FILTER (counts) AS log_loss
FROM given
GROUP BY name, version
"""

ROC_POINTS = f"""
WITH {_CLASS_SCORES_CTE}
SELECT DISTINCT name, version, class_id, score AS threshold,
    count(*) FILTER (is_positive) OVER at_or_above AS tp,
    count(*) FILTER (NOT is_positive) OVER at_or_above AS fp,
    tp / nullif(count(*) FILTER (is_positive) OVER curve, 0) AS tpr,
    fp / nullif(count(*) FILTER (NOT is_positive) OVER curve, 0) AS fpr
FROM scores
WINDOW curve AS (PARTITION BY name, version, class_id),
    at_or_above AS (PARTITION BY name, version, class_id ORDER BY score DESC)
"""

ROC_AUC = f"""
WITH {_CLASS_SCORES_CTE},
sizes AS (
    SELECT name, version, class_id, count(*) FILTER (is_positive) AS n_pos, count(*) FILTER (NOT is_positive) AS n_neg
    FROM (SELECT DISTINCT name, version, class_id FROM per_class) LEFT JOIN scores USING (name, version, class_id)
    GROUP BY ALL
),
areas AS (
    SELECT name, version, class_id, avg((sign(p.score - n.score) + 1) / 2) AS auc
    FROM scores p JOIN scores n USING (name, version, class_id)
    WHERE p.is_positive AND NOT n.is_positive
    GROUP BY ALL
)
SELECT * FROM sizes LEFT JOIN areas USING (name, version, class_id)
"""

VALIDATION_GATE = f"""
WITH {STAGED_VERSIONS_CTE}
SELECT name, version, coalesce(n, 0) AS n, accuracy, {_VALIDATION_COLUMNS}
FROM (SELECT name, version FROM staged WHERE stage = 'None') LEFT JOIN ({MODEL_ACCURACY}) USING (name, version)
"""

VALIDATE_ALL_MODELS = f"""
WITH RECURSIVE {STAGED_VERSIONS_CTE}, {RUNS_CTE},
candidates AS (
    SELECT name, version, source, run_id FROM staged
    WHERE stage = 'None' QUALIFY version = max(version) OVER (PARTITION BY name)
),
inputs AS (
    SELECT name, source, {FEATURES}, target
    FROM candidates JOIN runs USING (run_id)
    JOIN dataset_snapshots s ON s.path = test_dataset_path AND s.version::VARCHAR = test_dataset_version
    WHERE target IN (0, 1, 2)
),
{predictions_cte("inputs")},
measured AS (
    SELECT name, count(*) AS n, count(*) FILTER (prediction = target) / count(*) AS accuracy
    FROM inputs JOIN predictions USING (source, {FEATURES})
    GROUP BY name
)
SELECT name, version, coalesce(n, 0) AS n, accuracy, {_VALIDATION_COLUMNS}
FROM candidates LEFT JOIN measured USING (name)
"""

VALIDATION_MATRIX = f"""
WITH RECURSIVE {STAGED_VERSIONS_CTE}, {model(stage="None")}, {_TEST_CONFUSION_MATRIX_CTE}
SELECT true_class, predicted_class, n, share, (SELECT version FROM model) AS version, accuracy, {_VALIDATION_COLUMNS}
FROM results
"""

BEST_RUN_MATRIX = f"""
WITH RECURSIVE {RUNS_CTE},
model AS (
    SELECT run_id, model_source AS source FROM runs
    WHERE experiment = '/experiments/species_forest'
    ORDER BY if(isfinite(capital_accuracy), capital_accuracy, NULL) DESC, first_seq DESC
    LIMIT 1
),
{_TEST_CONFUSION_MATRIX_CTE}
SELECT true_class, predicted_class, n, share, (SELECT run_id FROM model) AS run_id, accuracy FROM results
"""
