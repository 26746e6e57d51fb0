"""DuckDB SQL reference implementations of the label and feature join queries."""

from coppice.queries.common_sql import (
    CLASSES_CTE,
    FEATURES,
    FINITE_FEATURES,
    LABELLED_ROWS_CTE,
    STORED_FEATURES_CTE,
)

LABEL_JOIN = f"WITH {LABELLED_ROWS_CTE} SELECT * FROM pairs"

HISTORY_WINDOW = f"WITH {LABELLED_ROWS_CTE} SELECT * EXCLUDE (is_latest) FROM pairs WHERE NOT is_latest"

LATEST_WINDOW = f"WITH {LABELLED_ROWS_CTE} SELECT * EXCLUDE (is_latest, target) FROM pairs WHERE is_latest"

LATEST_HOUR_WINDOW = f"""
WITH {LABELLED_ROWS_CTE}
SELECT * EXCLUDE (is_latest) FROM pairs WHERE is_latest QUALIFY hour = max(hour) OVER ()
"""

FEATURE_LOOKUP = f"""
SELECT r.id, r.hour, r.date, {FEATURES}, f.id IS NOT NULL AS found
FROM raw_data r LEFT JOIN feature_store f ON r.id = f.id AND r.hour = f.hour
"""

TRAINING_SET = f"""
WITH {LABELLED_ROWS_CTE}, {STORED_FEATURES_CTE}
SELECT {FEATURES}, target::DOUBLE AS target
FROM pairs LEFT JOIN stored_features USING (id, hour)
WHERE NOT is_latest
"""

LABEL_FEATURE_COVERAGE = f"""
WITH flags AS (
    SELECT date,
        (SELECT list(DISTINCT target) FROM raw_labels l WHERE l.id = r.id AND l.hour = r.hour) AS targets,
        (
            SELECT coalesce({FINITE_FEATURES}, false)
            FROM feature_store f WHERE f.id = r.id AND f.hour = r.hour
        ) AS is_complete
    FROM raw_data r
)
SELECT date, count(*) AS n_rows, count(targets) AS n_labelled,
    count(*) FILTER (list_count(targets) > 1) AS n_disputed,
    count(is_complete) AS n_featured,
    count(*) FILTER (is_complete AND list_has_any(targets, [0, 1, 2])) AS n_trainable
FROM flags
GROUP BY date
"""

CLASS_COUNTS = f"""
WITH {CLASSES_CTE}
SELECT target, species, count(*) AS n, count(*) / (SELECT count(*) FROM raw_labels) AS share
FROM raw_labels LEFT JOIN classes ON target = class_id
GROUP BY target, species
"""

BALANCED_WEIGHTS = """
WITH known AS (SELECT target FROM raw_labels WHERE target IN (0, 1, 2))
SELECT id, hour, target,
    CASE WHEN target IN (0, 1, 2) THEN (SELECT count(*) FROM known)
        / ((SELECT count(DISTINCT target) FROM known) * count(*) OVER (PARTITION BY target)) END AS weight
FROM raw_labels
"""
