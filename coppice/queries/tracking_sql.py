"""DuckDB reference SQL for the run tracking and model registry queries."""

from coppice.queries.common_sql import CURRENT_LOG_CTE, RUNS_CTE, STAGED_VERSIONS_CTE

RUN_LINEAGE = f"""
WITH {RUNS_CTE}
SELECT experiment, run_id, run_type, train_dataset_version, test_dataset_version, fs_table_version,
    train_dataset_path, test_dataset_path, raw_data_path, raw_labels_path, validation, accuracy_test
FROM runs
"""

BEST_RUN = f"""
WITH {RUNS_CTE}
SELECT experiment, run_id, if(isfinite(capital_accuracy), capital_accuracy, NULL) AS metric_value,
    count(*) OVER (PARTITION BY experiment) AS n_runs
FROM runs
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY metric_value DESC, first_seq DESC) = 1
"""

BEST_QUALIFIED_RUN = f"""
WITH {RUNS_CTE}
SELECT experiment, run_id, accuracy, model_source AS source, count(*) OVER (PARTITION BY experiment) AS n_qualified
FROM runs
WHERE run_type = 'CI run' AND isfinite(accuracy) AND accuracy >= 0.8
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, first_seq DESC) = 1
"""

BEST_CANDIDATE = f"""
WITH {CURRENT_LOG_CTE},
complete AS (
    SELECT run_id, (count(*) OVER (PARTITION BY run_id))::INT AS n_candidates,
        key[4]::INT AS candidate, avg(metric_value) AS mean_accuracy
    FROM current_log
    WHERE kind = 'metric' AND regexp_full_match(key, 'cv_[0-9]_[0-4]') AND isfinite(metric_value)
    GROUP BY run_id, candidate
    HAVING count(*) = 5
    QUALIFY max(mean_accuracy) OVER (PARTITION BY run_id) - mean_accuracy <= 1e-9
)
SELECT * FROM complete QUALIFY candidate = min(candidate) OVER (PARTITION BY run_id)
"""

COMPARE_RUNS = f"""
WITH {RUNS_CTE}, considered AS (SELECT * FROM runs WHERE branch IS NOT NULL AND isfinite(accuracy))
SELECT r.experiment, r.run_id, r.branch, r.accuracy,
    count(peer.run_id) AS n_peers, max(peer.accuracy) AS best_peer_accuracy,
    coalesce(r.accuracy >= best_peer_accuracy - 0.02::DOUBLE, true) AS passed
FROM considered r
LEFT JOIN considered peer ON peer.experiment = r.experiment AND peer.branch = r.branch AND peer.run_id <> r.run_id
WHERE r.run_type = 'CI run'
GROUP BY r.experiment, r.run_id, r.branch, r.accuracy
"""

REGISTER_MODEL_VERSIONS = f"""
WITH {RUNS_CTE}
SELECT model_name AS name,
    coalesce((SELECT max(version) FROM model_versions v WHERE v.name = model_name), 0)
        + row_number() OVER (PARTITION BY model_name ORDER BY first_seq) AS version,
    run_id, model_source AS source, 'None' AS stage
FROM runs ANTI JOIN model_versions USING (run_id)
WHERE model_name IS NOT NULL AND model_source IS NOT NULL
"""

LATEST_MODEL_VERSION = f"""
WITH {STAGED_VERSIONS_CTE}
SELECT name, version, count(*) OVER (PARTITION BY name) AS n_versions, run_id, source, created_at, description, stage
FROM staged
QUALIFY version = max(version) OVER (PARTITION BY name)
"""

LATEST_VERSION_BY_STAGE = f"""
WITH {STAGED_VERSIONS_CTE}
SELECT name, stage, version, count(*) OVER (PARTITION BY name, stage) AS n_versions, run_id, source
FROM staged
QUALIFY version = max(version) OVER (PARTITION BY name, stage)
"""

MODEL_DATA_LINEAGE = f"""
WITH {RUNS_CTE},
kept AS (
    SELECT path, version::VARCHAR AS version_text, count(*) AS n_rows,
        rank() OVER (PARTITION BY path ORDER BY version DESC) - 1 AS n_newer
    FROM dataset_snapshots
    GROUP BY path, version
)
SELECT name, version, train_dataset_path, train_dataset_version,
    CASE WHEN train_dataset_path IS NULL OR train_dataset_version IS NULL THEN 'untracked'
        WHEN n_rows IS NULL THEN 'missing' WHEN n_newer = 0 THEN 'current' ELSE 'outdated' END AS status,
    n_rows, n_newer
FROM model_versions
LEFT JOIN runs USING (run_id)
LEFT JOIN kept ON path = train_dataset_path AND version_text = train_dataset_version
"""

STAGES_AROUND_PROMOTION = f"""
WITH {STAGED_VERSIONS_CTE}
SELECT name, version, stage AS stage_before,
    if(stage = 'Staging' AND version = max(version) OVER (PARTITION BY name, stage), 'Production', stage)
        AS stage_after
FROM staged
"""
