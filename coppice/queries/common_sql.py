"""Common table expressions (CTEs) shared by the DuckDB SQL modules.

The statements define each query's result as simply as possible and are not optimized for scale.
"""

MEASUREMENTS = "sepal_length, sepal_width, petal_length, petal_width"
FEATURES = "sl_norm, sw_norm, pl_norm, pw_norm"
SCALED_FEATURE_EXPRS = """sepal_length * 2 AS sl_norm, sepal_width * 2 AS sw_norm,
    petal_length * 2 AS pl_norm, petal_width * 2 AS pw_norm"""
FINITE_FEATURES = "isfinite(sl_norm) AND isfinite(sw_norm) AND isfinite(pl_norm) AND isfinite(pw_norm)"

CLASSES_CTE = "classes(class_id, species) AS (VALUES (0, 'setosa'), (1, 'versicolor'), (2, 'virginica'))"

LABELLED_ROWS_CTE = f"""pairs AS (
    SELECT id, hour, date, {MEASUREMENTS}, target, coalesce(date = max(date) OVER (), false) AS is_latest
    FROM raw_data JOIN raw_labels USING (id, hour)
)"""

STORED_FEATURES_CTE = (
    f"stored_features AS (SELECT id, hour, {FEATURES} FROM feature_store)"
)

STAGED_VERSIONS_CTE = """staged AS (
    SELECT *, coalesce((
        SELECT stage FROM stage_events e WHERE e.name = v.name AND e.version = v.version ORDER BY seq DESC LIMIT 1
    ), 'None') AS stage
    FROM model_versions v
)"""

CURRENT_LOG_CTE = """current_log AS (
    SELECT *, min(seq) OVER (PARTITION BY run_id) AS first_seq
    FROM run_log
    QUALIFY row_number() OVER (PARTITION BY run_id, kind, key ORDER BY seq DESC) = 1
)"""


def _logged_value_expr(kind: str, key: str) -> str:
    column = "metric_value" if kind == "metric" else "text_value"
    return f"max({column}) FILTER (kind = '{kind}' AND key = '{key}')"


RUNS_CTE = f"""{CURRENT_LOG_CTE},
runs AS (
    SELECT experiment, run_id, first_seq,
        {_logged_value_expr("tag", "type")} AS run_type,
        {_logged_value_expr("tag", "branch")} AS branch,
        {_logged_value_expr("tag", "model_name")} AS model_name,
        {_logged_value_expr("tag", "train_dataset_version")} AS train_dataset_version,
        {_logged_value_expr("tag", "test_dataset_version")} AS test_dataset_version,
        {_logged_value_expr("tag", "fs_table_version")} AS fs_table_version,
        {_logged_value_expr("tag", "train_dataset_path")} AS train_dataset_path,
        {_logged_value_expr("tag", "test_dataset_path")} AS test_dataset_path,
        {_logged_value_expr("tag", "raw_data_path")} AS raw_data_path,
        {_logged_value_expr("tag", "raw_labels_path")} AS raw_labels_path,
        {_logged_value_expr("tag", "validation")} AS validation,
        {_logged_value_expr("artifact", "model")} AS model_source,
        {_logged_value_expr("metric", "accuracy")} AS accuracy,
        {_logged_value_expr("metric", "Accuracy")} AS capital_accuracy,
        {_logged_value_expr("metric", "accuracy_TEST")} AS accuracy_test
    FROM current_log
    GROUP BY ALL
)"""


def model(cte_name: str = "model", stage: str | None = None) -> str:
    """Build a CTE for the configured model's latest version, optionally within a stage.

    Filtering by stage requires ``STAGED_VERSIONS_CTE`` earlier in the query.
    """
    versions = (
        "model_versions"
        if stage is None
        else f"(SELECT * FROM staged WHERE stage = '{stage}')"
    )
    return f"{cte_name} AS (SELECT * FROM {versions} WHERE name = 'species_forest' ORDER BY version DESC LIMIT 1)"


def predictions_cte(relation: str) -> str:
    """Build the ``predictions`` CTE: one row per source and finite feature vector. Requires ``WITH RECURSIVE``."""
    return f"""nodes AS (
    SELECT source, tree_id, generate_subscripts(nodes, 1) - 1 AS position, unnest(nodes, max_depth := 2)
    FROM forest_trees
),
walk AS (
    SELECT DISTINCT {FEATURES}, tree_id, 0 AS position
    FROM {relation} JOIN forest_trees USING (source)
    WHERE {FINITE_FEATURES}
    UNION ALL
    SELECT {FEATURES}, tree_id,
        if(
            CASE feature WHEN 'sl_norm' THEN sl_norm WHEN 'sw_norm' THEN sw_norm
                WHEN 'pl_norm' THEN pl_norm ELSE pw_norm END <= threshold,
            low, high
        )
    FROM walk JOIN nodes USING (tree_id, position)
    WHERE feature IS NOT NULL
),
predictions AS (
    SELECT source, {FEATURES}, avg(shares[1]) AS p0, avg(shares[2]) AS p1, avg(shares[3]) AS p2,
        CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END::DOUBLE AS prediction
    FROM walk JOIN nodes USING (tree_id, position)
    WHERE feature IS NULL
    GROUP BY source, {FEATURES}
)"""


def scored_cte(relation: str) -> str:
    """Build the ``scored`` CTE: keyed rows with their stored features and the version and prediction of ``model``."""
    return f"""{STORED_FEATURES_CTE},
inputs AS (
    SELECT *, (SELECT version FROM model) AS version, (SELECT source FROM model) AS source
    FROM {relation} LEFT JOIN stored_features USING (id, hour)
),
{predictions_cte("inputs")},
scored AS (SELECT * FROM inputs LEFT JOIN predictions USING (source, {FEATURES}))"""
