"""Column names, class names and table schemas for the flower classifier."""

from coppice.problem import Problem

KEY = ("id", "hour")
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FEATURES = ("sl_norm", "sw_norm", "pl_norm", "pw_norm")
# Class names, indexed by class ID.
SPECIES = ("setosa", "versicolor", "virginica")

MEASUREMENT_TO_FEATURE = dict(zip(MEASUREMENTS, FEATURES))
SOURCE_COLUMN_TO_MEASUREMENT = {f"{name}_cm": name for name in MEASUREMENTS}

# Classifiers are trained on stored features; synthetic data generators are fitted on specimen measurements.
SPECIES_BY_FEATURES = Problem(FEATURES, "target", SPECIES)
SPECIES_BY_MEASUREMENTS = Problem(MEASUREMENTS, "label", SPECIES)


def _double_columns_ddl(names) -> str:
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "raw_data": f"id string, date date, hour int, {_double_columns_ddl(MEASUREMENTS)}",
    "raw_labels": "id string, hour int, target bigint",
    "feature_store": f"id string, hour int, date date, {_double_columns_ddl(FEATURES)}",
    "arrivals": (
        "arrival_id bigint, batch_id bigint, arrived_at timestamp_ntz, "
        f"{_double_columns_ddl(SOURCE_COLUMN_TO_MEASUREMENT)}, target bigint"
    ),
    "specimens": f"specimen_id bigint, {_double_columns_ddl(MEASUREMENTS)}, label int",
    "dataset_snapshots": f"path string, version bigint, {_double_columns_ddl(FEATURES)}, target double",
    "forest_trees": (
        "tree_id bigint, source string, "
        "nodes array<struct<feature: string, threshold: double, low: int, high: int, shares: array<double>>>"
    ),
    "run_log": (
        "seq bigint, run_id string, experiment string, kind string, key string, "
        "text_value string, metric_value double, logged_at timestamp_ntz"
    ),
    "model_versions": (
        "name string, version bigint, run_id string, source string, created_at timestamp_ntz, "
        "description string, signature array<struct<feature: string, dtype: string>>"
    ),
    "stage_events": "seq bigint, name string, version bigint, stage string, changed_at timestamp_ntz",
    "holdout_scores": (
        "name string, version bigint, target double, prediction double, probability array<double>"
    ),
    "drift_profiles": "profile_id bigint, name string, written_at timestamp_ntz, body string",
    "labelled_history": f"id string, hour int, date date, {_double_columns_ddl(MEASUREMENTS)}, target bigint",
    "scored_stream": f"id string, hour int, date date, {_double_columns_ddl(FEATURES)}, version bigint, prediction double",
    "daily_drift": (
        "date date, feature string, n_ref bigint, n_cur bigint, ks double, p_value double, drifted boolean"
    ),
}
