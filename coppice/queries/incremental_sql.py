"""DuckDB SQL reference implementations of the backfills. Each matches the output of the equivalent batch job."""

from coppice.queries.common_sql import FEATURES, LABELLED_ROWS_CTE, model, scored_cte
from coppice.queries.drift_sql import DAILY_DRIFT_TESTS
from coppice.queries.features_sql import FEATURE_TABLE_UPSERT
from coppice.queries.ingestion_sql import INGESTED_ARRIVALS

INCREMENTAL_INGEST = INGESTED_ARRIVALS

INCREMENTAL_FEATURES = f"SELECT * EXCLUDE (action) FROM ({FEATURE_TABLE_UPSERT})"

INCREMENTAL_SCORING = f"""
WITH RECURSIVE {model()}, {scored_cte("raw_data")}
SELECT id, hour, date, {FEATURES}, version, prediction FROM scored
"""

INCREMENTAL_LABEL_JOIN = (
    f"WITH {LABELLED_ROWS_CTE} SELECT * EXCLUDE (is_latest) FROM pairs"
)

INCREMENTAL_DRIFT = DAILY_DRIFT_TESTS
