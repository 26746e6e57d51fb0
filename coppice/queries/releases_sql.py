"""DuckDB SQL reference implementation of the production release, the only release job with no training step."""

from coppice.queries.common_sql import STAGED_VERSIONS_CTE, model
from coppice.queries.scoring_sql import SCORED_NEWEST_DAY

PRODUCTION_RELEASE = f"""
WITH {STAGED_VERSIONS_CTE}, {model("promoted", "Staging")}
SELECT hour, prediction, count(*) AS n, promoted.version AS promoted_version, scores.version AS scored_version
FROM ({SCORED_NEWEST_DAY}) scores, promoted
GROUP BY ALL
"""
