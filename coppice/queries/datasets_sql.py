"""DuckDB SQL equivalents of the dataset queries that do not involve randomness."""

from coppice.queries.common_sql import CLASSES_CTE, MEASUREMENTS

DECODE_LABELS = f"""
WITH {CLASSES_CTE}
SELECT specimen_id, {MEASUREMENTS}, label::DOUBLE AS label, species
FROM specimens LEFT JOIN classes ON label = class_id
"""

CLASS_FILTER = "SELECT * FROM specimens WHERE label = 0"
