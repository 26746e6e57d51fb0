"""DuckDB reference SQL for the synthesis queries that involve no randomness."""

from coppice.queries.common_sql import MEASUREMENTS

CLASS_GAUSSIAN_FIT = f"""
WITH usable AS (
    SELECT * FROM specimens
    WHERE label IN (0, 1, 2)
        AND isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
),
readings AS (SELECT * FROM usable UNPIVOT (x FOR measurement IN ({MEASUREMENTS})))
SELECT label, a.measurement AS measurement_a, b.measurement AS measurement_b,
    count(*) AS n, avg(a.x) AS mean_a, covar_pop(a.x, b.x) AS covariance
FROM readings a JOIN readings b USING (specimen_id, label)
GROUP BY ALL
"""
