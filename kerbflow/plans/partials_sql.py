"""DuckDB reference queries for :mod:`kerbflow.plans.partials`."""

from kerbflow.plans.shared_sql import METRIC_AGGREGATES, LANDMARK_MATCHES_CTE, window

ZONE_PARTIALS_ROLLUP = f"""
WITH {LANDMARK_MATCHES_CTE}
SELECT {window(900)} AS window_start, landmark AS location, count(DISTINCT {window(60)}) AS minute_count,
       count(*) AS reading_count, {METRIC_AGGREGATES}
FROM matched WHERE sim_time IS NOT NULL GROUP BY ALL
"""
