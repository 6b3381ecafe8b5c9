"""DuckDB reference queries for :mod:`kerbflow.plans.zones`."""

from kerbflow.plans.shared_sql import (
    CLEAN_CTE,
    METRIC_AGGREGATES,
    LANDMARK_MATCHES_CTE,
    distance,
    format_utc_timestamp,
    window,
)


def _build_window_query(size_s: int, slide_s: int) -> str:
    return f"""
WITH {LANDMARK_MATCHES_CTE}
SELECT window_start, window_start + {size_s} AS window_end, landmark AS location, {METRIC_AGGREGATES}
FROM (SELECT *, {window(slide_s)} - unnest(range(0, {size_s}, {slide_s})) AS window_start FROM matched)
WHERE sim_time < window_start + {size_s} GROUP BY ALL
"""


ZONE_ANALYTICS = f"SELECT 'spark' AS processor, * FROM ({_build_window_query(60, 60)})"

ZONE_LONG_WINDOWS = _build_window_query(900, 40)

ZONE_SLIDING_WINDOWS = f"SELECT * EXCLUDE (avg_co, avg_hc, avg_nox, avg_pmx) FROM ({_build_window_query(60, 30)})"

ZONE_GAPPED_WINDOWS = _build_window_query(20, 60)

RESULT_BACKFILL = f"""
SELECT * REPLACE ({format_utc_timestamp("window_start")} AS window_start, {format_utc_timestamp("window_end")} AS window_end)
FROM ({ZONE_ANALYTICS})
"""

RADIUS_EXTRACT = f"""
WITH {CLEAN_CTE}
SELECT reading_id, 'probe' AS location, sim_time, vehicle_id, longitude, latitude, speed,
       {distance(lat2="46.3131e0", lon2="-31.2467e0")} AS distance
FROM clean WHERE distance <= 200
"""

LANDMARK_MATCHES = f"""
WITH {LANDMARK_MATCHES_CTE}
SELECT reading_id, landmark AS location, sim_time, vehicle_id, distance FROM matched
"""

RADIUS_SWEEP = f"""
WITH {CLEAN_CTE}
SELECT landmark, radius_m, count(reading_id) AS reading_count, {METRIC_AGGREGATES}
FROM (SELECT *, unnest([50, 100, 200, 300, 500]) AS radius_m FROM landmarks)
LEFT JOIN clean ON {distance()} <= radius_m GROUP BY ALL
"""
