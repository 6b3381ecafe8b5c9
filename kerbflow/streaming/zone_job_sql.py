"""DuckDB statements of what :mod:`kerbflow.streaming.zone_job` returns."""

from kerbflow.plans.geofences_sql import VALID_GEOFENCES_CTE
from kerbflow.plans.shared_sql import (
    METRIC_AGGREGATES,
    GEOLOCATED_CTE,
    VALID_CTE,
    distance,
    coordinates_in_range,
    near_landmark,
    format_utc_timestamp,
    window,
)


def closed_windows(size_s: int = 60, slide_s: int = 60) -> str:
    """Build a subquery that pairs each ``placed`` reading with the ``start`` of every closed window containing it."""
    return f"""(
    FROM (SELECT *, {window(slide_s)} - unnest(range(0, {size_s}, {slide_s})) AS start FROM placed)
    WHERE sim_time < start + {size_s} AND start + {size_s} + 10 <= (SELECT max(sim_time) FROM placed))"""


# Uses exact counts, so the approximate job only needs to match within a tolerance.
LANDMARK_MINUTES = f"""
WITH {GEOLOCATED_CTE}
SELECT 'spark' AS processor, {format_utc_timestamp("start")} AS window_start, {format_utc_timestamp("start + 60")} AS window_end,
       landmark AS location, {METRIC_AGGREGATES}
FROM {closed_windows()} JOIN landmarks ON {near_landmark()} GROUP BY ALL
"""

ZONE_STREAM_STRICT = f"""
WITH {VALID_CTE}, placed AS (SELECT *, timestamp AS sim_time FROM valid)
SELECT 'flink' AS processor, start * 1000 AS window_start, (start + 60) * 1000 AS window_end,
       landmark AS location, {METRIC_AGGREGATES}
FROM {closed_windows()} JOIN landmarks ON {near_landmark()} GROUP BY ALL
"""

ZONE_STREAM_SLIDING = f"""
WITH {GEOLOCATED_CTE}
SELECT 'spark' AS processor, {format_utc_timestamp("start")} AS window_start, {format_utc_timestamp("start + 60")} AS window_end,
       landmark AS location, count(DISTINCT vehicle_id) AS vehicle_count,
       avg(speed) AS avg_speed, avg(co2) AS avg_co2, avg(noise) AS avg_noise
FROM {closed_windows(60, 30)} JOIN landmarks ON {near_landmark()} GROUP BY ALL
"""

ZONE_STREAM_GAPPED = f"""
WITH {GEOLOCATED_CTE}
SELECT start * 1000 AS window_start, (start + 20) * 1000 AS window_end, landmark AS location, {METRIC_AGGREGATES}
FROM {closed_windows(20, 60)} JOIN landmarks ON {near_landmark()} GROUP BY ALL
"""

GEOFENCE_STREAM = f"""
WITH {GEOLOCATED_CTE}, {VALID_GEOFENCES_CTE}
SELECT start AS window_start, geofence AS location, {METRIC_AGGREGATES}
FROM {closed_windows()} JOIN circles ON {distance()} <= radius_m WHERE {coordinates_in_range()} GROUP BY ALL
"""
