"""DuckDB statements of what :mod:`kerbflow.streaming.serving` returns."""

from kerbflow.plans.result_reports_sql import (
    CURRENT_RESULTS,
    LANDMARK_MARKERS,
    RESULT_SUMMARY_LINES,
)
from kerbflow.plans.shared_sql import GEOLOCATED_CTE, distance, near_landmark

# Once all input is processed, these streams produce the same output as their batch equivalents.
LATEST_RESULTS_UPSERT = CURRENT_RESULTS
ZONE_DASHBOARD = LANDMARK_MARKERS
RESULT_LOG_STREAM = RESULT_SUMMARY_LINES

VEHICLE_POSITIONS_STREAM = f"""
WITH {GEOLOCATED_CTE}
SELECT vehicle_id, timestamp, longitude, latitude, speed, lane, landmark
FROM placed LEFT JOIN landmarks ON {near_landmark()} WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id
    ORDER BY timestamp DESC, arrived_at DESC, topic_partition DESC, msg_offset DESC, {distance()}, landmark) = 1
"""
