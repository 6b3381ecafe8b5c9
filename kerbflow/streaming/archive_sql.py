"""DuckDB statements of what :mod:`kerbflow.streaming.archive` returns."""

from kerbflow.plans.shared_sql import DECODED_CTE
from kerbflow.plans.trace_reports_sql import JOINED_TRACES

TELEMETRY_ARCHIVE_STREAM = f"""
WITH {DECODED_CTE}
SELECT vehicle_id, timestamp, longitude, latitude, speed, lane, co2, co, hc, nox, pmx, noise
FROM decoded WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL QUALIFY row_number()
OVER (PARTITION BY vehicle_id, timestamp ORDER BY arrived_at DESC, topic_partition DESC, msg_offset DESC) = 1
"""

TRACE_JOIN_STREAM = JOINED_TRACES
