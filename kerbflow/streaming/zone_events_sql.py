"""DuckDB statements of what :mod:`kerbflow.streaming.zone_events` returns."""

from kerbflow.plans.shared_sql import GEOLOCATED_CTE, near_landmark
from kerbflow.streaming.zone_job_sql import closed_windows

_VEHICLE_LANDMARK_WINDOW = "(PARTITION BY vehicle_id, landmark ORDER BY sim_time)"

ZONE_SESSIONS_STREAM = f"""
WITH {GEOLOCATED_CTE},
matched AS (
    SELECT *, sim_time - lag(sim_time) OVER {_VEHICLE_LANDMARK_WINDOW} AS gap
    FROM placed JOIN landmarks ON {near_landmark()} WHERE vehicle_id IS NOT NULL)
SELECT landmark, vehicle_id, min(sim_time) AS first_seen, max(sim_time) AS last_seen, count(*) AS reading_count,
       avg(speed) AS avg_speed, sum(co2) AS total_co2
FROM (SELECT *, count(*) FILTER (gap > 30) OVER {_VEHICLE_LANDMARK_WINDOW} AS breaks FROM matched)
GROUP BY landmark, vehicle_id, breaks HAVING last_seen + 40 <= (SELECT max(sim_time) FROM placed)
"""

ZONE_CROSSINGS_STREAM = f"""
WITH {GEOLOCATED_CTE},
points AS (
    FROM placed WHERE vehicle_id IS NOT NULL QUALIFY row_number()
    OVER (PARTITION BY vehicle_id, sim_time ORDER BY arrived_at DESC, topic_partition DESC, msg_offset DESC) = 1)
SELECT vehicle_id, landmark, timestamp, if(inside, 'enter', 'exit') AS crossing
FROM (SELECT *, {near_landmark()} AS inside FROM points, landmarks)
WHERE sim_time + 10 <= (SELECT max(sim_time) FROM points)
QUALIFY inside <> lag(inside, 1, false) OVER {_VEHICLE_LANDMARK_WINDOW}
"""

ZONE_ALERTS_STREAM = f"""
WITH {GEOLOCATED_CTE},
slow AS (
    SELECT landmark, start, avg(speed) AS mean FROM {closed_windows()} JOIN landmarks ON {near_landmark()}
    GROUP BY ALL HAVING round(mean, 9) < 5)
SELECT landmark, later.start AS window_start, later.mean AS avg_speed, earlier.mean AS previous_avg_speed
FROM slow later JOIN slow earlier USING (landmark) WHERE later.start = earlier.start + 60
"""
