"""DuckDB reference queries for :mod:`kerbflow.plans.vehicles`."""

from kerbflow.plans.shared_sql import (
    TRACK_WINDOW_SPEC,
    CLEAN_CTE,
    METRIC_AGGREGATES,
    distance,
    near_landmark,
    track,
)
from kerbflow.schemas import METRICS

_POSITION_TRACK_CTE = f"{CLEAN_CTE}, {track('latitude', 'longitude')}"
_LEG_DISTANCE = distance("before.latitude", "before.longitude", "latitude", "longitude")

REPEATED_READINGS = f"""
WITH {CLEAN_CTE}
SELECT vehicle_id, sim_time, count(*) AS row_count, count(DISTINCT reading_id) AS id_count,
       count(DISTINCT (longitude, latitude, lane, {", ".join(METRICS)})) AS version_count,
       max(reading_id) AS last_reading_id
FROM clean WHERE vehicle_id IS NOT NULL AND sim_time IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

POSITION_JUMPS = f"""
WITH {_POSITION_TRACK_CTE}
SELECT vehicle_id, sim_time, reading_id, before.sim_time AS previous_time, {_LEG_DISTANCE} AS distance,
       distance / gap AS implied_speed
FROM track WHERE implied_speed > 70
"""

VEHICLE_TRIPS = f"""
WITH {_POSITION_TRACK_CTE},
legs AS (
    SELECT *, {_LEG_DISTANCE} AS leg, CAST(1 + count(*) FILTER (gap > 30) OVER {TRACK_WINDOW_SPEC} AS INT) AS trip_no FROM track)
SELECT vehicle_id, trip_no, min(sim_time) AS start_time, max(sim_time) AS end_time, count(*) AS reading_count,
       coalesce(sum(leg) FILTER (gap <= 30 AND leg / gap <= 70), 0) AS distance_m,
       coalesce(sum(before.co2 * gap) FILTER (gap <= 30), 0) AS co2_mg, co2_mg / nullif(distance_m, 0) AS co2_g_per_km
FROM legs GROUP BY vehicle_id, trip_no
"""

IDLING_EPISODES = f"""
WITH {CLEAN_CTE}, {track("speed")},
runs AS (SELECT *, count(*) FILTER (gap > 30 OR speed >= 0.1e0) OVER {TRACK_WINDOW_SPEC} AS breaks FROM track)
SELECT vehicle_id, min(sim_time) AS start_time, max(sim_time) AS end_time, end_time - start_time AS duration_s,
       count(*) AS reading_count, first(lane ORDER BY sim_time) FILTER (lane IS NOT NULL) AS lane,
       sum(co2) AS total_co2, sum(nox) AS total_nox
FROM runs WHERE speed < 0.1e0 GROUP BY vehicle_id, breaks HAVING duration_s >= 10
"""

ZONE_VISITS = f"""
WITH {_POSITION_TRACK_CTE},
runs AS (
    SELECT *,
           count(*) FILTER (gap > 30 OR NOT inside) OVER (PARTITION BY vehicle_id, landmark ORDER BY sim_time) AS breaks
    FROM (SELECT *, {near_landmark()} AS inside FROM track, landmarks))
SELECT vehicle_id, landmark, min(sim_time) AS entered, max(sim_time) AS exited, exited - entered AS dwell_s,
       count(*) AS reading_count, avg(speed) AS avg_speed, sum(co2) AS total_co2
FROM runs WHERE inside GROUP BY vehicle_id, landmark, breaks
"""

ZONE_TRANSITIONS = f"""
WITH {_POSITION_TRACK_CTE},
labelled AS (
    FROM points JOIN landmarks ON {near_landmark()}
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY {distance()}, landmark) = 1),
moves AS (
    SELECT vehicle_id, lag(landmark) OVER {TRACK_WINDOW_SPEC} AS origin, landmark AS destination,
           sim_time - lag(sim_time) OVER {TRACK_WINDOW_SPEC} AS travel_s
    FROM labelled)
SELECT origin, destination, count(*) AS transition_count, count(DISTINCT vehicle_id) AS vehicle_count,
       avg(travel_s) AS mean_travel_s, median(travel_s) AS median_travel_s, max(travel_s) AS max_travel_s
FROM moves WHERE origin <> destination GROUP BY ALL
"""

SPEED_EMISSION_CURVE = f"""
WITH {CLEAN_CTE}, {track("speed")}
SELECT CAST(floor(speed) AS BIGINT) AS speed_band,
       CASE WHEN acceleration > 0.5 THEN 'accelerating' WHEN acceleration < -0.5 THEN 'braking'
            ELSE 'steady' END AS driving_mode,
       count(*) AS reading_count, {METRIC_AGGREGATES}
FROM (SELECT *, round((speed - before.speed) / gap, 6) AS acceleration FROM track WHERE gap <= 2) GROUP BY ALL
"""
