"""DuckDB reference queries for :mod:`kerbflow.plans.geofences`."""

from kerbflow.plans.shared_sql import (
    CLEAN_CTE,
    METRIC_AGGREGATES,
    distance,
    coordinates_in_range,
    near_landmark,
    window,
)

VALID_GEOFENCES_CTE = f"circles AS (FROM geofences WHERE {coordinates_in_range('lat', 'lon')} AND isfinite(radius_m) AND radius_m >= 0)"

# The latitude range only speeds up the join. A degree of latitude is over 111 km, so no matches are dropped.
GEOFENCE_MATCHES_CTE = f"""{CLEAN_CTE}, {VALID_GEOFENCES_CTE},
fenced AS (
    SELECT *, {distance()} AS distance FROM (FROM clean WHERE {coordinates_in_range()})
    JOIN circles ON latitude BETWEEN lat - radius_m / 111000 AND lat + radius_m / 111000 WHERE distance <= radius_m)"""

WATCHED_READINGS = f"""
WITH {GEOFENCE_MATCHES_CTE}
SELECT reading_id, 'geofence' AS kind, geofence AS location, distance FROM fenced
UNION ALL SELECT reading_id, 'landmark', landmark, {distance()} FROM clean JOIN landmarks ON {near_landmark()}
"""

GEOFENCE_ANALYTICS = f"""
WITH {GEOFENCE_MATCHES_CTE}
SELECT {window(60)} AS window_start, geofence, count(*) AS reading_count, {METRIC_AGGREGATES}
FROM fenced WHERE sim_time IS NOT NULL GROUP BY ALL
"""

GEOFENCE_EXCLUSIVE_TOTALS = f"""
WITH {GEOFENCE_MATCHES_CTE},
assigned AS (FROM fenced QUALIFY rank() OVER (PARTITION BY reading_id ORDER BY distance, geofence) = 1)
SELECT geofence, count(reading_id) AS reading_count, count(DISTINCT vehicle_id) AS vehicle_count,
       sum(co2) AS total_co2, sum(nox) AS total_nox, sum(pmx) AS total_pmx
FROM geofences LEFT JOIN assigned USING (geofence) GROUP BY ALL
"""

GEOFENCE_POLLUTION_RANKING = f"""
WITH {GEOFENCE_MATCHES_CTE},
loads AS (
    SELECT {window(300)} AS window_start, geofence, sum(nox) AS total_nox, count(*) AS reading_count,
           count(DISTINCT vehicle_id) AS vehicle_count
    FROM fenced WHERE sim_time IS NOT NULL AND nox IS NOT NULL GROUP BY ALL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY round(total_nox, 4) DESC, geofence))::INT AS rank_no,
       geofence, total_nox, reading_count, vehicle_count
FROM loads QUALIFY rank_no <= 10
"""

GEOFENCE_OVERLAPS = f"""
WITH {VALID_GEOFENCES_CTE}
SELECT a.geofence AS geofence_a, b.geofence AS geofence_b, {distance("a.lat", "a.lon", "b.lat", "b.lon")} AS distance,
       distance + least(a.radius_m, b.radius_m) <= greatest(a.radius_m, b.radius_m) AS nested
FROM circles a JOIN circles b ON a.geofence < b.geofence WHERE distance <= a.radius_m + b.radius_m
"""

GEOFENCE_COVERAGE_CHOICE = f"""
WITH RECURSIVE {GEOFENCE_MATCHES_CTE},
candidates AS MATERIALIZED (
    SELECT geofence, list(DISTINCT vehicle_id) AS vehicles
    FROM fenced WHERE radius_m <= 200 AND vehicle_id IS NOT NULL GROUP BY ALL),
picks(pick_no, geofence, new_vehicles, covered) AS (
    SELECT 0, '', 0::BIGINT, []::VARCHAR[]
    UNION ALL (
        SELECT pick_no + 1, candidates.geofence, len(list_distinct(covered || vehicles)) - len(covered) AS gain,
               list_distinct(covered || vehicles)
        FROM picks, candidates WHERE pick_no < 10 AND gain > 0 ORDER BY gain DESC, candidates.geofence LIMIT 1))
SELECT pick_no, geofence, new_vehicles, len(covered) AS covered_vehicles FROM picks WHERE pick_no > 0
"""
