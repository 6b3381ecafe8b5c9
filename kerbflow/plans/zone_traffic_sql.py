"""DuckDB reference queries for :mod:`kerbflow.plans.zone_traffic`."""

from kerbflow.plans.shared_sql import LANDMARK_MATCHES_CTE, window

ZONE_PEAK_OCCUPANCY = f"""
WITH {LANDMARK_MATCHES_CTE},
seconds AS (
    SELECT {window(60)} AS window_start, landmark, {window(1)} AS instant, count(DISTINCT vehicle_id) AS vehicles
    FROM matched WHERE sim_time IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY ALL)
SELECT window_start, landmark, max(vehicles) AS peak_vehicles,
       first(instant ORDER BY vehicles DESC, instant) AS peak_second, sum(vehicles) / 60 AS mean_vehicles
FROM seconds GROUP BY ALL
"""

ZONE_VEHICLE_TURNOVER = f"""
WITH {LANDMARK_MATCHES_CTE},
seen AS (
    SELECT DISTINCT {window(60)} AS window_start, landmark, vehicle_id
    FROM matched WHERE sim_time IS NOT NULL AND vehicle_id IS NOT NULL),
known AS (SELECT *, list(window_start) OVER (PARTITION BY landmark, vehicle_id) AS windows FROM seen)
SELECT window_start, landmark, count(*) AS vehicle_count,
       count(*) FILTER (window_start = list_min(windows)) AS new_count,
       count(*) FILTER (list_contains(windows, window_start - 60)) AS staying_count,
       vehicle_count - new_count - staying_count AS returning_count,
       (SELECT count(DISTINCT vehicle_id) FROM seen
        WHERE seen.landmark = known.landmark AND seen.window_start <= known.window_start) AS cumulative_count
FROM known GROUP BY window_start, landmark
"""

ZONE_SHARED_VEHICLES = f"""
WITH {LANDMARK_MATCHES_CTE},
seen AS (
    SELECT *, count(*) OVER (PARTITION BY landmark) AS vehicles
    FROM (SELECT DISTINCT landmark, vehicle_id FROM matched WHERE vehicle_id IS NOT NULL))
SELECT a.landmark AS landmark_a, b.landmark AS landmark_b, a.vehicles AS vehicles_a, b.vehicles AS vehicles_b,
       count(*) AS shared_vehicles, count(*) / (a.vehicles + b.vehicles - count(*)) AS jaccard
FROM seen a JOIN seen b USING (vehicle_id) WHERE a.landmark < b.landmark GROUP BY 1, 2, 3, 4
"""

ZONE_CONGESTION_EPISODES = f"""
WITH {LANDMARK_MATCHES_CTE},
slow AS (
    SELECT landmark, {window(60)} AS start FROM matched WHERE sim_time IS NOT NULL
    GROUP BY landmark, start HAVING round(avg(speed), 9) < 5),
openings AS (SELECT landmark, start FROM slow EXCEPT SELECT landmark, start + 60 FROM slow),
closings AS (SELECT landmark, start + 60 AS stop FROM slow EXCEPT SELECT landmark, start FROM slow),
episodes AS (
    SELECT landmark, start AS episode_start, min(stop) AS episode_end
    FROM openings JOIN closings USING (landmark) WHERE stop > start GROUP BY ALL)
SELECT episodes.*, count(DISTINCT vehicle_id) AS vehicle_count, avg(speed) AS avg_speed, sum(co2) AS total_co2
FROM episodes JOIN matched USING (landmark) WHERE sim_time >= episode_start AND sim_time < episode_end GROUP BY ALL
"""
