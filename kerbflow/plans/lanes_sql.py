"""DuckDB reference queries for :mod:`kerbflow.plans.lanes`."""

from kerbflow.plans.shared_sql import (
    TRACK_WINDOW_SPEC,
    CLEAN_CTE,
    LANDMARK_MATCHES_CTE,
    track,
    window,
)

LANE_TRAFFIC = f"""
WITH {CLEAN_CTE},
used AS (
    SELECT *, quantile_cont(speed, 0.85) OVER (PARTITION BY lane) AS lane_speed
    FROM clean WHERE sim_time IS NOT NULL AND lane IS NOT NULL)
SELECT {window(300)} AS window_start, lane, count(*) AS reading_count, count(DISTINCT vehicle_id) AS vehicle_count,
       avg(speed) AS avg_speed, avg(co2) AS avg_co2, avg(noise) AS avg_noise, max(lane_speed) AS free_speed,
       avg_speed / nullif(free_speed, 0) AS speed_index
FROM used GROUP BY window_start, lane
"""

LANDMARK_TRAVEL_TIMES = f"""
WITH RECURSIVE {LANDMARK_MATCHES_CTE}, {track("lane")},
entries AS (
    SELECT before.lane AS source, lane AS target, gap, sim_time - lag(sim_time) OVER {TRACK_WINDOW_SPEC} AS seconds
    FROM track WHERE gap IS NULL OR gap > 30 OR lane <> before.lane),
links AS MATERIALIZED (SELECT source, target, avg(seconds) AS cost FROM entries WHERE gap <= 30 GROUP BY ALL),
reached(landmark, lane, travel_s) USING KEY (landmark, lane) AS (
    SELECT DISTINCT landmark, lane, 0e0 FROM matched WHERE lane IS NOT NULL
    UNION ALL (
        SELECT here.landmark, target, min(here.travel_s + cost)
        FROM reached here JOIN links ON source = here.lane
        LEFT JOIN recurring.reached known ON known.landmark = here.landmark AND known.lane = target
        WHERE here.travel_s + cost < coalesce(known.travel_s, 301) GROUP BY ALL))
FROM reached WHERE round(travel_s, 6) <= 300
"""

LANE_IMPORTANCE = f"""
WITH RECURSIVE {CLEAN_CTE}, {track("lane")},
moves AS MATERIALIZED (SELECT before.lane AS source, lane AS target FROM track WHERE gap <= 30 AND lane <> before.lane),
lanes AS MATERIALIZED (
    SELECT lane, count(*) OVER () AS n, (SELECT count(*) FROM moves WHERE target = lane) AS moves_in,
           (SELECT count(*) FROM moves WHERE source = lane) AS moves_out
    FROM (SELECT DISTINCT lane FROM track)),
scores(iteration, lane, score, moves_in, moves_out) AS (
    SELECT 0, lane, 1e0 / n, moves_in, moves_out FROM lanes
    UNION ALL
    SELECT iteration + 1, lane, 0.15e0 / n + 0.85e0 * (coalesce(received, 0) + unlinked / n), moves_in, moves_out
    FROM lanes
    JOIN (SELECT iteration, sum(if(moves_out = 0, score, 0)) AS unlinked FROM scores GROUP BY ALL) ON iteration < 20
    LEFT JOIN (SELECT target, sum(score / moves_out) AS received FROM scores JOIN moves ON source = lane GROUP BY ALL)
        ON target = lane)
SELECT lane, score, moves_in, moves_out FROM scores WHERE iteration = 20
"""
