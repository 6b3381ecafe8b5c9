"""DuckDB reference query for :mod:`kerbflow.plans.routes`."""

from kerbflow.plans.shared_sql import TRACK_WINDOW_SPEC, CLEAN_CTE, track

FREQUENT_ROUTES = f"""
WITH {CLEAN_CTE}, {track("lane")},
numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER {TRACK_WINDOW_SPEC} AS trip,
           count(*) FILTER (lane <> before.lane) OVER {TRACK_WINDOW_SPEC} AS stay
    FROM track),
stays AS (
    SELECT vehicle_id, trip, stay, lane, min(sim_time) AS entry, max(sim_time) AS exit FROM numbered GROUP BY ALL),
trips AS (
    SELECT vehicle_id, list(lane ORDER BY stay) AS lanes, list(entry ORDER BY stay) AS entries,
           list(exit ORDER BY stay) AS exits
    FROM stays GROUP BY vehicle_id, trip),
passages AS (
    SELECT *, unnest(range(i + 2, len(lanes) + 1)) AS j FROM (SELECT *, unnest(range(1, len(lanes))) AS i FROM trips))
SELECT array_to_string(lanes[i:j], ' > ') AS route, CAST(j - i + 1 AS INTEGER) AS lane_count,
       count(DISTINCT vehicle_id) AS vehicle_count, count(*) AS passage_count,
       avg(exits[j] - entries[i]) AS mean_travel_s
FROM passages GROUP BY ALL
HAVING vehicle_count >= 2 AND 1000 * vehicle_count >= (SELECT count(DISTINCT vehicle_id) FROM track)
"""
