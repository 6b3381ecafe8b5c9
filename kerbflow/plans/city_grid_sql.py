"""DuckDB reference queries for :mod:`kerbflow.plans.city_grid`."""

from kerbflow.plans.shared_sql import (
    CLEAN_CTE,
    METRIC_AGGREGATES,
    coordinates_in_range,
    window,
)

_GRIDDED_CTE = f"""{CLEAN_CTE},
gridded AS (
    SELECT *, CAST(floor(longitude * 1000) AS INT) AS cell_x, CAST(floor(latitude * 1000) AS INT) AS cell_y
    FROM clean WHERE {coordinates_in_range()})"""

EMISSION_GRID = f"""
WITH {_GRIDDED_CTE}
SELECT {window(900)} AS window_start, cell_x, cell_y, count(*) AS reading_count, {METRIC_AGGREGATES}
FROM gridded WHERE sim_time IS NOT NULL GROUP BY ALL
"""

CONGESTION_HOTSPOTS = f"""
WITH RECURSIVE {_GRIDDED_CTE},
slow AS MATERIALIZED (
    SELECT cell_x, cell_y FROM gridded GROUP BY cell_x, cell_y HAVING count(speed) >= 10 AND round(avg(speed), 9) < 5),
reaches(cell_x, cell_y, x, y) AS (
    SELECT cell_x, cell_y, cell_x, cell_y FROM slow
    UNION
    SELECT reaches.cell_x, reaches.cell_y, slow.cell_x, slow.cell_y
    FROM reaches JOIN slow ON abs(slow.cell_x - x) <= 1 AND abs(slow.cell_y - y) <= 1),
areas AS (SELECT cell_x, cell_y, min([x, y]) AS area FROM reaches GROUP BY ALL)
SELECT area[1] AS cell_x, area[2] AS cell_y, count(DISTINCT (areas.cell_x, areas.cell_y)) AS cell_count,
       count(*) AS reading_count, count(DISTINCT vehicle_id) AS vehicle_count, avg(speed) AS avg_speed
FROM areas JOIN gridded USING (cell_x, cell_y) WHERE speed IS NOT NULL GROUP BY area
"""
