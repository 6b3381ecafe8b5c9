"""DuckDB reference queries for :mod:`kerbflow.plans.repair`."""

from kerbflow.plans.shared_sql import (
    TRACK_WINDOW_SPEC,
    CLEAN_CTE,
    distance,
    expand_template,
    coordinates_in_range,
)
from kerbflow.schemas import MEASURED_FIELDS

_INTERPOLATION_TEMPLATE = (
    "earlier.# + (# - earlier.#) * step / (sim_time - earlier.sim_time)"
)
_INTERPOLATED_COLUMNS = ", ".join(
    (
        "earlier.lane"
        if name == "lane"
        else expand_template(_INTERPOLATION_TEMPLATE, [name])
    )
    for name in MEASURED_FIELDS
)


def _exceeds_max_speed(neighbour: str) -> str:
    return f"{distance(lat2=f'{neighbour}.latitude', lon2=f'{neighbour}.longitude')} / abs(sim_time - {neighbour}.sim_time) > 70"


TRACK_REPAIR = f"""
WITH {CLEAN_CTE},
points AS (
    FROM clean WHERE vehicle_id IS NOT NULL AND sim_time IS NOT NULL AND {coordinates_in_range()}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, sim_time ORDER BY reading_id DESC) = 1),
remaining AS (
    SELECT * EXCLUDE (earlier, later)
    FROM (SELECT *, lag(points) OVER {TRACK_WINDOW_SPEC} AS earlier, lead(points) OVER {TRACK_WINDOW_SPEC} AS later FROM points)
    WHERE (earlier IS NULL AND later IS NULL) OR NOT {_exceeds_max_speed("earlier")} OR NOT {_exceeds_max_speed("later")}),
moves AS (SELECT *, lag(remaining) OVER {TRACK_WINDOW_SPEC} AS earlier FROM remaining)
SELECT vehicle_id, sim_time, reading_id, {", ".join(MEASURED_FIELDS)} FROM remaining
UNION ALL
SELECT vehicle_id, earlier.sim_time + step, NULL, {_INTERPOLATED_COLUMNS}
FROM moves JOIN range(1, 30) steps(step) ON earlier.sim_time + step < sim_time
WHERE sim_time - earlier.sim_time <= 30 AND NOT {_exceeds_max_speed("earlier")}
"""

LANE_MAP_MATCHING = f"""
WITH {CLEAN_CTE},
used AS (SELECT DISTINCT * FROM clean WHERE {coordinates_in_range()}),
known AS (SELECT DISTINCT lane AS matched_lane, latitude AS lat, longitude AS lon FROM used WHERE lane IS NOT NULL),
pairs AS (SELECT reading_id, matched_lane, round({distance()}, 3) AS distance FROM used, known WHERE lane IS NULL)
SELECT reading_id, vehicle_id, sim_time, matched_lane, distance
FROM used LEFT JOIN (FROM pairs WHERE distance <= 25) USING (reading_id) WHERE lane IS NULL
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY distance, matched_lane) = 1
"""
