"""DuckDB reference queries for :mod:`kerbflow.plans.trace_reports`."""

from kerbflow.plans.ingest_sql import (
    EMISSION_NUMERIC_FIELDS,
    TELEMETRY_COLUMNS_SQL,
    NUMBERED_STEPS_CTE,
    POSITION_NUMERIC_FIELDS,
    STEPS_CTE,
    TRACES_CTE,
    attribute,
    number,
    cast_numeric_attributes,
)
from kerbflow.plans.shared_sql import expand_template, near_landmark

_POSITION_ATTRIBUTES = [*POSITION_NUMERIC_FIELDS, "lane"]
_POSITION_TEXTS = expand_template(
    attribute("element", "#") + " AS #", _POSITION_ATTRIBUTES
)
_TIMESTEP_JOIN = """
(FROM numbered WHERE trace = 'position') p JOIN (FROM numbered WHERE trace = 'emission') e USING (run_id, ordinal)"""

TRACE_TIMESTEPS = f"""
WITH {STEPS_CTE}
SELECT trace, step_id, run_id, timestamp IS NOT NULL AS readable, timestamp AS sim_time,
       CASE WHEN readable THEN len(children) END AS vehicle_elements,
       CASE WHEN readable
            THEN len(list_distinct([{attribute("child", "id")} FOR child IN children])) END AS distinct_ids
FROM steps
"""

POSITION_ELEMENTS = f"""
WITH {TRACES_CTE}
SELECT run_id, step_id, CAST(element_no AS INT) AS element_no, timestamp, vehicle_id, {_POSITION_TEXTS}
FROM elements WHERE trace = 'position'
"""

SUPERSEDED_POSITIONS = f"""
WITH {TRACES_CTE}
SELECT run_id, timestamp, vehicle_id, elements, {_POSITION_TEXTS} FROM winners WHERE trace = 'position' AND elements > 1
"""

TYPED_POSITIONS = f"""
WITH {TRACES_CTE}
SELECT run_id, timestamp, vehicle_id, {cast_numeric_attributes("element", POSITION_NUMERIC_FIELDS)}, {attribute("element", "lane")} AS lane
FROM winners WHERE trace = 'position'
"""

TYPED_EMISSIONS = f"""
WITH {TRACES_CTE}
SELECT run_id, timestamp, vehicle_id, {cast_numeric_attributes("element", EMISSION_NUMERIC_FIELDS)} FROM winners WHERE trace = 'emission'
"""

JOINED_TRACES = f"WITH {TRACES_CTE} SELECT run_id, {TELEMETRY_COLUMNS_SQL} FROM vehicles WHERE complete"

ALIGNED_TIMESTEPS = f"""
WITH {NUMBERED_STEPS_CTE}
SELECT run_id, ordinal, p.timestamp AS sim_time FROM {_TIMESTEP_JOIN} WHERE p.timestamp = e.timestamp
"""

TIMESTEP_MISMATCHES = f"""
WITH {NUMBERED_STEPS_CTE}
SELECT run_id, ordinal, p.timestamp AS fcd_time, e.timestamp AS emission_time
FROM {_TIMESTEP_JOIN} WHERE p.timestamp <> e.timestamp
"""


def _attribute_rows(element: str, names) -> str:
    select_template = f"SELECT run_id, timestamp, vehicle_id, '#' AS attribute, {attribute(element, '#')} AS raw_text FROM pairs"
    return expand_template(select_template, names, " UNION ALL ")


TRACE_REJECTS = f"""
WITH {TRACES_CTE},
pairs AS (FROM vehicles WHERE in_positions > 0 AND in_emissions > 0)
SELECT run_id, timestamp AS sim_time, vehicle_id, attribute,
       CASE WHEN raw_text IS NULL THEN 'missing' ELSE 'not_numeric' END AS problem, raw_text
FROM ({_attribute_rows("position_element", _POSITION_ATTRIBUTES)}
      UNION ALL {_attribute_rows("emission_element", EMISSION_NUMERIC_FIELDS)})
WHERE raw_text IS NULL OR (attribute <> 'lane' AND {number("raw_text")} IS NULL)
"""

INGEST_RECONCILIATION = f"""
WITH {TRACES_CTE}
SELECT run_id,
       CAST(coalesce(sum(in_positions), 0) AS BIGINT) AS position_elements,
       CAST(coalesce(sum(in_emissions), 0) AS BIGINT) AS emission_elements,
       position_elements + emission_elements - count(in_positions) - count(in_emissions) AS superseded,
       count(in_positions) FILTER (in_emissions IS NULL) AS position_only,
       count(in_emissions) FILTER (in_positions IS NULL) AS emission_only,
       count(in_positions + in_emissions) FILTER (NOT complete) AS rejected,
       count(*) FILTER (complete) AS published
FROM (SELECT DISTINCT run_id FROM steps) LEFT JOIN vehicles USING (run_id) GROUP BY run_id
"""

RUN_COMPARISON = f"""
WITH {TRACES_CTE},
matched AS (FROM vehicles JOIN landmarks ON {near_landmark()} WHERE complete),
runs AS (
    SELECT run_id, landmark, count(*) AS reading_count, count(DISTINCT vehicle_id) AS vehicle_count,
           avg(speed) AS avg_speed, avg(co2) AS avg_co2
    FROM matched GROUP BY ALL),
others AS (
    SELECT runs.run_id, landmark, avg(speed) AS speed, avg(co2) AS co2
    FROM runs JOIN matched USING (landmark) WHERE matched.run_id <> runs.run_id GROUP BY ALL)
SELECT runs.*, avg_speed / nullif(speed, 0) AS speed_ratio, avg_co2 / nullif(co2, 0) AS co2_ratio
FROM runs LEFT JOIN others USING (run_id, landmark)
"""
