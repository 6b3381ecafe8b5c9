"""DuckDB reference queries for :mod:`kerbflow.plans.ingest`.

DuckDB has no XML parser. The regexes used here only handle timesteps whose children are empty elements or comments.
"""

from kerbflow.plans.shared_sql import NUMERIC_FIELDS, expand_template, finite_or_null
from kerbflow.schemas import TELEMETRY_FIELDS

TELEMETRY_COLUMNS_SQL = ", ".join(TELEMETRY_FIELDS)
POSITION_NUMERIC_FIELDS = {"x": "longitude", "y": "latitude", "speed": "speed"}
EMISSION_NUMERIC_FIELDS = {
    name: name.lower() for name in ("CO2", "CO", "HC", "NOx", "PMx", "noise")
}

_TIMESTEP_PATTERN = r"(?s)\s*<timestep(\s[^<>]*)?(/>|>(\s*<\w+(\s[^<>]*)?(/>|></\w+>))*\s*</timestep>)\s*"
# Predefined XML entities. The ampersand comes last to avoid double unescaping.
_XML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "''", "&amp;": "&"}


def attribute(element: str, name: str) -> str:
    expr = rf"""nullif(regexp_extract({element}, '\s{name}=("[^"]*"|''[^'']*'')', 1), '')[2:-2]"""
    for entity, character in _XML_ENTITIES.items():
        expr = f"replace({expr}, '{entity}', '{character}')"
    return expr


def number(expr: str) -> str:
    return finite_or_null(f"TRY_CAST({expr} AS DOUBLE)")


STEPS_CTE = f"""
texts AS (
    SELECT trace, step_id, run_id, regexp_replace(step_xml, '(?s)<!--.*?-->', '', 'g') AS xml
    FROM (SELECT 'position' AS trace, * FROM position_steps UNION ALL SELECT 'emission', * FROM emission_steps)),
steps AS (
    SELECT trace, step_id, run_id, regexp_extract_all(xml, '<vehicle[\\s/][^<>]*>') AS children,
           CASE WHEN regexp_full_match(xml, '{_TIMESTEP_PATTERN}')
                THEN {number(attribute("split_part(xml, '>', 1)", "time"))} END AS timestamp
    FROM texts)"""

NUMBERED_STEPS_CTE = f"""{STEPS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trace, run_id ORDER BY step_id) AS ordinal
    FROM steps WHERE timestamp IS NOT NULL)"""


def cast_numeric_attributes(element: str, field_mapping: dict[str, str]) -> str:
    return ", ".join(
        f"{number(attribute(element, name))} AS {field}"
        for name, field in field_mapping.items()
    )


def build_vehicle_join_ctes(steps_table: str, join_keys: str) -> str:
    """Build CTEs to unnest ``elements``, deduplicate per trace and key (``winners``) and join into ``vehicles``."""
    return f"""
elements AS (
    SELECT * FROM (
        SELECT *, {attribute("element", "id")} AS vehicle_id FROM (
            SELECT * EXCLUDE (children), unnest(children) AS element, generate_subscripts(children, 1) - 1 AS element_no
            FROM {steps_table} WHERE timestamp IS NOT NULL))
    WHERE vehicle_id IS NOT NULL),
winners AS (
    SELECT trace, {join_keys}, arg_max(element, [step_id, element_no]) AS element,
           min([step_id, element_no]) AS first_place, count(*) AS elements
    FROM elements GROUP BY ALL),
vehicles AS (
    SELECT *, {expand_template("# IS NOT NULL", [*NUMERIC_FIELDS, "lane"], " AND ")} AS complete FROM (
        SELECT {join_keys}, p.first_place, p.element AS position_element, e.element AS emission_element,
               p.elements AS in_positions, e.elements AS in_emissions, {attribute("p.element", "lane")} AS lane,
               {cast_numeric_attributes("p.element", POSITION_NUMERIC_FIELDS)}, {cast_numeric_attributes("e.element", EMISSION_NUMERIC_FIELDS)}
        FROM (FROM winners WHERE trace = 'position') p
        FULL JOIN (FROM winners WHERE trace = 'emission') e USING ({join_keys})))"""


TRACES_CTE = (
    f"{STEPS_CTE}, {build_vehicle_join_ctes('steps', 'run_id, timestamp, vehicle_id')}"
)

INGEST_FIRST_READINGS = f"""
WITH {TRACES_CTE}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY first_place) AS reading_no, {TELEMETRY_COLUMNS_SQL}
FROM vehicles WHERE complete QUALIFY reading_no <= 100
"""

INGEST_COUNT = f"WITH {TRACES_CTE} SELECT run_id, count(*) AS published FROM vehicles WHERE complete GROUP BY ALL"
