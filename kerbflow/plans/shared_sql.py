"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are naive reference implementations: they cross join readings with zones and process each
track in a single window. They are suitable for test data only and share no logic with the Spark jobs.
"""

from kerbflow.schemas import MEAN_COLUMNS, METRICS, TELEMETRY_FIELDS, TEXT_FIELDS

NUMERIC_FIELDS = [name for name in TELEMETRY_FIELDS if name not in TEXT_FIELDS]


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``#``, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def window(size_s: int, time_expr: str = "sim_time") -> str:
    return f"CAST(floor({time_expr} / {size_s}) * {size_s} AS BIGINT)"


def format_utc_timestamp(seconds: str) -> str:
    return f"strftime(make_timestamp(({seconds}) * 1000000), '%Y-%m-%d %H:%M:%S')"


def distance(
    lat1: str = "latitude",
    lon1: str = "longitude",
    lat2: str = "lat",
    lon2: str = "lon",
) -> str:
    haversine = (
        f"abs(sin(radians({lat2} - {lat1}) / 2) ** 2"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)"
    )
    return f"2 * 6371000 * asin(sqrt(CASE WHEN {haversine} > 1 THEN 1 ELSE {haversine} END))"


def near_landmark() -> str:
    return f"{distance()} <= 200"


def coordinates_in_range(lat: str = "latitude", lon: str = "longitude") -> str:
    return f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180"


def parse_json_payloads(table: str) -> str:
    """Build a subquery that adds a ``doc`` column: the payload if it is a JSON object, otherwise null."""
    is_object = "CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END"
    return f"(SELECT *, CASE WHEN {is_object} THEN payload END AS doc FROM {table})"


IS_JSON_NUMBER = "IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
LENIENT_JSON_NUMBER = finite_or_null("TRY_CAST(doc ->> '#' AS DOUBLE)")
STRICT_JSON_NUMBER = (
    f"CASE WHEN json_type(doc, '#') {IS_JSON_NUMBER} THEN {LENIENT_JSON_NUMBER} END"
)

MEAN_AGGREGATES = expand_template("avg(#) AS avg_#", METRICS)
METRIC_AGGREGATES = f"count(DISTINCT vehicle_id) AS vehicle_count, {MEAN_AGGREGATES}"

CLEAN_CTE = f"""
clean AS (SELECT * REPLACE ({expand_template(finite_or_null("#") + " AS #", ["sim_time", *NUMERIC_FIELDS[1:]])}) FROM readings)"""

LANDMARK_MATCHES_CTE = f"""{CLEAN_CTE},
matched AS (SELECT *, {distance()} AS distance FROM clean JOIN landmarks ON {near_landmark()})"""

DECODED_CTE = f"""
decoded AS (
    SELECT *, {expand_template("doc ->> '#' AS #", TEXT_FIELDS)}, {expand_template(STRICT_JSON_NUMBER + " AS #", NUMERIC_FIELDS)}
    FROM {parse_json_payloads("telemetry_messages")})"""

GEOLOCATED_CTE = f"""{DECODED_CTE},
placed AS (
    SELECT *, timestamp AS sim_time FROM decoded
    WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)"""

VALID_CTE = f"""
valid AS (
    SELECT * FROM (
        SELECT *, {expand_template("doc ->> '#' AS #", TEXT_FIELDS)}, {expand_template(LENIENT_JSON_NUMBER + " AS #", NUMERIC_FIELDS)}
        FROM {parse_json_payloads("telemetry_messages")})
    WHERE {expand_template("# IS NOT NULL", NUMERIC_FIELDS, " AND ")} AND {expand_template("json_exists(doc, '#')", TEXT_FIELDS, " AND ")})"""

RESULTS_CTE = f"""
results AS (
    SELECT * FROM (
        SELECT msg_offset, doc, {expand_template("doc ->> '#' AS #", ["processor", "location", "window_start", "window_end"])},
               CASE WHEN json_type(doc, 'vehicle_count') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> 'vehicle_count' AS BIGINT) END AS vehicle_count,
               {expand_template(STRICT_JSON_NUMBER + " AS #", MEAN_COLUMNS)}
        FROM {parse_json_payloads("result_messages")})
    WHERE processor IS NOT NULL AND location IS NOT NULL)"""

TRACK_WINDOW_SPEC = "(PARTITION BY vehicle_id ORDER BY sim_time)"


def track(*required_columns: str) -> str:
    """Build CTEs of deduplicated track points, each with its previous point (``before``) and the time ``gap`` to it.

    Must follow ``CLEAN_CTE`` in the ``WITH`` clause.
    """
    return f"""
points AS (
    SELECT * FROM clean WHERE {expand_template("# IS NOT NULL", ["vehicle_id", "sim_time", *required_columns], " AND ")}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, sim_time ORDER BY reading_id DESC) = 1),
track AS (
    SELECT *, lag(points) OVER {TRACK_WINDOW_SPEC} AS before, sim_time - lag(sim_time) OVER {TRACK_WINDOW_SPEC} AS gap
    FROM points)"""
