"""DuckDB reference queries for :mod:`kerbflow.plans.topic_reports`."""

from kerbflow.plans.shared_sql import (
    DECODED_CTE,
    IS_JSON_NUMBER,
    GEOLOCATED_CTE,
    VALID_CTE,
    expand_template,
    finite_or_null,
    parse_json_payloads,
    window,
)
from kerbflow.schemas import TELEMETRY_FIELDS

_COLUMNS = f"topic_partition, msg_offset, {', '.join(TELEMETRY_FIELDS)}"
_FIELD_NAMES_ARRAY = f"""[{expand_template("'#'", TELEMETRY_FIELDS)}]"""
_FIELD_NUMBER = finite_or_null("TRY_CAST(doc ->> field_name AS DOUBLE)")

TELEMETRY_DECODE = f"WITH {DECODED_CTE} SELECT {_COLUMNS} FROM decoded"

VALID_TELEMETRY = f"WITH {VALID_CTE} SELECT {_COLUMNS} FROM valid"

TELEMETRY_REJECTS = f"""
WITH checks AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                   WHEN NOT json_exists(doc, field_name) THEN 'missing'
                   WHEN field_name IN ('vehicle_id', 'lane') THEN NULL
                   WHEN json_type(doc, field_name) = 'NULL' THEN 'null_value'
                   WHEN {_FIELD_NUMBER} IS NULL THEN 'not_numeric' END AS reason
    FROM (SELECT *, unnest({_FIELD_NAMES_ARRAY}) AS field_name FROM {parse_json_payloads("telemetry_messages")}))
SELECT topic_partition, msg_offset, reason, CASE WHEN doc IS NOT NULL THEN field_name END AS field_name, payload
FROM checks WHERE reason IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic_partition, msg_offset ORDER BY list_position({_FIELD_NAMES_ARRAY}, checks.field_name)) = 1
"""

LATE_MESSAGES = f"""
WITH {GEOLOCATED_CTE}
SELECT topic_partition, msg_offset, vehicle_id, timestamp, {window(60)} + 60 AS window_end,
       max(timestamp) OVER earlier - 10 AS watermark
FROM placed
WINDOW earlier AS (PARTITION BY topic_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY window_end <= watermark
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {GEOLOCATED_CTE},
followed AS (
    SELECT {window(60)} + 60 AS window_end,
           max(timestamp) OVER (
               ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
    FROM placed)
SELECT delay_s, count(window_end) AS reading_count, count(*) FILTER (window_end <= progress - delay_s) AS lost_count,
       lost_count / nullif(reading_count, 0) AS lost_share
FROM (SELECT unnest([0, 10, 30, 60, 120, 300]) AS delay_s) LEFT JOIN followed ON true GROUP BY delay_s
"""

TOPIC_THROUGHPUT = f"""
WITH arrivals AS (
    SELECT *, {window(60, "epoch(arrived_at)")} AS minute_start,
           count(*) OVER (PARTITION BY topic_partition, floor(epoch(arrived_at))) AS in_second,
           count(*) OVER (PARTITION BY floor(epoch(arrived_at) / 60)) AS in_minute
    FROM telemetry_messages)
SELECT topic_partition, minute_start, count(*) AS message_count,
       CAST(coalesce(sum(strlen(payload)), 0) AS BIGINT) AS payload_bytes,
       max(in_second) AS peak_per_second, count(*) / max(in_minute) AS partition_share
FROM arrivals GROUP BY ALL
"""

TELEMETRY_FIELD_PROFILE = f"""
WITH objects AS (FROM {parse_json_payloads("telemetry_messages")} WHERE doc IS NOT NULL),
fields AS (
    SELECT field_name, json_type(doc, field_name) AS kind,
           CASE WHEN kind {IS_JSON_NUMBER} THEN {_FIELD_NUMBER} END AS number
    FROM (SELECT doc, unnest(json_keys(doc)) AS field_name FROM objects))
SELECT field_name, list_contains({_FIELD_NAMES_ARRAY}, field_name) AS expected,
       count(*) FILTER (kind {IS_JSON_NUMBER}) AS number_count, count(*) FILTER (kind = 'VARCHAR') AS text_count,
       count(*) FILTER (kind = 'NULL') AS null_count, count(*) - number_count - text_count - null_count AS other_count,
       (SELECT count(*) FROM objects) - count(*) AS missing_count, min(number) AS min_value, max(number) AS max_value
FROM fields GROUP BY field_name
"""
