"""DuckDB reference queries for :mod:`kerbflow.plans.result_reports`."""

from kerbflow.plans.shared_sql import IS_JSON_NUMBER, RESULTS_CTE, expand_template
from kerbflow.schemas import MEAN_COLUMNS

_METRIC_COLUMNS = f"vehicle_count, {', '.join(MEAN_COLUMNS)}"
_VALUE_COLUMNS = f"window_start, window_end, {_METRIC_COLUMNS}"
_MISMATCH_TEMPLATE = "if(abs(s.# - f.#) > 1e-6 * greatest(abs(s.#), abs(f.#)), 1, 0)"
_EPOCH_MILLIS_TEMPLATE = """CASE WHEN regexp_full_match(#, '-?[0-9]+') THEN TRY_CAST(# AS BIGINT)
                  ELSE epoch_ms(try_strptime(#, '%Y-%m-%d %H:%M:%S')) END AS #"""

_LATEST_CTE = f"""{RESULTS_CTE},
latest AS (
    SELECT *, min(msg_offset) OVER pair AS first_offset FROM results
    WINDOW pair AS (PARTITION BY processor, location) QUALIFY msg_offset = max(msg_offset) OVER pair)"""

_HISTORY_CTE = f"""{RESULTS_CTE},
dated AS (SELECT * REPLACE ({expand_template(_EPOCH_MILLIS_TEMPLATE, ["window_start", "window_end"])}) FROM results),
history AS (
    SELECT *, count(*) OVER same AS deliveries FROM dated WHERE window_start IS NOT NULL AND window_end IS NOT NULL
    WINDOW same AS (PARTITION BY processor, location, window_start, window_end)
    QUALIFY msg_offset = max(msg_offset) OVER same)"""

TYPED_RESULTS = f"WITH {RESULTS_CTE} SELECT msg_offset, processor, location, {_VALUE_COLUMNS} FROM results"

RESULT_SUMMARY_LINES = f"""
WITH {RESULTS_CTE}
SELECT msg_offset, concat_ws(' | ', '[' || upper(processor) || '] ' || location,
    CASE WHEN json_type(doc, 'vehicle_count') {IS_JSON_NUMBER} THEN 'vehicles=' || (doc ->> 'vehicle_count') END,
    printf('speed=%.2f', avg_speed), printf('CO2=%.2f', avg_co2)) AS line
FROM results
"""

CURRENT_RESULTS = f"WITH {_LATEST_CTE} SELECT processor, location, msg_offset, first_offset, {_VALUE_COLUMNS} FROM latest"

LANDMARK_MARKERS = f"""
WITH {_LATEST_CTE}
SELECT location, lat, lon, location AS tooltip, '<h4>' || location || '</h4>' || string_agg(concat(
    '<b>', upper(processor), '</b><br>Window: ', window_start, ' - ', window_end,
    '<br>Vehicles: ', doc ->> 'vehicle_count', '<br>',
    printf('Avg speed: %.2f<br>', avg_speed), printf('CO2: %.2f<br>', avg_co2), printf('CO: %.2f<br>', avg_co),
    printf('HC: %.2f<br>', avg_hc), printf('NOx: %.2f<br>', avg_nox), printf('PMx: %.2f<br>', avg_pmx),
    printf('Noise: %.2f<br>', avg_noise), '<hr>'), '' ORDER BY first_offset) AS popup
FROM latest JOIN landmarks ON location = landmark GROUP BY location, lat, lon
"""

LOCATED_LATEST_RESULTS = f"""
WITH {_LATEST_CTE}
SELECT processor, location, lat, lon, msg_offset, {_VALUE_COLUMNS} FROM latest JOIN geofences ON location = geofence
"""

RESULT_HISTORY = f"""
WITH {_HISTORY_CTE}
SELECT processor, location, window_start, window_end, deliveries, msg_offset, {_METRIC_COLUMNS} FROM history
"""

PROCESSOR_AGREEMENT = f"""
WITH {_HISTORY_CTE}
SELECT location, window_start, window_end,
       CASE WHEN s.processor <> f.processor THEN 'both' ELSE coalesce(s.processor, f.processor) END AS reported_by,
       s.vehicle_count AS estimated_count, f.vehicle_count AS exact_count, estimated_count - exact_count AS count_error,
       {expand_template("CAST(s.# + f.# IS NOT NULL AS INT)", MEAN_COLUMNS, " + ")} AS metrics_compared,
       {expand_template(_MISMATCH_TEMPLATE, MEAN_COLUMNS, " + ")} AS metrics_differing
FROM (FROM history WHERE processor = 'spark') s
FULL JOIN (FROM history WHERE processor = 'flink') f USING (location, window_start, window_end)
"""

STALE_RESULTS = f"""
WITH {_HISTORY_CTE}
SELECT processor, location, msg_offset, window_end AS shown_end, max(window_end) OVER pair AS newest_end,
       newest_end - shown_end AS behind_ms
FROM dated WINDOW pair AS (PARTITION BY processor, location)
QUALIFY msg_offset = max(msg_offset) OVER pair AND behind_ms > 0
"""
