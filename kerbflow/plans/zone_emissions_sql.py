"""DuckDB reference queries for :mod:`kerbflow.plans.zone_emissions`."""

from kerbflow.plans.shared_sql import LANDMARK_MATCHES_CTE, expand_template, window
from kerbflow.schemas import POLLUTANTS

_UNNEST_POLLUTANT_NAMES = (
    f"""unnest([{expand_template("'#'", POLLUTANTS)}]) AS pollutant"""
)
_UNPIVOT_POLLUTANTS = (
    f"{_UNNEST_POLLUTANT_NAMES}, unnest([{', '.join(POLLUTANTS)}]) AS amount"
)
_WEIGHTED_METRICS = ["speed", "co2", "noise"]

ZONE_EMISSION_SHARES = f"""
WITH {LANDMARK_MATCHES_CTE},
city AS (
    SELECT pollutant, sum(amount) AS city_total,
           avg(amount) FILTER (reading_id NOT IN (SELECT reading_id FROM matched)) AS outside_mean
    FROM (SELECT *, {_UNPIVOT_POLLUTANTS} FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL) GROUP BY ALL)
SELECT landmark, pollutant, count(amount) AS value_count, coalesce(sum(amount), 0) AS total,
       total / nullif(max(city_total), 0) AS city_share, avg(amount) / nullif(max(outside_mean), 0) AS outside_ratio
FROM (SELECT landmark, {_UNNEST_POLLUTANT_NAMES} FROM landmarks)
LEFT JOIN (SELECT landmark, {_UNPIVOT_POLLUTANTS} FROM matched) USING (landmark, pollutant)
LEFT JOIN city USING (pollutant) GROUP BY landmark, pollutant
"""

ZONE_VEHICLE_WEIGHTED_MEANS = f"""
WITH {LANDMARK_MATCHES_CTE},
used AS (SELECT *, {window(60)} AS window_start FROM matched WHERE sim_time IS NOT NULL AND vehicle_id IS NOT NULL),
vehicles AS (SELECT window_start, landmark, vehicle_id, {expand_template("avg(#) AS #", _WEIGHTED_METRICS)} FROM used GROUP BY ALL)
FROM (SELECT window_start, landmark, count(DISTINCT vehicle_id) AS vehicle_count, {expand_template("avg(#) AS avg_#", _WEIGHTED_METRICS)}
      FROM used GROUP BY ALL)
JOIN (SELECT window_start, landmark, {expand_template("avg(#) AS vehicle_avg_#", _WEIGHTED_METRICS)} FROM vehicles GROUP BY ALL)
USING (window_start, landmark)
"""

ZONE_NOISE_LEVELS = f"""
WITH {LANDMARK_MATCHES_CTE}
SELECT {window(900)} AS window_start, landmark, count(*) AS reading_count,
       10 * log10(avg(10 ** (noise / 10))) AS energy_mean, quantile_cont(noise, 0.1) AS p10,
       quantile_cont(noise, 0.5) AS p50, quantile_cont(noise, 0.9) AS p90, max(noise) AS max_noise
FROM matched WHERE sim_time IS NOT NULL AND noise IS NOT NULL GROUP BY ALL
"""

ZONE_TOP_EMITTERS = f"""
WITH {LANDMARK_MATCHES_CTE},
vehicles AS (
    SELECT landmark, vehicle_id, sum(co2) AS total_co2, count(*) AS reading_count
    FROM matched WHERE vehicle_id IS NOT NULL AND co2 IS NOT NULL GROUP BY ALL)
SELECT landmark,
       (row_number() OVER (PARTITION BY landmark ORDER BY round(total_co2, 4) DESC, vehicle_id))::INT AS rank_no,
       vehicle_id, total_co2, reading_count,
       total_co2 / nullif(sum(total_co2) OVER (PARTITION BY landmark), 0) AS landmark_share
FROM vehicles QUALIFY rank_no <= 10
"""

ZONE_EMISSION_SPIKES = f"""
WITH {LANDMARK_MATCHES_CTE},
amounts AS (SELECT landmark, sim_time, {_UNPIVOT_POLLUTANTS} FROM matched),
minutes AS (
    SELECT landmark, {window(60)} AS window_start, pollutant, avg(amount) AS window_mean FROM amounts GROUP BY ALL),
compared AS (
    SELECT minutes.*, avg(amount) AS baseline_mean FROM minutes JOIN amounts USING (landmark, pollutant)
    WHERE sim_time >= window_start - 600 AND sim_time < window_start GROUP BY ALL)
SELECT *, window_mean / baseline_mean AS spike_ratio
FROM compared WHERE baseline_mean > 0 AND round(spike_ratio, 9) > 1.5
"""
