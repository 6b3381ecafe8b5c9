"""DuckDB reference queries for the closed-form models in :mod:`kerbflow.plans.models`."""

from kerbflow.plans.shared_sql import CLEAN_CTE

ABNORMAL_EMITTERS = f"""
WITH {CLEAN_CTE},
used AS (FROM clean WHERE vehicle_id IS NOT NULL AND co2 IS NOT NULL AND nox IS NOT NULL)
SELECT vehicle_id, count(*) AS reading_count, sum(nox) AS total_nox,
       sum(co2) * slope AS expected_nox, total_nox / expected_nox AS excess_ratio
FROM used, (SELECT sum(co2 * nox) / nullif(sum(co2 * co2), 0) AS slope FROM used)
GROUP BY vehicle_id, slope HAVING expected_nox > 0 AND excess_ratio > 2
"""

NOISE_IMPUTATION = f"""
WITH {CLEAN_CTE},
once AS (SELECT DISTINCT * FROM clean),
moments AS (
    SELECT avg(speed) AS mean_speed, avg(co2) AS mean_co2, avg(noise) AS mean_noise,
           var_pop(speed) AS ss, var_pop(co2) AS cc, covar_pop(speed, co2) AS sc,
           covar_pop(speed, noise) AS sn, covar_pop(co2, noise) AS cn
    FROM once WHERE speed + co2 + noise IS NOT NULL)
SELECT reading_id, vehicle_id, sim_time,
       mean_noise + ((speed - mean_speed) * (sn * cc - cn * sc) + (co2 - mean_co2) * (cn * ss - sn * sc))
           / nullif(ss * cc - sc * sc, 0) AS imputed_noise
FROM once, moments WHERE noise IS NULL
"""
