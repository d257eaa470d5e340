"""DuckDB reference queries for the profile-fitting jobs."""

from spendwatch.plans.inputs_sql import EVENTS, HOLDOUT_START

_FIT = """avg(ln(amount)) AS fitted_mu,
    CASE WHEN min(amount) = max(amount) THEN 0 ELSE stddev_pop(ln(amount)) END AS fitted_sigma"""

FITTED_PROFILES = f"""
SELECT user_id, event_count, fitted_mu, fitted_sigma, fitted_mu - mu AS mu_shift
FROM (
    SELECT user_id, count(*) AS event_count, {_FIT} FROM {EVENTS}
    WHERE amount > 0 AND injected_anomaly IS NOT TRUE GROUP BY user_id
) LEFT JOIN user_profiles USING (user_id)
"""

PROFILE_FLAGS = f"""
WITH positive AS MATERIALIZED (SELECT * FROM {EVENTS} WHERE amount > 0),
training AS (SELECT * FROM positive WHERE event_time < {HOLDOUT_START}),
later AS (SELECT * FROM positive WHERE event_time >= {HOLDOUT_START}),
own AS (SELECT user_id, {_FIT} FROM training GROUP BY user_id HAVING fitted_sigma > 0),
everyone AS (SELECT {_FIT} FROM training HAVING fitted_sigma > 0),
matched AS (
    SELECT user_id, event_time, amount, 'user' AS model_scope, fitted_mu, fitted_sigma
    FROM later JOIN own USING (user_id)
    UNION ALL
    SELECT user_id, event_time, amount, 'global',
           (SELECT fitted_mu FROM everyone), (SELECT fitted_sigma FROM everyone)
    FROM later ANTI JOIN own USING (user_id)
)
SELECT *, (ln(amount) - fitted_mu) / fitted_sigma AS z_score FROM matched WHERE abs(z_score) > 3
"""
