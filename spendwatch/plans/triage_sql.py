"""DuckDB SQL reference queries for the triage jobs."""

from spendwatch.plans.inputs_sql import SUMMARY_AGGREGATES, floor_time, utc_date

_TRANSACTIONS = """(
    SELECT user_id, event_time, amount, max(abs(z_score)) AS abs_z FROM anomalies GROUP BY ALL
)"""
_TOTALS = (
    "count(*) AS transaction_count, sum(amount) AS amount_sum, max(abs_z) AS max_abs_z"
)

ROLLING_SUMMARY = f"""
SELECT {floor_time("event_time", 60)} + to_minutes(later) AS as_of, {SUMMARY_AGGREGATES}
FROM (SELECT *, unnest(range(1, 61)) AS later FROM anomalies) GROUP BY 1
"""

MOST_FLAGGED_USERS = f"""
SELECT utc_date,
    row_number() OVER (PARTITION BY utc_date
                       ORDER BY transaction_count DESC, max_abs_z DESC, user_id)::INT AS user_rank,
    user_id, transaction_count, amount_sum, max_abs_z
FROM (
    SELECT {utc_date("event_time")} AS utc_date, user_id, {_TOTALS}
    FROM {_TRANSACTIONS} GROUP BY 1, 2
) QUALIFY user_rank <= 10
"""

EPISODES = f"""
WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                                    + INTERVAL 5 MINUTES, true) AS opens
    FROM {_TRANSACTIONS}
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS episode FROM marked
)
SELECT user_id, min(event_time) AS episode_start, max(event_time) AS episode_end, {_TOTALS}
FROM numbered GROUP BY user_id, episode
"""

FLAGS_BY_DATE_AND_LOCATION = f"""
SELECT CASE grouping(utc_date, location) WHEN 0 THEN 'location' WHEN 1 THEN 'date' ELSE 'total' END
        AS rollup_level,
    utc_date, location, count(*) AS anomaly_count, count(DISTINCT a.user_id) AS distinct_users,
    count(*) FILTER (location <> home_location) AS away_count,
    count(*) FILTER (a.device_id <> p.device_id) AS other_device_count,
    count(*) FILTER (p.user_id IS NULL) AS no_profile_count
FROM (SELECT *, {utc_date("event_time")} AS utc_date FROM anomalies) a
LEFT JOIN user_profiles p ON p.user_id = a.user_id
GROUP BY ROLLUP (utc_date, location)
"""
