"""DuckDB reference queries for the evaluation jobs."""

from spendwatch.plans import inputs_sql as sql
from spendwatch.plans.inputs_sql import is_flagged, with_z_score, with_named_scores

_CONFUSION_COUNTS = """
    count(*) FILTER (flag AND injected_anomaly) AS tp,
    count(*) FILTER (flag AND NOT injected_anomaly) AS fp,
    count(*) FILTER (NOT flag AND injected_anomaly) AS fn,
    count(*) FILTER (NOT flag AND NOT injected_anomaly) AS tn"""
_QUALITY_METRICS = f"""{_CONFUSION_COUNTS},
    tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score"""


def _with_placeholder_row(events: str) -> str:
    """Append an all-null row so every candidate gets a result row, without affecting the counts."""
    return f"(FROM {events} UNION ALL BY NAME SELECT NULL::BOOLEAN AS injected_anomaly)"


_CLOSED_WINDOW_SCORES = _with_placeholder_row(with_z_score(sql.CLOSED_WINDOW))
_ALL_POLICY_SCORES = _with_placeholder_row(
    with_named_scores(
        newest=sql.NEWEST_WINDOW, closed=sql.CLOSED_WINDOW, tumbling=sql.TUMBLING_WINDOW
    )
)
_THRESHOLDS = "[2, 2.5, 3, 4, 5, 7.5, 10, 20, 50]::DOUBLE[]"

NEWEST_WINDOW_QUALITY = f"""
SELECT {_QUALITY_METRICS} FROM (SELECT *, {is_flagged()} AS flag FROM {with_z_score(sql.NEWEST_WINDOW)})
"""

QUALITY_BY_THRESHOLD = f"""
SELECT threshold, {_QUALITY_METRICS} FROM (
    SELECT *, {is_flagged(threshold="threshold")} AS flag
    FROM (SELECT *, unnest({_THRESHOLDS}) AS threshold FROM {_CLOSED_WINDOW_SCORES})
) GROUP BY threshold
"""

_DETECTOR_PREDICTIONS = f"""(
    SELECT user_id, injected_anomaly,
        unnest(['newest_window', 'closed_window', 'tumbling_window', 'fixed_amount']) AS detector,
        unnest([{is_flagged("newest")}, {is_flagged("closed")}, {is_flagged("tumbling")},
                amount > 500]) AS flag
    FROM {_ALL_POLICY_SCORES}
)"""

QUALITY_BY_DETECTOR = f"SELECT detector, {_QUALITY_METRICS} FROM {_DETECTOR_PREDICTIONS} GROUP BY detector"

QUALITY_BY_SPENDING_LEVEL = f"""
SELECT detector,
    CASE WHEN mu IS NULL THEN 'unknown' WHEN exp(mu) < 20 THEN 'low'
         WHEN exp(mu) < 100 THEN 'middle' ELSE 'high' END AS spending_level, {_QUALITY_METRICS}
FROM {_DETECTOR_PREDICTIONS} LEFT JOIN user_profiles USING (user_id)
WHERE user_id IS NOT NULL AND detector IN ('closed_window', 'fixed_amount') GROUP BY 1, 2
"""


def _window_quality_sql(seconds: int) -> str:
    frame = f"ORDER BY pane RANGE BETWEEN {seconds // 10} PRECEDING AND 1 PRECEDING"
    return f"""
    SELECT {seconds} AS window_seconds, count(z_score) AS scored_count, {_QUALITY_METRICS}
    FROM (SELECT *, {is_flagged()} AS flag FROM {with_z_score(frame)})
    """


QUALITY_BY_WINDOW_LENGTH = "UNION ALL".join(
    map(_window_quality_sql, (10, 60, 300, 900, 3600))
)

QUALITY_BY_BASELINE_SIZE = f"""
SELECT size AS min_baseline_count, count(*) FILTER (enough) AS scored_count, {_QUALITY_METRICS} FROM (
    SELECT *, baseline_count >= size AS enough, enough AND {is_flagged()} AS flag
    FROM (SELECT *, unnest([2, 3, 5, 10, 20, 50]) AS size FROM {_CLOSED_WINDOW_SCORES})
) GROUP BY size
"""

PRECISION_RECALL_CURVE = f"""
WITH levels AS (
    SELECT round(coalesce(abs(z_score), 0), 3) AS score_level,
        count(*) FILTER (injected_anomaly) AS outliers,
        count(*) FILTER (NOT injected_anomaly) AS normal
    FROM {_CLOSED_WINDOW_SCORES} WHERE injected_anomaly IS NOT NULL GROUP BY 1
),
running AS (
    SELECT score_level, sum(outliers) OVER above::BIGINT AS tp, sum(normal) OVER above::BIGINT AS fp
    FROM levels WINDOW above AS (ORDER BY score_level DESC)
)
SELECT *, tp / (tp + fp) AS precision_score, tp / nullif(max(tp) OVER (), 0) AS recall_score,
       fp / nullif(max(fp) OVER (), 0) AS false_alarm_rate
FROM running
"""

MISSED_OUTLIERS = f"""
SELECT user_id, event_time, amount, baseline_count, z_score,
    CASE WHEN baseline_count = 0 THEN 'no_baseline'
         WHEN coalesce(window_stddev, 0) = 0 THEN 'flat_baseline'
         WHEN masked THEN 'masked' ELSE 'too_small' END AS cause
FROM {with_z_score(sql.CLOSED_WINDOW, extra="bool_or(injected_anomaly) OVER baseline AS masked")}
WHERE injected_anomaly AND NOT {is_flagged()}
"""

TUNED_THRESHOLD = f"""
WITH tried AS (
    SELECT injected_anomaly, z_score, unnest(range(2, 201))::INT AS threshold,
           CASE WHEN event_time < {sql.HOLDOUT_START} THEN 'train' ELSE 'test' END AS data_split
    FROM {_CLOSED_WINDOW_SCORES}
    UNION ALL BY NAME SELECT 'train' AS data_split, unnest(range(2, 201))::INT AS threshold
    UNION ALL BY NAME SELECT 'test' AS data_split, unnest(range(2, 201))::INT AS threshold
),
results AS (
    SELECT data_split, threshold, {_CONFUSION_COUNTS},
           CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_score
    FROM (SELECT *, {is_flagged(threshold="threshold")} AS flag FROM tried) GROUP BY 1, 2
)
SELECT 'default' AS setting, * FROM results WHERE threshold = 3
UNION ALL
SELECT 'tuned', * FROM results WHERE threshold = (
    SELECT threshold FROM results WHERE data_split = 'train'
    ORDER BY f1_score DESC, threshold LIMIT 1
)
"""
