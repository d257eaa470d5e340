"""Shared DuckDB SQL fragments for the jobs' reference queries.

The queries favour readability over speed. They run on raw rows, without the jobs' pane and block
pre-aggregation or merged summaries, so the two implementations can be cross-checked.
"""

PANE_MICROS = 10_000_000
NOW = "TIMESTAMPTZ '2024-03-10 23:30:00+00'"
HOLDOUT_START = "TIMESTAMPTZ '2024-02-29 00:00:00+00'"

ANOMALY_COLUMNS = "event_time, user_id, amount, z_score, window_mean, window_stddev, location, device_id"
METRIC_COLUMNS = (
    "window_start, window_end, user_id, event_count::BIGINT AS event_count,"
    " mean_amount, stddev_amount, max_amount"
)


def interval_index(time_col: str, seconds: int) -> str:
    """Build SQL for the index of the epoch-aligned interval containing ``time_col``."""
    interval_micros = seconds * 1_000_000
    return f"(epoch_us({time_col}) // {interval_micros} - (epoch_us({time_col}) % {interval_micros} < 0)::INT)"


def floor_time(time_col: str, seconds: int) -> str:
    return (
        f"make_timestamptz({interval_index(time_col, seconds)} * {seconds * 1_000_000})"
    )


def utc_date(time_col: str) -> str:
    return f"(DATE '1970-01-01' + {interval_index(time_col, 86_400)}::INT)"


def sample_stddev(value: str = "amount", over: str = "") -> str:
    """Build SQL for sample standard deviation: null for one value, exactly 0 for equal values."""
    return f"""CASE WHEN count({value}) {over} < 2 THEN NULL
                    WHEN min({value}) {over} = max({value}) {over} THEN 0
                    ELSE stddev_samp({value}) {over} END"""


def z_score(mean: str = "window_mean", stddev: str = "window_stddev") -> str:
    return f"""CASE WHEN {stddev} > 0 THEN (amount - {mean}) / {stddev}
                    WHEN {mean} IS NOT NULL THEN 0 END"""


def is_flagged(score: str = "z_score", threshold: str = "3") -> str:
    return f"coalesce(abs({score}) > {threshold} AND NOT isnan({score}), false)"


STATISTICS = f"""count(*) AS event_count, avg(amount) AS mean_amount,
    {sample_stddev()} AS stddev_amount, max(amount) AS max_amount"""

EVENTS = f"""(
    SELECT *, {interval_index("event_time", 10)} AS pane FROM transactions
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(amount)
)"""

DECODED_MESSAGES = r"""(
    WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_messages),
    objects AS (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts
    ),
    fields AS (
        SELECT partition_id, msg_offset, broker_time, msg_value, body IS NOT NULL AS is_object,
            body ->> '$.user_id' AS user_id,
            body ->> '$.timestamp' AS timestamp_text,
            CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN try_cast(body ->> '$.amount' AS DOUBLE) END AS amount,
            body ->> '$.location' AS location,
            body ->> '$.device_id' AS device_id,
            CASE WHEN json_type(body, '$.injected_anomaly') = 'BOOLEAN'
                 THEN try_cast(body ->> '$.injected_anomaly' AS BOOLEAN) END AS injected_anomaly
        FROM objects
    )
    SELECT *, try_cast(CASE
        WHEN NOT regexp_full_match(
            timestamp_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
        ) THEN NULL
        WHEN regexp_matches(timestamp_text, 'T.*[Z+-]') THEN timestamp_text
        ELSE timestamp_text || 'Z' END AS TIMESTAMPTZ) AS event_time
    FROM fields
)"""

TOPIC_EVENTS = f"""(
    SELECT *, {interval_index("event_time", 10)} AS pane FROM {DECODED_MESSAGES}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(amount)
)"""

_REVISION_ORDER = "event_count DESC, m.inserted_at DESC, mean_amount DESC, stddev_amount DESC NULLS LAST"
BASELINE_ORDER = f"window_end DESC, {_REVISION_ORDER}"

CURRENT_REVISIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY user_id, window_start, window_end) AS revision_count
    FROM window_metrics m
    QUALIFY row_number() OVER (PARTITION BY user_id, window_start, window_end
                               ORDER BY {_REVISION_ORDER}, max_amount DESC NULLS LAST) = 1
)"""

CURRENT_BASELINES = f"""(
    SELECT * FROM window_metrics m
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {BASELINE_ORDER}) = 1
)"""

NEWEST_WINDOW_ROWS = """(
    SELECT * FROM window_metrics QUALIFY window_end = max(window_end) OVER (PARTITION BY user_id)
)"""

SUMMARY_AGGREGATES = """count(z_score) AS total_anomalies, count(DISTINCT user_id) AS distinct_users,
    avg(z_score) AS avg_z_score, max(z_score) AS max_z_score"""


def explode_windows(events: str) -> str:
    """Build a subquery that explodes each event into its 30 sliding windows."""
    return f"""(
        SELECT *, make_timestamptz((pane - age) * {PANE_MICROS}) AS window_start,
                  make_timestamptz((pane - age + 30) * {PANE_MICROS}) AS window_end
        FROM (SELECT *, unnest(range(30)) AS age FROM {events})
    )"""


def assign_batches(events: str, arrival_col: str, seconds: int) -> str:
    """Build a subquery that adds ``batch_start`` and the maximum event time of earlier batches."""
    batched = (
        f"(SELECT *, {floor_time(arrival_col, seconds)} AS batch_start FROM {events})"
    )
    return f"""(
        SELECT * FROM {batched} JOIN (
            SELECT batch_start, max(max(event_time)) OVER (
                ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
            FROM {batched} GROUP BY batch_start
        ) USING (batch_start)
    )"""


# Baseline policies, as window frames over a user's events.
NEWEST_WINDOW = "ORDER BY pane GROUPS BETWEEN 1 PRECEDING AND 1 PRECEDING"
OWN_PANE = "ORDER BY pane RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
CLOSED_WINDOW = "ORDER BY pane RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING"
TUMBLING_WINDOW = f"ORDER BY {interval_index('event_time', 300)} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
TRAILING_WINDOW = (
    "ORDER BY epoch_us(event_time) RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING"
)


def with_z_score(frame: str, events: str = EVENTS, extra: str = "") -> str:
    """Build a subquery that adds baseline statistics and ``z_score`` to each event.

    Expressions in ``extra`` may reference the named window ``baseline``.
    """
    return f"""(
        SELECT *, {z_score()} AS z_score FROM (
            SELECT *, count(amount) OVER baseline AS baseline_count,
                avg(amount) OVER baseline AS window_mean,
                {sample_stddev(over="OVER baseline")} AS window_stddev, {extra}
            FROM {events} WINDOW baseline AS (PARTITION BY user_id {frame})
        )
    )"""


def with_named_scores(**frames: str) -> str:
    """Build a subquery that adds one z-score column per named window frame to the events."""
    scores = ", ".join(
        f"{z_score(f'avg(amount) OVER w_{name}', sample_stddev(over=f'OVER w_{name}'))} AS {name}"
        for name in frames
    )
    windows = ", ".join(
        f"w_{name} AS (PARTITION BY user_id {frame})" for name, frame in frames.items()
    )
    return f"(SELECT *, {scores} FROM {EVENTS} WINDOW {windows})"


def pool_statistics(partial_aggregates: str, keys: str, extra: str = "") -> str:
    """Build a query that merges partial aggregates into pooled statistics, grouped by ``keys``."""
    return f"""
    SELECT {keys}, sum(n)::BIGINT AS event_count, any_value(overall) AS mean_amount,
        CASE WHEN sum(n) < 2 THEN NULL
             WHEN max(mean) - min(mean) = 0 AND max(sd) = 0 THEN 0
             ELSE sqrt(sum((n - 1) * sd * sd + n * (mean - overall) ** 2) / (sum(n) - 1))
        END AS stddev_amount,
        max(top) AS max_amount, {extra}
    FROM (
        SELECT * RENAME (event_count AS n, mean_amount AS mean, max_amount AS top),
            coalesce(stddev_amount, 0) AS sd,
            sum(event_count * mean_amount) OVER pool / sum(event_count) OVER pool AS overall
        FROM {partial_aggregates} WINDOW pool AS (PARTITION BY {keys})
    ) GROUP BY {keys}"""
