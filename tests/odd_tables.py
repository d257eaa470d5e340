"""Generate a small synthetic dataset with a high proportion of edge-case values."""

import json
import math
from datetime import timedelta, timezone
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from spendwatch import schemas
from spendwatch.plans.defaults import HOLDOUT_START, NOW
from tests.builders import (
    DAY_SECONDS,
    make_arrow_table,
    timestamp_at,
    make_flag,
    make_payment,
    make_raw_message,
    make_revision,
    seconds_since_origin,
)

# The last two IDs sort differently by code point than by UTF-16 code unit.
USERS = ["user_0000"] * 4 + ["a", "A", " a", "a\0b", "", 'say "ü"\\', "￮", "\U0001f600"]
LOCATIONS = ["NYC", "NYC", "nyc", "", " SF", "Zürich", None]
DEVICES = ["dev_1", "dev_1", "dev_2", "\U0001f4f1" * 300, None]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -7.5,
    500.0,
    1e7 + 0.01,
]


def _sample_second(rng, center_time, spread_seconds):
    """Sample a time in seconds near ``center_time``, often on a pane or window boundary."""
    second = seconds_since_origin(center_time) + rng.uniform(
        -spread_seconds, spread_seconds
    )
    return rng.choice([second, second, second, second // 10 * 10, second // 300 * 300])


def _add_duplicates(rng, rows):
    """Duplicate 10% of the rows, add many copies of the first row, and shuffle the result."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_payments(rng, count, center_time, days_back):
    rows = [
        make_payment(
            seconds_since_origin(center_time) + 61,
            0.1,
            "user_0000",
            injected_anomaly=False,
        )
    ]
    for _ in range(count):
        second = (
            _sample_second(rng, center_time, 1_500)
            - rng.choice(days_back) * DAY_SECONDS
        )
        is_outlier = rng.random() < 0.08
        amount = round(
            rng.lognormvariate(3, 0.5) * (rng.uniform(2, 60) ** is_outlier), 2
        )
        row = make_payment(
            None if rng.random() < 0.02 else second,
            rng.choice(EDGE_CASE_AMOUNTS) if rng.random() < 0.08 else amount,
            rng.choice([*USERS, None]),
            location=rng.choice(LOCATIONS),
            device_id=rng.choice(DEVICES),
            injected_anomaly=None if rng.random() < 0.05 else is_outlier,
            received_at=timestamp_at(
                second + rng.choice([-20, 0, 0, 1, 1, 60, 61, 200, 600, 1_700])
            ),
        )
        rows.append(row)
    zero_variance_rows = [
        make_payment(seconds_since_origin(center_time) + 3 * step, 0.1, "flat")
        for step in range(30)
    ]
    return _add_duplicates(
        rng,
        rows
        + zero_variance_rows
        + [make_payment(seconds_since_origin(center_time) + 95, 9.0, "flat")],
    )


def _generate_payload(rng, row):
    """Serialize the row as JSON, occasionally injecting corruption."""
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -480])))
    event_time = row["event_time"]
    fields = {name: row.get(name) for name in schemas.PAYLOAD.names}
    fields["timestamp"] = event_time and event_time.astimezone(tz).isoformat()
    if rng.random() < 0.1:
        overrides = [
            {"user_id": 7},
            {"amount": "12.5"},
            {"timestamp": "x"},
            {"more": {"amount": 1}},
        ]
        fields |= rng.choice(overrides)
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
    corrupt_payloads = [
        None,
        b"",
        b"[]",
        b"nonsense",
        payload[:-9],
        payload + b"}",
        payload.replace(b"a", b"\xff"),
    ]
    return rng.choice(corrupt_payloads) if rng.random() < 0.05 else payload


def _generate_messages(rng):
    offsets = [0, 2**40 - 3, 60]
    for row in _generate_payments(rng, 700, NOW + timedelta(minutes=20), [0]):
        partition = rng.randrange(len(offsets))
        key = row["user_id"]
        offsets[partition] += rng.choice([1] * 9 + [2, 64, 200])
        arrival_second = seconds_since_origin(row["received_at"])
        key = None if key is None else key.encode()
        yield make_raw_message(
            _generate_payload(rng, row),
            arrival_second,
            offsets[partition],
            partition,
            key,
        )


def _sample_historical_second(rng):
    return (
        _sample_second(rng, NOW, 1_000) - rng.choice([0, 0, 0, 1, 7, 9]) * DAY_SECONDS
    )


def _maybe_inject_nan(rng, value):
    return math.nan if rng.random() < 0.01 else value


def _generate_revisions(rng):
    for _ in range(400):
        window_start = _sample_historical_second(rng) // 10 * 10
        user = rng.choice(USERS[:-1])
        for _ in range(rng.choice([1, 1, 2, 5])):
            count = rng.randint(1, 4)
            mean = _maybe_inject_nan(rng, rng.uniform(5, 50))
            stddev = _maybe_inject_nan(rng, rng.choice([0.0, 2.5, rng.uniform(1, 9)]))
            inserted_at = window_start + rng.choice([-8_000, 5, 5, 70, 4_000])
            row = make_revision(
                window_start,
                count,
                mean,
                stddev if count > 1 else None,
                user,
                inserted_at,
            )
            yield row | {"max_amount": rng.choice([None, mean, mean + 4])}


def _generate_flags(rng):
    for _ in range(300):
        second = _sample_historical_second(rng)
        user = rng.choice(USERS)
        amount = _maybe_inject_nan(
            rng, rng.choice([0.0, -0.0, 700.0, rng.uniform(1, 999)])
        )
        for _ in range(rng.choice([1, 1, 3])):
            score = _maybe_inject_nan(rng, rng.choice([4.0, -4.0, rng.uniform(3, 90)]))
            row = make_flag(
                second, user, score, amount, second + rng.choice([-8_000, 3, 3, 9_000])
            )
            yield row | {
                "location": rng.choice(LOCATIONS),
                "device_id": rng.choice(DEVICES),
            }


def _generate_requests(rng):
    for request_id in range(60):
        yield {
            "request_id": request_id,
            "requested_at": timestamp_at(_sample_historical_second(rng)),
            "endpoint": rng.choice(["metrics", "metrics", "summary", "Metrics"]),
            "lookback_minutes": rng.choice(
                [None, None, 0, 1, 20, 1_440, 1_441, -(2**31)]
            ),
            "user_id": rng.choice([None, None, "", "user_0000", "A", "nobody"]),
            "row_limit": rng.choice([None, 0, 1, 7, 40, 5_000, 2**31 - 1]),
        }


def _generate_profiles(rng):
    for user in [*dict.fromkeys(USERS[:-3]), "never pays"]:
        lognormal_params = {"mu": rng.uniform(2.3, 6.0), "sigma": 0.4}
        yield {
            "user_id": user,
            "device_id": "dev_1",
            "home_location": "NYC",
        } | lognormal_params


def _generate_sparse_events(rng):
    """Generate events in an alternate schema, with naive timestamps before and after the epoch."""
    row_ids = range(300)
    half_day_micros = 12 * 3_600 * 10**6
    timestamps = [
        None,
        0,
        half_day_micros,
        *rng.sample(range(-6 * half_day_micros, 3 * half_day_micros), len(row_ids) - 3),
    ]
    return pa.table(
        {
            "event_id": [row_id // 2 for row_id in row_ids],
            "user_id": [rng.choice([0, 0, -1, 2**62, None]) for _ in row_ids],
            "ts": pa.array(timestamps, pa.timestamp("us")),
            "value": [
                _maybe_inject_nan(rng, rng.lognormvariate(3, 1.5)) for _ in row_ids
            ],
        }
    )


def write_edge_case_tables(output_dir, seed=1):
    rng = Random(seed)
    transactions = _generate_payments(rng, 1_200, HOLDOUT_START, [0, 0, 0, 0, 1, 9])
    tables = {
        "transactions": make_arrow_table(transactions, schemas.TRANSACTIONS),
        "topic_messages": make_arrow_table(_generate_messages(rng), schemas.MESSAGES),
        "window_metrics": make_arrow_table(
            _add_duplicates(rng, list(_generate_revisions(rng))), schemas.WINDOW_METRICS
        ),
        "anomalies": make_arrow_table(
            _add_duplicates(rng, list(_generate_flags(rng))), schemas.ANOMALIES
        ),
        "read_requests": make_arrow_table(
            _generate_requests(rng), schemas.READ_REQUESTS
        ),
        "user_profiles": make_arrow_table(
            _generate_profiles(rng), schemas.USER_PROFILES
        ),
        "events": _generate_sparse_events(rng),
        "customer": pa.table({"c_custkey": [0, 7, 12_345]}),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
