"""Tests for secret scanning. All keys, passwords and addresses are fake."""

import hashlib
import re
from random import Random

import pytest

from spendwatch.llm.credentials import find_secrets
from spendwatch.llm.queries import document_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_records,
    read_records,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "madeUp7Key9For2Tests4Only6Qz8Xv"
URL = "https://storage.invalid/bucket"


def find_secret_kinds(text, reach=200):
    return [
        (kind, credential) for kind, _, _, _, credential in find_secrets(text, reach)
    ]


def find_strong_match_spans(text):
    assignment_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    matches.sort(key=lambda pair: pair[1].start())
    return [f"{kind}:{match.start()}:{match.end()}" for kind, match in matches]


def test_strong_findings_match_reference_scan(spark, small_data, folder):
    rng = Random(4)
    fragments = [
        "PassWord",
        "toKen",
        "api_key",
        "=",
        '": "',
        " ",
        "\U0001f511",
        "AKIA",
        "A1B2C3",
        "0f" * 8,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    texts += [row["text"] for row in read_records(small_data, "documents")]
    (folder / "documents").write_rows(make_documents_df(spark, texts))
    rows = collect_sorted_records(document_secrets(spark, folder.path))
    for text, row in zip(texts, rows, strict=True):
        expected_spans = find_strong_match_spans(text or "")
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )
    assert all(
        any(row[f"n_{kind}"] for row in rows) for kind in ("assign", "access", "hex")
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (FAKE_SECRET, []),
        (f"{URL} user=someone 192.0.2.1", []),
        (f"{FAKE_SECRET} pwd=abcd", []),
        (f"{FAKE_ACCESS_KEY_ID} {URL}", [("access", None)]),
        (f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET}", [("access", 0), ("random", 0)]),
        (f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET}", [("access", None)]),
        (f"{FAKE_ACCESS_KEY_ID} {'Aa1' * 10}", [("access", None)]),
        (
            "host=db.invalid\nuser=someone\npwd=abcd",
            [("host", 0), ("account", 0), ("password", 0)],
        ),
        ("host=db.invalid pwd=${FROM_VAULT}", []),
        ("192.0.2.1:5432 password=madeup123", [("address", 0), ("assign", 0)]),
        ("postgres://someone:madeup@db.invalid/x", [("url", 0), ("login", 0)]),
        (
            f"{URL} {FAKE_SECRET}\n\n{URL} {FAKE_SECRET}",
            [("url", 0), ("random", 0), ("url", 1), ("random", 1)],
        ),
    ],
)
def test_weak_candidates_require_complementary_match_in_scope(text, expected):
    assert find_secret_kinds(text) == expected


@pytest.mark.parametrize(
    "parts", [(FAKE_ACCESS_KEY_ID, FAKE_SECRET), (FAKE_SECRET, FAKE_ACCESS_KEY_ID)]
)
def test_max_distance_is_inclusive_in_both_directions(parts):
    text = (" " * 10).join(parts)
    assert (
        len(find_secret_kinds(text, reach=10)),
        len(find_secret_kinds(text, reach=9)),
    ) == (2, 1)


def test_reports_all_secrets_in_large_credential_dump():
    assert (
        len(find_secrets(f"{FAKE_ACCESS_KEY_ID},{FAKE_SECRET}\n" * 5_000, reach=10**9))
        == 10_000
    )
