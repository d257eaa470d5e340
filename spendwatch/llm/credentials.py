"""Secret scanning with proximity-based detection of multi-part credentials.

Some secrets can be identified by pattern alone. Many more need context: a random 40-character
string is weak evidence unless an access key id or server address appears nearby. These weak
candidates are reported only when an interval join finds a complementary match close by.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, transform

from spendwatch.llm.frames import sanitized_text, with_row_results

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule whose leftmost, non-overlapping matches are filtered by ``accepts``.

    ``needs`` is a prefilter: every match contains one of its characters, so texts containing none
    of them are skipped.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    needs: str = ""


def _is_high_entropy(match: re.Match) -> bool:
    """Check that a token has mixed case, digits and at least 3.5 bits of entropy per character."""
    token = match[0]
    if not all(
        re.search(char_class, token) for char_class in ("[0-9]", "[A-Z]", "[a-z]")
    ):
        return False
    probabilities = [count / len(token) for count in Counter(token).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= 3.5


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Patterns that are reported regardless of context.
STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 8,
        needs=":=",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", SECRET, r"[0-9a-f]{32,}"),
)

# Patterns that are reported only near a complementary match.
WEAK_DETECTORS = (
    Detector("random", SECRET, r"[A-Za-z0-9+/_-]{20,}={0,2}", _is_high_entropy),
    Detector(
        "password",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        lambda match: match[1][0] not in "$<{%*",
        needs=":=",
    ),
    Detector("login", SECRET, r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)", needs="@"),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:user|client|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
        needs=":=",
    ),
    Detector(
        "url", ENDPOINT, r"""\b[A-Za-z][A-Za-z0-9+]{1,15}://[^\s"'<>]+""", needs="/"
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]{{3,}}(?::\d+)?",
        needs=":=",
    ),
    Detector("address", ENDPOINT, r"\d(?<![\w.]\d)\d{0,2}(?:\.\d{1,3}){3}(?::\d+)?\b"),
)

_BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

_FINDINGS_SCHEMA = "secrets array<struct<kind string, role string, start int, end int, credential int>>"


class _Candidate(NamedTuple):
    start: int
    rank: int
    end: int
    detector: Detector


def scan_secrets(docs: DataFrame, *, reach: int = 200) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, role, start, end, credential)`` of each finding.

    A secret is paired with an identifier or endpoint if they are at most ``reach`` characters apart
    with no blank line between them. `STRONG_DETECTORS` matches are always reported.
    `WEAK_DETECTORS` matches are reported only if they are paired and do not overlap a strong match
    with the same role. Nearby paired findings share a ``credential`` id, which is null for unpaired
    findings.

    Offsets are in code points, with exclusive ends. Findings are sorted by start offset, then by
    detector order. Null and empty texts have no findings. Each row is scanned independently and in
    full, so ids may be null or duplicated and no shuffle is needed.
    """
    return with_row_results(
        docs,
        lambda text: (find_secrets(text, reach),),
        _FINDINGS_SCHEMA,
        sanitized_text(),
    )


def redaction_edits(secrets: Column, replacement: str = "[REDACTED]") -> Column:
    """Convert findings to ``(start, end, replacement)`` edits that redact them."""
    return transform(
        secrets,
        lambda finding: struct(
            finding["start"].alias("start"),
            finding["end"].alias("end"),
            lit(replacement).alias("replacement"),
        ),
    )


def find_secrets(text: str, reach: int) -> list[tuple[str, str, int, int, int | None]]:
    """Return the findings for a single text. See `scan_secrets` for the matching rules."""
    strong_matches = _find_candidates(
        text, STRONG_DETECTORS, {SECRET, IDENTIFIER, ENDPOINT}
    )
    parts = strong_matches + _weak_candidates(text, strong_matches, IDENTIFIER)
    parts += _weak_candidates(text, strong_matches, ENDPOINT)
    if any(part.detector.role != SECRET for part in parts):
        parts += _weak_candidates(text, strong_matches, SECRET)
    credential_ids = (
        _link_credentials(text, sorted(parts), reach) if len(parts) > 1 else {}
    )
    return [
        (
            part.detector.kind,
            part.detector.role,
            part.start,
            part.end,
            credential_ids.get(part),
        )
        for part in sorted({*strong_matches, *credential_ids})
    ]


def _find_candidates(
    text: str, detectors: tuple[Detector, ...], roles: set[str]
) -> list[_Candidate]:
    return [
        _Candidate(
            match.start(),
            (STRONG_DETECTORS + WEAK_DETECTORS).index(detector),
            match.end(),
            detector,
        )
        for detector in detectors
        if detector.role in roles
        and any(map(text.__contains__, detector.needs or [""]))
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.accepts(match)
    ]


def _weak_candidates(
    text: str, strong_matches: list[_Candidate], role: str
) -> list[_Candidate]:
    strong_index = _IntervalIndex(
        [part for part in strong_matches if part.detector.role == role]
    )
    weak_matches = _find_candidates(text, WEAK_DETECTORS, {role})
    return [
        part
        for part in weak_matches
        if not strong_index.touch(part.start + 1, part.end - 1)
    ]


class _IntervalIndex:
    """Index for one side of an interval join. Checks for overlap with a range in O(log n) time."""

    def __init__(self, parts: list[_Candidate]) -> None:
        sorted_parts = sorted(parts)
        self._starts = [part.start for part in sorted_parts]
        self._farthest = [
            -math.inf,
            *accumulate((part.end for part in sorted_parts), max),
        ]

    def touch(self, low: int, high: int) -> bool:
        return self._farthest[bisect_right(self._starts, high)] >= low


def _link_credentials(
    text: str, parts: list[_Candidate], reach: int
) -> dict[_Candidate, int]:
    """Assign a credential id to each part with a complementary match nearby in its paragraph.

    ``parts`` must be sorted.
    """
    boundaries = [
        -1,
        *(match.start() + 1 for match in _BLANK_LINE.finditer(text)),
        len(text) + 1,
    ]
    secret_index = _IntervalIndex(
        [part for part in parts if part.detector.role == SECRET]
    )
    context_index = _IntervalIndex(
        [part for part in parts if part.detector.role != SECRET]
    )
    credential_ids = {}
    credential_id = -1
    group_end = -1
    for part in parts:
        paragraph = bisect_left(boundaries, part.start)
        low = max(part.start - reach, boundaries[paragraph - 1])
        high = min(part.end + reach, boundaries[paragraph])
        if (context_index if part.detector.role == SECRET else secret_index).touch(
            low, high
        ):
            credential_id += part.start > group_end
            credential_ids[part], group_end = credential_id, max(group_end, high)
    return credential_ids
