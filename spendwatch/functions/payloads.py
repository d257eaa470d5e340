"""Strict JSON parsing of message payloads, built on ``from_json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from spendwatch.functions.clock import format_iso
from spendwatch.schemas import PAYLOAD

# Non-standard JSON number tokens that producers emit for non-finite amounts.
_BARE_NON_FINITE = "(?<!-)NaN|Infinity"
_QUOTED_AMOUNT = r'"amount"\s*:\s*"[-+A-Za-z]*"'


def _parse(text: Column, allow_nan: bool) -> Column:
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    return from_json(text, ArrayType(PAYLOAD), options)


def _field_preserving_literal(fields: Column, name: str, body: Column) -> Column:
    """Return a field's value, preserving the original text of unquoted decimals in string fields.

    For example, user id 1.50 must not be normalized to 1.5.
    """
    value = fields[name]
    if PAYLOAD[name].dataType != StringType():
        return value
    literals = regexp_extract_all(body, lit(rf'"{name}"\s*:\s*(-?\d[-+.\deE]*)'))
    matches = F.filter(
        literals, lambda x: x.try_cast("double") == value.try_cast("double")
    )
    is_quoted = body.contains(concat(lit('"'), value, lit('"')))
    is_unquoted_decimal = value.contains(".") & ~value.contains(":") & ~is_quoted
    return coalesce(when(is_unquoted_decimal, get(matches, 0)), value)


def parse_payload(payload: Column) -> Column:
    """Parse bytes into a `PAYLOAD` struct, or null unless they are exactly one UTF-8 JSON object.

    ``from_json`` ignores trailing content after the first value, and does not distinguish syntax
    errors from field type mismatches. Parsing ``[payload, sentinel]`` solves both problems: the
    sentinel is the second of two elements only if the payload was a single complete value.

    Non-finite numbers are allowed only in a fallback parse, which runs just for the few payloads
    that fail strict parsing, because that option also accepts the string "NaN" as a number. A
    quoted amount is replaced with null for the fallback.
    """
    sentinel = xxhash64(payload).cast("string")
    body = try_validate_utf8(payload.cast("string"))
    text = concat(lit("["), body, lit(',{"user_id":"'), sentinel, lit('"}]'))
    is_otherwise_valid = _parse(
        regexp_replace(text, _BARE_NON_FINITE, "0 "), False
    ).isNotNull()
    lenient = _parse(regexp_replace(text, _QUOTED_AMOUNT, '"amount":null'), True)
    parsed = coalesce(_parse(text, False), when(is_otherwise_valid, lenient))

    def unwrap(pair: Column) -> Column:
        fields = get(pair, 0)
        is_valid = (size(pair) == 2) & (get(pair, 1)["user_id"] == sentinel)
        columns = (
            _field_preserving_literal(fields, name, body).alias(name)
            for name in PAYLOAD.names
        )
        return when(is_valid & fields.isNotNull(), struct(*columns))

    # Bind the result to a lambda argument so the JSON is parsed once, not once per reference.
    return transform(array(parsed), unwrap)[0]


def payload_json() -> Column:
    """Serialize the row's transaction as a JSON payload, including null fields."""
    fields = [
        format_iso("event_time").alias(name) if name == "timestamp" else col(name)
        for name in PAYLOAD.names
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
