"""Detect schema drift by comparing observed fields and types with the declared payload schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    substr,
    substring,
    transform,
    when,
)

from spendwatch.functions.payloads import parse_payload
from spendwatch.operators.columns import with_column_evaluated_once
from spendwatch.schemas import BOOLEAN, DOUBLE, PAYLOAD, TEXT

_JSON_TYPES = {TEXT: "string", DOUBLE: "number", BOOLEAN: "boolean"}
_DECLARED_TYPES = {field.name: _JSON_TYPES[field.dataType] for field in PAYLOAD}

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# JSON type by first character, after strings are prefixed with "s". Anything else is a number.
_TYPE_BY_INITIAL = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def _json_type(value: Column) -> Column:
    type_name = _map_lookup(_TYPE_BY_INITIAL, substring(value, 1, 1))
    return when(value.isNull(), "null").otherwise(coalesce(type_name, lit("number")))


def field_usage(messages: DataFrame) -> DataFrame:
    """Count payloads by top-level field and JSON type, with first/last seen times and a ``status``.

    Only payloads that are a single complete JSON object are included. A duplicate key counts once,
    using its last value, and an omitted declared field is counted with the type ``missing``. The
    status is ``unknown`` (not declared), ``absent`` (null or missing), ``mistyped`` or ``ok``.
    """
    json_messages = messages.where(parse_payload(col("msg_value")).isNotNull())
    # Parsing values as text drops their quotes, so prefix strings first to keep them identifiable.
    prefixed_json = regexp_replace(
        col("msg_value").cast("string"), _JSON_STRING, '"s$1"'
    )
    parsed = with_column_evaluated_once(
        json_messages, "fields", from_json(prefixed_json, "map<string, string>")
    )
    field_names = transform(map_keys("fields"), lambda key: substr(key, lit(2)))
    # Producers use few distinct schemas, so aggregate by schema before exploding into fields.
    schema_counts = parsed.groupBy(
        concat(reverse(field_names), lit(list(_DECLARED_TYPES))).alias("names"),
        reverse(transform(map_values("fields"), _json_type)).alias("types"),
    ).agg(
        count("*").alias("n"),
        F.min("broker_time").alias("low"),
        F.max("broker_time").alias("high"),
    )

    name = col("field_name")
    last_type = get("types", array_position("names", name).cast("int") - 1)
    json_type = coalesce(last_type, lit("missing"))
    declared_type = _map_lookup(_DECLARED_TYPES, name)
    status = (
        when(declared_type.isNull(), "unknown")
        .when(json_type.isin("null", "missing"), "absent")
        .when(json_type != declared_type, "mistyped")
        .otherwise("ok")
    )
    return (
        schema_counts.withColumn("field_name", explode(array_distinct("names")))
        .groupBy(name, json_type.alias("json_type"), status.alias("status"))
        .agg(
            F.sum("n").alias("message_count"),
            F.min("low").alias("first_seen"),
            F.max("high").alias("last_seen"),
        )
    )
