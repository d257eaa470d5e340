"""Helpers for adding result columns to documents while preserving their input columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    regexp_replace,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Materializer = Callable[[DataFrame], DataFrame]

DOC_KEY = ["doc", "version"]
NULL_ID_SENTINEL = 2**63 - 1

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and malformed UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty words."""
    return array_remove(split_on_whitespace(text), "")


def split_on_whitespace(text: Column) -> Column:
    """Like `split_words`, but keep empty strings from leading, trailing or repeated whitespace."""
    # Splitting on a single literal character is three times as fast as splitting on a regex.
    has_other_space = reduce(or_, (text.contains(char) for char in "\n\t\r\v\f"))
    normalized = when(
        has_other_space, regexp_replace(text, r"[\x09-\x0D]", " ")
    ).otherwise(text)
    return split(normalized, " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` uses it."""
    return transform(F.array(value), body)[0]


def doc_key_columns(docs: DataFrame) -> list[Column]:
    """Build the non-null `DOC_KEY` columns, which identify and order documents.

    Documents are ordered by id, with null ids last. Different texts with the same id are distinct
    documents, ordered by hash. Rows with the same id and text are the same document.
    """
    return [
        coalesce(docs["doc_id"].cast("long"), lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(docs["doc_id"], docs["text"]).alias("version"),
    ]


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``rows`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    escaped = [
        name.replace("`", "``") for name in rows.columns if name.lower() not in excluded
    ]
    return [rows[f"`{name}`"] for name in escaped]


def join_on_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table on the `DOC_KEY` columns."""
    conditions = [
        key == results[name] for name, key in zip(DOC_KEY, doc_key_columns(docs))
    ]
    return docs.join(results, conditions, how)


def attach_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join a materialized table with one row per document. Unmatched documents get nulls."""
    result_cols = [name for name in results.columns if name not in DOC_KEY]
    joined = join_on_doc_key(docs, results, "left")
    return joined.select(
        *columns_except(docs, result_cols), *(results[name] for name in result_cols)
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once however many filters reference them."""
    fields = inline(F.array(struct))
    return rows.select(*columns_except(rows, rows.select(fields).columns), fields)


def with_batch_results(
    rows: DataFrame, func: Callable[..., list], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of ``inputs``."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type) for values, field in zip(func(*arrays), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    _limit_batch_bytes(rows)
    return with_struct_fields(rows, arrow_udf(process_batch, return_type)(*inputs))


def with_row_results(
    rows: DataFrame, func: Callable[..., tuple], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each row of an Arrow batch."""

    def process_batch(*arrays: pa.Array) -> list:
        return list(zip(*map(func, *(array.to_pylist() for array in arrays))))

    return with_batch_results(rows, process_batch, schema, *inputs)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Map each partition with ``func``, which yields a list of columns per output batch."""
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in filter(None, func(batches)):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    _limit_batch_bytes(rows)
    return rows.mapInArrow(process_partition, schema)


def rows_in(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))


def share[T](rows: DataFrame, model: T) -> Broadcast[T]:
    """Broadcast a bounded-size model and its code, via cloudpickle, in the session of ``rows``."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return rows.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def _limit_batch_bytes(rows: DataFrame) -> None:
    """Cap the Arrow batch size if unset, as text processing uses many times its input's memory."""
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, "8m")
