"""Read and write result tables in a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from spendwatch.functions.clock import to_utc
from spendwatch.functions.scores import is_finite
from spendwatch.schemas import DOUBLE, TEXT, optional, required
from spendwatch.session import is_single_process
from spendwatch.sources.tables import conform_to_schema, create_empty_df, filter_since

# Session settings with this prefix are JDBC options: url, user, password, numPartitions and so on.
SETTINGS_PREFIX = "spark.spendwatch.jdbc."

# numPartitions also caps the number of connections per read or write.
_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}

_NON_FINITE = "non_finite"
_BATCH_COLUMN = "batch"

# Except on PostgreSQL, Spark maps strings to a type that cannot be indexed or compared.
_INDEXABLE_TYPES = f"user_id VARCHAR(4000), {_BATCH_COLUMN} VARCHAR(200)"


@dataclass(frozen=True)
class Database:
    """A database configured with Spark JDBC options. ``url`` is required."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in the session, or ``None`` if no URL is set."""
        if spark.conf.get(f"{SETTINGS_PREFIX}url", None) is None:
            return None
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options)

    @property
    def is_postgres(self) -> bool:
        """Whether this is PostgreSQL, which can store NaN and infinity and index unbounded text."""
        return self.options["url"].startswith("jdbc:postgresql:")

    def table(self, name: str, schema: StructType, time_column: str) -> DatabaseTable:
        return DatabaseTable(self, name, schema, time_column)

    def connect(self) -> closing:
        """Open a JDBC connection for statements that Spark's JDBC source cannot execute."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        )


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to an in-memory one that is dropped on exit.

    The in-memory database is local to one process, so it cannot be used on a cluster.
    """
    if database := Database.from_settings(spark):
        yield database
        return
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url: executors cannot see an in-process database"
        )
    url = f"jdbc:derby:memory:spendwatch{uuid.uuid4().hex}"
    try:
        yield Database(spark, {"url": f"{url};create=true"})
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            spark.sparkContext._jvm.java.sql.DriverManager.getConnection(
                f"{url};drop=true"
            )


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with idempotent batch writes: a retry replaces the rows with its batch ID.

    If the database does not support NaN or infinity, these values are stored as 0, recorded in an
    extra JSON column and restored on read.
    """

    database: Database
    name: str
    schema: StructType
    time_column: str

    def create_if_missing(self) -> None:
        """Create the table and its indexes if they do not exist. Required columns are NOT NULL."""
        extra_fields = optional(**{_NON_FINITE: TEXT}) if self._escaped else []
        schema = StructType(
            self.schema.fields + required(**{_BATCH_COLUMN: TEXT}) + extra_fields
        )
        options = (
            {}
            if self.database.is_postgres
            else {"createTableColumnTypes": _INDEXABLE_TYPES}
        )
        self._writer(create_empty_df(self.database.spark, schema)).save(
            mode="ignore", **options
        )
        time_desc = f'"{self.time_column}" DESC'
        index_columns = {
            f"{self.name}_by_user": f'"user_id", {time_desc}',
            f"{self.name}_by_time": time_desc,
            f"{self.name}_by_batch": f'"{_BATCH_COLUMN}"',
        }
        for index in sorted(index_columns.keys() - self.indexes()):
            self._execute(
                f"CREATE INDEX {index} ON {self.name} ({index_columns[index]})"
            )

    def indexes(self) -> set[str]:
        """Return the table's index names in lowercase."""
        with self.database.connect() as connection:
            metadata, names = connection.getMetaData(), set()
            table_name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            result_set = metadata.getIndexInfo(None, None, table_name, False, True)
            while result_set.next():
                names.add(result_set.getString("INDEX_NAME"))
        return {name.lower() for name in names if name}

    def append(self, df: DataFrame, batch_id: str) -> None:
        self._execute(f'DELETE FROM {self.name} WHERE "{_BATCH_COLUMN}" = ?', batch_id)
        df = conform_to_schema(df, self.schema).withColumn(_BATCH_COLUMN, lit(batch_id))
        if self._escaped:
            non_finite = {c: ~is_finite(col(c)) for c in self._escaped}
            raw = struct(*(when(non_finite[c], col(c)).alias(c) for c in non_finite))
            df = df.withColumns(
                {
                    **{
                        c: when(non_finite[c], 0.0).otherwise(col(c))
                        for c in non_finite
                    },
                    _NON_FINITE: when(
                        array_max(array(*non_finite.values())), to_json(raw)
                    ),
                }
            )
        self._writer(df).save(mode="append")

    def read(self, start: datetime | None = None) -> DataFrame:
        """Read rows since ``start`` in parallel time-range partitions, with predicate pushdown."""
        df = self._scan(start)
        return self._restored(
            df if start is None else filter_since(df, self.time_column, start)
        )

    def read_except(self, batch_id: str) -> DataFrame:
        return self._restored(self._scan(None).where(col(_BATCH_COLUMN) != batch_id))

    def kept_from(self) -> None:
        """Return ``None``, since retention is left to the database."""

    def _scan(self, start: datetime | None) -> DataFrame:
        column = f'"{self.time_column}"'
        query = f"(SELECT MIN({column}) AS earliest, MAX({column}) AS latest FROM {self.name}) span"
        range_df = self._reader().option("dbtable", query).load()
        bounds = (greatest(c, lit(start and to_utc(start))) for c in range_df.columns)
        lower, upper = range_df.select(
            *(bound.cast("string") for bound in bounds)
        ).first()
        if lower == upper:
            return self._reader().load()
        return self._reader().load(
            partitionColumn=self.time_column, lowerBound=lower, upperBound=upper
        )

    def _execute(self, sql: str, *params: str) -> None:
        with self.database.connect() as connection:
            statement = connection.prepareStatement(sql)
            for position, param in enumerate(params, 1):
                statement.setString(position, param)
            statement.executeUpdate()

    def _restored(self, df: DataFrame) -> DataFrame:
        if self._escaped:
            raw = from_json(
                _NON_FINITE, StructType([self.schema[c] for c in self._escaped])
            )
            df = df.withColumns({c: coalesce(raw[c], c) for c in self._escaped})
        return df.select(*self.schema.names)

    @property
    def _escaped(self) -> list[str]:
        if self.database.is_postgres:
            return []
        return [column.name for column in self.schema if column.dataType == DOUBLE]

    @property
    def _options(self) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.database.options, "dbtable": self.name}

    def _reader(self) -> DataFrameReader:
        return self.database.spark.read.format("jdbc").options(**self._options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self._options)
