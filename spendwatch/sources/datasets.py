"""Read input tables from a data folder, each stored as ``<name>.parquet`` or ``<name>``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendwatch import schemas
from spendwatch.sources.database import Database
from spendwatch.sources.folders import Folder
from spendwatch.sources.tables import PartitionedTable, filter_since


@dataclass(frozen=True)
class Dataset:
    """Reads tables with their declared schemas.

    A table may be a single file, a folder of files, or a date-partitioned table written by a job or
    the stream processor. This lets one job's output folder serve as the next job's input.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        table_dir = Folder(self.spark, self.folder) / name
        return table_dir.path if table_dir.exists() else f"{table_dir.path}.parquet"

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table by name. If ``schema`` is omitted, infer it from the files."""
        return (
            self._scan(name, schema)
            if schema
            else self.spark.read.parquet(self.path(name))
        )

    def results(self, name: str, start: datetime | None = None) -> DataFrame:
        """Read one of the processor's two result tables, skipping rows before ``start``.

        Uses the database if one is configured, and this folder otherwise.
        """
        schema, time_column = schemas.RESULT_TABLES[name]
        if database := Database.from_settings(self.spark):
            return database.table(name, schema, time_column).read(start)
        return self._scan(name, schema, time_column, start)

    def _scan(
        self,
        name: str,
        schema: StructType,
        time_column: str = "",
        start: datetime | None = None,
    ) -> DataFrame:
        table = PartitionedTable(
            Folder(self.spark, self.folder) / name, schema, time_column
        )
        if table.has_dates():
            return table.read(start)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if start is None else filter_since(df, time_column, start)

    def stream(self, name: str, schema: StructType) -> DataFrame:
        """Read a table as a stream whose first micro-batch contains all existing data."""
        # The file source rejects a single file path but accepts a glob matching only that file.
        parent, _, basename = self.path(name).rpartition("/")
        reader = self.spark.readStream.schema(schema)
        return reader.parquet(f"{parent}/{{{basename}}}", recursiveFileLookup=True)

    def transactions(self) -> DataFrame:
        """Read the archive of decoded, unvalidated transactions."""
        return self.table("transactions", schemas.TRANSACTIONS)

    def messages(self) -> DataFrame:
        """Read the raw records of the transaction topic."""
        return self.table("topic_messages", schemas.MESSAGES)

    def metrics(self) -> DataFrame:
        """Read the append-only log of per-user window statistics."""
        return self.table("window_metrics", schemas.WINDOW_METRICS)

    def anomalies(self) -> DataFrame:
        """Read the append-only log of flagged transactions."""
        return self.table("anomalies", schemas.ANOMALIES)

    def profiles(self) -> DataFrame:
        """Read the stored spending profile for each user."""
        return self.table("user_profiles", schemas.USER_PROFILES)

    def requests(self) -> DataFrame:
        """Read the request log of the read service."""
        return self.table("read_requests", schemas.READ_REQUESTS)
