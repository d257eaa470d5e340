"""Small snapshot tables that are replaced atomically, so readers never see a partial write."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spendwatch.sources.folders import Folder, ManagedFolder
from spendwatch.sources.tables import conform_to_schema, create_empty_df

# Retain the current version, the previous one for batch retries, and one more for slow readers.
_RETAINED_VERSIONS = 3


class SnapshotTable:
    """A versioned table. Each version is written to a new folder and is visible once complete.

    An instance deletes only the outdated versions that it wrote itself.
    """

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema
        self._written: list[tuple[int, ManagedFolder]] = []

    def _newest(self, before: float) -> tuple[int, Folder] | tuple[None, None]:
        for name in reversed(self.folder.names()):
            version = name.partition("-")[0]
            if (
                version.isdigit()
                and int(version) < before
                and (self.folder / name).is_complete()
            ):
                return int(version), self.folder / name
        return None, None

    def version(self) -> int | None:
        """Return the latest committed version number, or ``None`` if there is none."""
        return self._newest(math.inf)[0]

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest committed version below ``before``, or an empty DataFrame if none."""
        spark, (_, version_dir) = self.folder.spark, self._newest(before)
        if version_dir is None:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(version_dir.path)

    def outdated(self) -> list[Folder]:
        """Return the folders of obsolete versions left by earlier runs."""
        min_version = math.inf
        for _ in range(_RETAINED_VERSIONS):
            min_version = self._newest(min_version)[0] or 0
        return [
            self.folder / name
            for name in self.folder.names()
            if name < f"{min_version:012d}"
        ]

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as ``version``, which defaults to the next version number."""
        if version is None:
            latest_version = self.version()
            version = 0 if latest_version is None else latest_version + 1
        version_dir = ManagedFolder(self.folder, f"{version:012d}")
        version_dir.write_rows(conform_to_schema(df, self.schema))
        self._written.append((version, version_dir))
        while len({number for number, _ in self._written}) > _RETAINED_VERSIONS:
            self._written.pop(0)[1].remove()


def write_snapshot(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` as the next version of the table in ``folder`` and read it back."""
    table = SnapshotTable(folder, df.schema)
    table.write(df)
    return table.read()
