"""A table keyed by user, where each upsert writes only the changed users."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spendwatch.sources.folders import Folder, ManagedFolder
from spendwatch.sources.tables import conform_to_schema, create_empty_df

# Compact the newest layers once this many of them are similar in size.
_COMPACTION_THRESHOLD = 6

# Retain layers superseded by compaction for this many versions, for retries and slow readers.
_GRACE_VERSIONS = 6


class _Layer(NamedTuple):
    first: int
    last: int
    folder: Folder


class UpsertTable:
    """A merge-on-read table stored as layers of updates and deduplicated by ``dedup_func``.

    ``dedup_func`` must select each user's rows independently and never need a row it previously
    discarded. Compaction is size-tiered: small layers are merged with each other, and with a large
    layer only once they approach its size. Each row is therefore rewritten only a few times,
    regardless of the number of users.

    An instance deletes only the obsolete layers that it wrote itself.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        dedup_func: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.folder = folder
        self._schema = schema
        self._pick = dedup_func
        self._written: list[_Layer] = []

    def exists(self, before: float = math.inf) -> bool:
        """Return whether any version below ``before`` has been written."""
        return bool(self._layers(before))

    def candidates(self, before: float = math.inf) -> DataFrame:
        """Return the stored rows for versions below ``before``, without deduplicating them."""
        return self._scan(self._layers(before))

    def read(self) -> DataFrame:
        return self._pick(self.candidates())

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert rows. Retrying with the same version overwrites the earlier attempt."""
        layers = self._layers(version)
        tier_count = 0
        tier_size = 0
        if len(layers) >= _COMPACTION_THRESHOLD:
            for size in (layer.folder.size() for layer in layers):
                if tier_count and size > 2 * tier_size:
                    break
                tier_count = tier_count + 1
                tier_size = tier_size + size
        to_compact = layers[:tier_count] if tier_count >= _COMPACTION_THRESHOLD else []
        first_version = to_compact[-1].first if to_compact else version
        target = ManagedFolder(self.folder, f"{version:012d}-{first_version:012d}")
        target.write_rows(
            self._pick(
                conform_to_schema(df, self._schema).unionByName(self._scan(to_compact))
            )
        )
        self._written.append(_Layer(first_version, version, target))
        self._remove_outdated(version - _GRACE_VERSIONS)

    def outdated(self) -> list[Folder]:
        """Return the obsolete layers left by earlier runs, which are safe to delete."""
        latest_version = max(
            (layer.last for layer in self._layers(math.inf)), default=0
        )
        cutoff = max(latest_version - _GRACE_VERSIONS, 0)
        retained = [layer.folder for layer in self._layers(cutoff)]
        older = (
            self.folder / name
            for name in self.folder.names()
            if name < f"{cutoff:012d}"
        )
        return [folder for folder in older if folder not in retained]

    def _remove_outdated(self, cutoff: int) -> None:
        for merged in [
            layer for layer in self._written if layer.first < layer.last <= cutoff
        ]:
            obsolete = [
                layer
                for layer in self._written
                if merged.first <= layer.last < merged.last
            ]
            for layer in obsolete:
                layer.folder.remove()
                self._written.remove(layer)

    def _layers(self, before: float) -> list[_Layer]:
        """Return complete layers, newest first, covering each version below ``before`` once."""
        layers = []
        for name in reversed(self.folder.names()):
            last_version, first_version = map(int, name.split("-")[:2])
            if last_version < before and (self.folder / name).is_complete():
                layers.append(_Layer(first_version, last_version, self.folder / name))
                before = first_version
        return layers

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        spark = self.folder.spark
        paths = [layer.folder.path for layer in layers]
        if not paths:
            return create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(*paths)
