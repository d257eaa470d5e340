"""Folder utilities for the cluster's shared file system."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spendwatch.session import is_single_process, session_settings

log = logging.getLogger(__name__)

# Spark's default timestamp encoding has no min/max statistics, which prevents data skipping.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def move_to(self, target: Folder) -> None:
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Atomically create a small text file at this path. Fails if it already exists."""
        temp_file = Folder(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_rows(
        self, rows: DataFrame, *partition_by: str, **options: object
    ) -> None:
        """Write Parquet files and a ``_SUCCESS`` marker to this folder, which must not exist."""
        writer = rows.write.options(**options, **_SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_by
        )
        with session_settings(rows.sparkSession, PARQUET_SETTINGS):
            writer.parquet(self.path)

    def is_complete(self) -> bool:
        """Return whether a `write_rows` call to this folder has completed."""
        return (self / "_SUCCESS").exists()


class ManagedFolder(Folder):
    """A uniquely named folder owned by the current run.

    The library only deletes data inside managed folders. A managed folder cannot be constructed
    for an existing path.
    """

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self, subfolder: Folder | None = None) -> None:
        """Recursively delete this folder, or only ``subfolder`` if given."""
        target = subfolder or self
        relative_path = f"{target.path}/".removeprefix(f"{self.path}/")
        if relative_path == f"{target.path}/" or ".." in relative_path.split("/"):
            raise PermissionError(f"{target.path} was not made by this run")
        fs, path = target._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete this folder when the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendwatch-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_managed_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new managed folder under the shared folder."""
    return ManagedFolder(get_shared_folder(spark), prefix)


def resolve_job_folder(spark: SparkSession, output: str | None, prefix: str) -> Folder:
    """Return a job's table and checkpoint folder: ``output`` if set, else a new managed folder."""
    folder = Folder(spark, output) if output else create_managed_folder(spark, prefix)
    log.info("writing to %s", folder.path)
    return folder


def _materialize_to_folder(folder: Folder, rows: DataFrame) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        folder.write_rows(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so a later join broadcasts the result only if it is small. The files
    are deleted when the application exits.
    """
    folder = create_managed_folder(rows.sparkSession, "scratch")
    materialized_df = _materialize_to_folder(folder, rows)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose files are deleted when the ``with`` block exits."""
    folder = create_managed_folder(spark, "scratch")
    try:
        yield lambda rows: _materialize_to_folder(ManagedFolder(folder, "table"), rows)
    finally:
        folder.remove()


def write_concurrently(spark: SparkSession, *write_fns: Callable[[], object]) -> None:
    """Run independent writes concurrently and wait for all of them to finish."""
    # Apply the settings once, so that one write cannot revert them while another is still running.
    with session_settings(spark, PARQUET_SETTINGS), ThreadPoolExecutor(
        len(write_fns)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn)) for fn in write_fns
        ]
    for future in futures:
        future.result()
