"""Intermediate tables, stored in the checkpoint directory so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from gradfree.session import session_config
from gradfree.sources.files import (
    ManagedFolder,
    new_scratch_path,
    qualify_path,
    scratch_folder,
)

_WRITE_CONFIG = {
    # Upstream shuffle files are not read again once a table is written, so they can be deleted.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join when build-side partitions are small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each batch is held both in the executor's off-heap memory and in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
}
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Texts, IDs and hashes have high cardinality, so dictionary encoding would not help.
    "parquet.enable.dictionary": "false",
    # Writers and readers buffer a whole row group, and a single row can be several megabytes.
    "parquet.page.size.row.check.min": "1",
}
_KEYS_PER_BUCKET = 32
# Maps Hadoop object store URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-qualified URI to a PyArrow file system and path, for use inside a task."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + location.lstrip("/")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


@dataclass(frozen=True)
class SharedTable:
    """A Parquet table that every task in a stage reads directly from storage, in batches.

    Used to stream query batches against index shards without moving the shards, replicating the
    queries through a shuffle or collecting them to the driver.
    """

    folder: str

    def batches(self, columns: Sequence[str], n_rows: int) -> Iterator[pa.RecordBatch]:
        """Yield record batches of the selected columns, in the same order for every reader."""
        file_system, folder = open_file_system(self.folder)
        files = file_system.get_file_info(FileSelector(folder))
        for path in sorted(file.path for file in files if file.extension == "parquet"):
            with pq.ParquetFile(path, filesystem=file_system) as file:
                yield from file.iter_batches(
                    n_rows, columns=list(columns), use_threads=False
                )


@dataclass(frozen=True)
class Lookup:
    """A Parquet table bucketed by an integer key, for point lookups from within a task.

    Replaces a join that would have to shuffle rows of many megabytes each.
    """

    folder: str
    key: str
    n_buckets: int

    def get(self, value: int) -> dict[str, pa.Scalar]:
        """Return the first row whose key equals ``value``, or an empty dict if there is none."""
        rows = self.rows(value)
        return {name: rows[name][0] for name in rows.column_names if len(rows)}

    def rows(self, value: int) -> pa.Table:
        """Return all rows whose key equals ``value``. An empty result may have no columns."""
        file_system, folder = open_file_system(
            f"{self.folder}/bucket={value % self.n_buckets}"
        )
        files = file_system.get_file_info(FileSelector(folder, allow_not_found=True))
        matches = []
        for path in sorted(file.path for file in files if file.extension == "parquet"):
            with pq.ParquetFile(path, filesystem=file_system) as file:
                key_idx = [field.path for field in file.schema].index(self.key)
                for row_group_idx in range(file.num_row_groups):
                    stats = (
                        file.metadata.row_group(row_group_idx)
                        .column(key_idx)
                        .statistics
                    )
                    if (
                        stats is None
                        or not stats.has_min_max
                        or stats.min <= value <= stats.max
                    ):
                        rows = file.read_row_group(row_group_idx, use_threads=False)
                        matches.append(rows.filter(pc.equal(rows[self.key], value)))
        return pa.concat_tables(matches or [pa.table({})])


class Workspace:
    """A scratch folder for intermediate tables."""

    def __init__(self, folder: ManagedFolder):
        self._folder = folder
        self._tables: dict[DataFrame, ManagedFolder] = {}

    def store(self, rows: DataFrame, compressed: bool = True) -> DataFrame:
        """Materialize ``rows`` to truncate lineage. The table lasts until the workspace closes."""
        folder = ManagedFolder(
            rows.sparkSession, f"{self._folder.path}/{uuid.uuid4().hex}"
        )
        table = _write(rows, folder.path, compressed=compressed)
        self._tables[table] = folder
        return table

    def share(self, table: DataFrame) -> SharedTable:
        """Return a handle that lets tasks read a table returned by :meth:`store`."""
        return SharedTable(qualify_path(table.sparkSession, self._tables[table].path))

    def lookup(self, rows: DataFrame, key: str, n_keys: int) -> Lookup:
        """Write ``rows`` as a lookup table, bucketed for about ``n_keys`` distinct keys."""
        spark = rows.sparkSession
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        n_buckets = n_keys // _KEYS_PER_BUCKET | 1
        bucketed = rows.withColumn("bucket", pmod(key, lit(n_buckets)).cast("int"))
        bucketed = bucketed.repartitionById(n_buckets, "bucket").sortWithinPartitions(
            "bucket", key
        )
        _write(bucketed, path, ["bucket"], row_group_bytes=2**18)
        return Lookup(qualify_path(spark, path), key, n_buckets)

    def release(self, table: DataFrame) -> None:
        """Delete a table returned by :meth:`store`. Call only when it has no remaining readers."""
        self._tables.pop(table).remove()


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """A workspace under ``spark.checkpoint.dir`` that is removed at the end of the block."""
    with scratch_folder(spark, purpose) as folder:
        yield Workspace(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute rows once into a table under ``spark.checkpoint.dir`` that stays for the caller."""
    return _write(rows, new_scratch_path(rows.sparkSession, purpose))


def _write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    row_group_bytes: int = 2**24,
    compressed: bool = True,
) -> DataFrame:
    options = _WRITE_OPTIONS | {"parquet.block.size": row_group_bytes}
    if not compressed:
        options["compression"] = "none"
    with session_config(rows.sparkSession, _WRITE_CONFIG):
        rows.write.mode("append").partitionBy(*partition_by).options(**options).parquet(
            path
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
