"""Versioned Parquet storage with atomic multi-table commits.

A job writes to new ``<table>/version=<n>`` directories, then lists each table's versions in a
``_commits/<n>.json`` manifest. Readers use the latest manifest, so partial writes are never
visible, retries do not duplicate data, and existing data is never overwritten or deleted.
A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradfree.session import arrow_table
from gradfree.sources.files import (
    ManagedFolder,
    create_file,
    exists,
    new_scratch_path,
    read_bytes,
)

MERGE_FAN_IN = 8

# Merges rows from multiple batches, for example by keeping the latest row for each key.
Merge = Callable[[DataFrame], DataFrame]


class Snapshot:
    """A view of a store's tables and commit metadata (``notes``) as of one commit."""

    def __init__(
        self, spark: SparkSession, path: str, tables: dict, notes: dict[str, Any]
    ):
        self.spark = spark
        self.path = path
        self.tables = tables
        self.notes = notes

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, merge: Merge | None = None) -> DataFrame:
        """Read a table, applying ``merge`` if the table spans multiple versions."""
        if table not in self:
            raise FileNotFoundError(f"no complete table '{table}' in {self.path}")
        versions = self.versions(table)
        rows = self.read_versions(table, versions)
        return merge(rows) if merge and len(versions) > 1 else rows

    def versions(self, table: str) -> list[int]:
        """Return the versions that make up a table, expanded from the ranges in the manifest."""
        ranges = self.tables[table]["ranges"] if table in self else []
        return [version for start, stop in ranges for version in range(start, stop)]

    def read_versions(self, table: str, versions: Sequence[int]) -> DataFrame:
        """Read the rows written by the given versions, without listing any other directories."""
        schema = StructType.fromJson(self.tables[table]["schema"])
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{table}"
        )
        return reader.parquet(*(self._folder(table, n) for n in versions)).select(
            *schema.names
        )

    def _folder(self, table: str, version: int) -> str:
        return f"{self.path}/{table}/version={version}"


class Commit(Snapshot):
    """An open transaction. It reads its own writes, which others see only once it commits."""

    def __init__(self, base: Snapshot, version: int):
        super().__init__(base.spark, base.path, dict(base.tables), dict(base.notes))
        self.version = version
        self._written: dict[str, ManagedFolder] = {}

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored rows."""
        return self._write(table, rows, partition_by, kept=[])

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to the table and return all rows this commit has added to it."""
        return self._write(table, rows, partition_by, self.versions(table))

    def replace_small(self, table: str, rows: Iterable[Sequence], schema: str) -> None:
        """Like :meth:`replace`, but write a few rows from the driver without a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(arrow_table(rows, schema), buffer)
        folder = self._open(table, StructType.fromDDL(schema), kept=[])
        create_file(
            self.spark, f"{folder}/rows.parquet", buffer.getvalue().to_pybytes()
        )

    def upsert(
        self, table: str, rows: DataFrame, merge: Merge, is_merged: bool = False
    ) -> None:
        """Upsert a batch into a merge-on-read table, merging it first unless ``is_merged`` is set.

        Uses tiered compaction: every :data:`MERGE_FAN_IN` batches are compacted into one directory,
        and the same fan-in applies at each higher tier. Both the directory count and write
        amplification grow logarithmically with the number of batches.
        """
        kept = self.versions(table)
        batch_count = tier_count = self.tables.get(table, {}).get("deliveries", 0) + 1
        rows = rows if is_merged else merge(rows)
        to_compact = []
        while tier_count % MERGE_FAN_IN == 0:
            kept, to_compact = (
                kept[: 1 - MERGE_FAN_IN],
                kept[1 - MERGE_FAN_IN :] + to_compact,
            )
            tier_count //= MERGE_FAN_IN
        if to_compact:
            rows = merge(self.read_versions(table, to_compact).unionByName(rows))
        self._write(table, rows, (), kept)
        self.tables[table]["deliveries"] = batch_count

    def discard(self, table: str) -> None:
        """Delete this commit's data for a table after a later commit has superseded it."""
        if self.version in Store(self.spark, self.path).snapshot().versions(table):
            raise ValueError(f"version {self.version} of '{table}' is still in use")
        self._written.pop(table).remove()

    def _write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str], kept: list[int]
    ) -> DataFrame:
        folder = self._open(table, rows.schema, kept)
        rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
        return self.read_versions(table, [self.version])

    def _open(self, table: str, schema: StructType, kept: list[int]) -> str:
        """Set the table's versions to ``kept`` plus this one, and return the path to write to."""
        if self.version not in kept:
            self._written[table] = ManagedFolder(
                self.spark, self._folder(table, self.version)
            )
        versions = {*kept, self.version}
        boundaries = sorted(versions ^ {version + 1 for version in versions})
        ranges = list(zip(boundaries[::2], boundaries[1::2], strict=True))
        self.tables[table] = {"schema": schema.jsonValue(), "ranges": ranges}
        return self._written[table].path


class Store:
    """An output directory containing versioned tables and their commit log."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """If ``path`` is omitted, use a new directory under the shared checkpoint directory."""
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if nothing has been committed."""
        for version in range(self._last_started(), 0, -1):
            if exists(self.spark, self._marker(version, ".json")):
                manifest = json.loads(
                    read_bytes(self.spark, self._marker(version, ".json"))
                )
                return Snapshot(
                    self.spark, self.path, manifest["tables"], manifest["notes"]
                )
        return Snapshot(self.spark, self.path, {}, {})

    def read(self, table: str, merge: Merge | None = None) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.snapshot().read(table, merge)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction that commits atomically on exit, unless the block raises."""
        version = self._last_started() + 1
        create_file(self.spark, self._marker(version, ".started"), b"")
        commit = Commit(self.snapshot(), version)
        yield commit
        manifest = json.dumps({"tables": commit.tables, "notes": commit.notes})
        create_file(self.spark, self._marker(version, ".json"), manifest.encode())

    def publish(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace one table in its own commit and return the stored rows."""
        with self.commit() as commit:
            return commit.replace(table, rows, partition_by)

    def _marker(self, version: int, suffix: str) -> str:
        return f"{self.path}/_commits/{version}{suffix}"

    def _last_started(self) -> int:
        """Return the most recently started version, or 0 if there is none.

        Versions are contiguous, so binary search avoids listing a long-running stream's commit log.
        """

        def is_unused(version: int) -> bool:
            return not exists(self.spark, self._marker(version, ".started"))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
