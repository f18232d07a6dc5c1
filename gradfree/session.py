"""Spark session utilities: configuration, code distribution, and bounded broadcast and collect."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradfree.sources.files import checkpoint_root, create_file, new_scratch_path

MAX_BROADCAST_BYTES = 256 * 2**20

Key = TypeVar("Key")


def build_session(
    app_name: str = "gradfree",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with recommended defaults. Jobs also work with any other session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | dict(config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL config values without overriding any that are already set."""
    applied_keys = [key for key in config if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, config[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted when a query ends, not on a later GC."""
    cleanup_config = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return session_config(spark, cleanup_config)


def sibling_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the SQL config of ``spark`` plus the given overrides."""
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(config)).items():
        if not key.startswith("spark.") or new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def storage_memory(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across all executors, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    return sum(executor.totalOnHeapStorageMemory() for executor in executors)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so it does not need to be installed there."""
    _ship_once(spark.sparkContext)


@functools.cache
def _ship_once(context: SparkContext) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_module_sources(
            resources.files("gradfree"), "gradfree"
        ):
            archive.writestr(name, source)
    path = new_scratch_path(spark, "code") + ".zip"
    create_file(spark, path, buffer.getvalue())
    context.addPyFile(path)


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def check_broadcast_size(n_bytes: int) -> None:
    """Raise ``ValueError`` if the weights exceed the broadcast size limit."""
    if n_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{n_bytes} bytes of weights exceed the broadcast limit of {MAX_BROADCAST_BYTES}; "
            "take the networks in waves or join them to the samples with score_by_group"
        )


def broadcast_weights(spark: SparkSession, value: object, n_bytes: int) -> Broadcast:
    """Broadcast a value containing ``n_bytes`` of weights, after checking the size limit."""
    check_broadcast_size(n_bytes)
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def batch_keys_by_size(
    sizes: Mapping[Key, int], max_bytes: float | None = None
) -> list[list[Key]]:
    """Split keys, in order, into batches of up to ``max_bytes`` (default: the broadcast limit)."""
    batches, remaining_bytes = [], 0
    for key, n_bytes in sizes.items():
        if n_bytes > remaining_bytes or not batches:
            batches.append([])
            remaining_bytes = max_bytes or MAX_BROADCAST_BYTES
        batches[-1].append(key)
        remaining_bytes -= n_bytes
    return batches


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build a small Arrow table from rows and a Spark DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame that can be read without a Python worker."""
    return spark.createDataFrame(
        arrow_table(rows, schema), StructType.fromDDL(schema)
    ).coalesce(1)


def collect_small(table: DataFrame, max_rows: int) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if they exceed ``max_rows``."""
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"expected at most {max_rows} rows of {', '.join(table.columns)}"
        )
    return rows


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so plans that reuse it do not recompute it."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()
