"""Test helpers for building input tables and comparing results."""

import gzip
import shutil
import struct
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradfree.sources.tables import SCHEMAS

WEIGHT_TABLES = ("networks", "network_weights", "epoch_weights")
SAMPLE_TABLES = tuple(name for name in SCHEMAS if name not in WEIGHT_TABLES)

NAN, INF = float("nan"), float("inf")


def at(hours):
    """Return the timestamp the given number of hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_table(data_dir, table_name, rows):
    """Append rows to a table as a new Parquet file, filling missing columns with null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def copy_tables(source_dir, data_dir, table_names):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in table_names:
        shutil.copyfile(f"{source_dir}/{name}.parquet", f"{data_dir}/{name}.parquet")


def query_tables(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    approx_cols = {
        name for row in expected for name in row if isinstance(row[name], float | list)
    }

    def get_exact_values(row):
        return [repr(value) for name, value in row.items() if name not in approx_cols]

    def sort_key(row):
        doubles = [
            f"{value:.4g}" if isinstance(value, float) else "" for value in row.values()
        ]
        return get_exact_values(row), doubles

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert get_exact_values(actual_row) == get_exact_values(expected_row)
        for name in approx_cols:
            if expected_row[name] is None or actual_row[name] is None:
                assert actual_row[name] is expected_row[name], (
                    name,
                    actual_row,
                    expected_row,
                )
            elif actual_row[name] != expected_row[name]:
                assert_close(actual_row[name], expected_row[name])


def assert_close(actual, expected):
    assert np.shape(actual) == np.shape(expected)
    np.testing.assert_allclose(actual, expected, rtol=1e-6, atol=1e-9)


def count_cached_rdds(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def random_pixels(n_images, seed):
    return np.random.default_rng(seed).integers(0, 256, (n_images, 784), dtype=np.uint8)


def encode_idx_images(pixels, compress=False):
    content = struct.pack(">4i", 2051, len(pixels), 28, 28) + pixels.tobytes()
    return gzip.compress(content) if compress else content


def encode_idx_labels(labels, compress=False):
    content = struct.pack(">2i", 2049, len(labels)) + bytes(labels)
    return gzip.compress(content) if compress else content


def make_upload(file_id, shard_id, kind, content, folder="train"):
    suffix = ".gz" if content and content.startswith(b"\x1f\x8b") else ""
    return {
        "file_id": file_id,
        "shard_id": shard_id,
        "folder": folder,
        "kind": kind,
        "file_path": f"{folder}/{shard_id}/{kind}-{file_id}.idx{suffix}",
        "content": content,
        "arrived_at": at(0),
    }


def write_uploads(uploads, landing_dir):
    """Write each upload as a file under the landing directory and return the directory path."""
    for row in uploads:
        path = Path(landing_dir) / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"] or b"")
    return str(landing_dir)
