"""Direct task-side I/O for block files in shared storage.

A block's round trip between the JVM and Python takes several times as long as a sweep over it. When
the state must be read from files anyway, Spark assigns files to tasks and transfers only the sums.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from gradfree.functions.batches import Batches
from gradfree.training.blocks import ARROW_PASS_SCHEMA

# Spark writes the initial files as Parquet. Later ones are Arrow streams, which need no decoding.
_ARROW = ".arrow"
SUFFIXES = (".parquet", _ARROW)


def can_open(folder_uri: str) -> bool:
    """Return whether PyArrow supports the file system of ``folder_uri``."""
    try:
        FileSystem.from_uri(folder_uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def read_files(folder_uri: str, file_names: Iterable[str]) -> Batches:
    """Yield the block rows of the given files in small batches."""
    file_system, path = FileSystem.from_uri(folder_uri)
    for name in file_names:
        with file_system.open_input_file(f"{path}/{name}") as source:
            if name.endswith(_ARROW):
                yield from pa.ipc.open_stream(source)
            else:
                rows = pq.ParquetFile(source).iter_batches(
                    batch_size=1, use_threads=False
                )
                yield from filter(_is_block, rows)


def write_file(folder_uri: str, name: str, rows: Batches) -> Batches:
    """Write the blocks from a pass's single-row batches to a file, and yield the partial sums.

    The write is atomic and idempotent: a retried task overwrites the file with identical content.
    """
    file_system, path = FileSystem.from_uri(folder_uri)
    temp_path = f"{path}/{uuid.uuid4().hex}.draft"
    with (
        file_system.open_output_stream(temp_path) as sink,
        pa.ipc.new_stream(sink, ARROW_PASS_SCHEMA) as writer,
    ):
        for row in rows:
            if _is_block(row):
                writer.write_batch(row)
            else:
                yield row
    file_system.move(temp_path, f"{path}/{name}{_ARROW}")


def _is_block(row: pa.RecordBatch) -> bool:
    return not row["split"].null_count
