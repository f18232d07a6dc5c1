"""Utilities for small files and scratch directories on the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark resolves."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but percent-encode the path and normalize S3 schemes to ``s3``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def listed_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file, including empty files that the scan skips.

    Paths go directly from Spark's file index to the executors, bypassing Python and the query plan.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    jrdd = spark._jsc.parallelize(
        jvm.scala.jdk.CollectionConverters.SeqHasAsJava(files).asJava()
    )
    paths = spark._jsparkSession.createDataset(jrdd.rdd(), jvm.Encoders.STRING())
    return DataFrame(paths.toDF(), spark).toDF("path")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that outlives executors, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. A cluster must name one, because a
    folder on one machine cannot be seen from the others.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="gradfree-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/gradfree/{purpose}-{uuid.uuid4().hex}"


class ManagedFolder:
    """A directory created and owned by this object. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def files(self, *suffixes: str) -> dict[str, int]:
        """Return sizes in bytes, keyed by name, for the files ending in any of ``suffixes``."""
        statuses = self._file_system.listStatus(self._location)
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status.getLen() for name, status in entries if name.endswith(suffixes)
        }

    def remove_file(self, name: str) -> None:
        """Delete a single file listed by :meth:`files`."""
        if "/" in name:
            raise ValueError(f"{name} is not a file of {self.path}")
        self._file_system.delete(self._location.suffix(f"/{name}"), False)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[ManagedFolder]:
    """Create a temporary directory under the shared checkpoint directory and delete it on exit."""
    folder = ManagedFolder(spark, new_scratch_path(spark, purpose))
    try:
        yield folder
    finally:
        folder.remove()
