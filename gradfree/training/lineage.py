"""State management for iterative jobs, with cheap updates and tolerance of executor loss.

Each pass maps the current blocks to new ones, which stay cached until the next are materialized.
Every few passes they are written to the shared checkpoint folder instead. This bounds both the plan
depth and the recomputation after an executor is lost. Reading them back also repartitions the state
evenly by its actual size, which is many times that of the input.

A large state is not cached, so its checkpoint is its only copy. Tasks read the files directly, and
the checkpoint is rewritten slice by slice, so two full copies never coexist. A pass whose output is
not persisted is replayed by the next pass, without recomputing its sums.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradfree.functions.batches import Batches, map_batches, split_by
from gradfree.functions.moments import MomentAccumulator
from gradfree.operators.totals import FAN_IN, merge_totals, read_totals
from gradfree.run import Run
from gradfree.session import (
    broadcast_weights,
    releasing_shuffles,
    sibling_session,
    storage_memory,
)
from gradfree.sources.files import ManagedFolder, scratch_folder, uri
from gradfree.training.block_files import SUFFIXES, can_open, read_files, write_file
from gradfree.training.blocks import (
    PASS_SCHEMA,
    Block,
    block_rows,
    read_blocks,
    stored_bytes,
)

# Just below Spark's file split size, to allow for its per-file open cost.
PARTITION_BYTES = 120 * 2**20

# Partial sums up to this size are collected without merging, which saves a stage.
MAX_UNMERGED_BYTES = 96 * 2**20

# Two states are cached at a time. A state larger than this fraction of executor memory is not
# cached, because it would starve running tasks of memory or fill the disks.
MAX_MEMORY_SHARE = 0.2

# Above this size, a state whose files tasks can open is not cached, regardless of available memory.
# Caching it would at times require two full checkpoints, and a JVM round trip in every sweep.
MAX_CACHED_BYTES_PER_CORE = 16 * 2**20

# An uncached state is checkpointed before a pass would have to replay more than this many passes.
MAX_RECOMPUTED_PASSES = 1

# Approximate number of slices (groups of whole files) per rewrite, and the initial target file size.
SLICES = 8
FILE_BYTES = 32 * 2**20

# A slice is stored twice during its rewrite, so use more slices if each still saturates the cores.
MAX_SLICES = 32
SLICE_BYTES_PER_CORE = 64 * 2**20

# Block rows are few, large and incompressible, the opposite of what the defaults are tuned for.
# They are fastest to process one at a time, without encoding, batching or copies in codegen.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(2 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}
_READ_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**19),
    "spark.sql.parquet.enableVectorizedReader": "false",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.codegen.wholeStage": "false",
    # Shuffle files from merging each pass's sums would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Per-task initialization: maps samples and runs to rows of blocks and partial sums.
InitFunction = Callable[[Batches, Mapping[str, Run]], Batches]
# Per-task pass: maps blocks and runs to updated blocks and result rows.
PassFunction = Callable[
    [Iterator[Block], Mapping[str, Run]], Iterator[Block | pa.RecordBatch]
]
_Step = Callable[[Iterator], Iterator]


def cache_capacity_bytes(spark: SparkSession) -> float:
    """Return the size in bytes of the largest state that can be cached in memory."""
    return MAX_MEMORY_SHARE * storage_memory(spark)


class StateLineage:
    """The current blocks of a set of runs, and the lineage needed to recompute lost partitions."""

    def __init__(
        self, spark: SparkSession, checkpoint_interval: int, partitions: int | None
    ):
        self._spark = sibling_session(spark, _READ_CONFIG)
        self._wanted_partitions = partitions
        self._checkpoint_interval = checkpoint_interval
        self._rows: DataFrame | None = None
        self._depth = 0
        self._n_partitions = 0
        self._storage: StorageLevel | None = StorageLevel.DISK_ONLY
        self._folder: ManagedFolder | None = None
        self._file_bytes: dict[str, int] = {}
        self._blocks_per_file = 1
        self._unstored: list[_Step] = []
        self._ancestors = ExitStack()

    def begin(
        self, samples: DataFrame, init_fn: InitFunction, runs: Mapping[str, Run]
    ) -> dict[str, MomentAccumulator]:
        """Build the initial blocks from sample rows and return the sums by run."""
        run_layers = [run.settings.layers for run in runs.values()]
        block_bytes = max(
            (block_rows(layers) * stored_bytes(layers) for layers in run_layers),
            default=1,
        )
        self._blocks_per_file = math.ceil(FILE_BYTES / block_bytes)
        with releasing_shuffles(samples.sparkSession):
            self._checkpoint(
                map_batches(
                    samples, _make_step(init_fn, self._share(runs)), PASS_SCHEMA
                )
            )
        return self._sums(self._rows, runs)

    def advance(
        self,
        pass_fn: PassFunction,
        replay_fn: PassFunction,
        runs: Mapping[str, Run],
        keep: bool,
    ) -> dict[str, MomentAccumulator]:
        """Run one pass over the blocks. If ``keep`` is set, its output becomes the current state.

        ``replay_fn`` must yield the same blocks as ``pass_fn``, and no sums.
        """
        broadcast_runs = self._share(runs)
        step = self._pass(pass_fn, broadcast_runs)
        sums_only_step = self._pass(pass_fn, broadcast_runs, keep=False)
        if not keep:
            return self._sums(self._map(sums_only_step, PASS_SCHEMA), runs)
        self._depth += 1
        checkpoint_due = self._depth >= self._checkpoint_interval
        if self._storage is None and (
            checkpoint_due or self._depth > MAX_RECOMPUTED_PASSES
        ):
            return self._rewrite(step, runs)
        if self._storage is None:
            partials = self._map(sums_only_step, PASS_SCHEMA)
            self._unstored.append(_make_step(replay_fn, broadcast_runs))
            return self._sums(partials, runs)
        rows = self._map(step, PASS_SCHEMA)
        if checkpoint_due:
            self._checkpoint(rows)
            return self._sums(self._rows, runs)
        try:
            return self._sums(rows.persist(self._storage), runs)
        finally:
            self._replace_rows(rows)

    def map_blocks(
        self, pass_fn: PassFunction, runs: Mapping[str, Run], schema: StructType
    ) -> DataFrame:
        """Map the current blocks to a DataFrame, which is valid until they are replaced."""
        return self._map(self._pass(pass_fn, self._share(runs)), schema)

    def close(self) -> None:
        """Release the cached blocks, their checkpoint and the broadcast weights."""
        self._replace_rows(None)
        self._ancestors.close()

    def _share(self, runs: Mapping[str, Run]) -> Broadcast:
        n_bytes = sum(run.network.n_bytes for run in runs.values())
        broadcast_runs = broadcast_weights(self._spark, dict(runs), n_bytes)
        # Keep the broadcast alive: recomputing a lost partition needs that pass's weights.
        self._ancestors.callback(broadcast_runs.destroy)
        return broadcast_runs

    def _pass(self, pass_fn: PassFunction, runs: Broadcast, keep: bool = True) -> _Step:
        """Chain pending replays and a new pass, deserializing once and serializing only if ``keep``."""
        steps = [*self._unstored, _make_step(pass_fn, runs)]

        def run_steps(batches: Batches) -> Batches:
            results = read_blocks(batches, runs.value)
            for step in steps:
                results = step(results)
            for result in results:
                if not isinstance(result, Block):
                    yield result
                elif keep:
                    yield result.to_batch()

        return run_steps

    def _map(self, step: _Step, schema: StructType) -> DataFrame:
        if self._storage is None:
            return self._map_files(list(self._file_bytes), step, schema)
        return map_batches(self._rows.filter("split IS NOT NULL"), step, schema)

    def _map_files(
        self,
        file_names: Sequence[str],
        step: _Step,
        schema: StructType,
        target: str | None = None,
    ) -> DataFrame:
        """Apply ``step`` to the given checkpoint files, writing new blocks to ``target`` if set."""
        source = uri(self._spark, self._folder.path)
        n_tasks = min(
            self._partitions(sum(map(self._file_bytes.get, file_names))),
            len(file_names),
        )
        self._n_partitions = n_tasks

        def map_partition(batches: Batches) -> Batches:
            for task_id in (
                value for batch in batches for value in batch["id"].to_pylist()
            ):
                rows = step(read_files(source, file_names[task_id::n_tasks]))
                yield from (
                    write_file(target, file_names[task_id].split(".")[0], rows)
                    if target
                    else rows
                )

        return map_batches(
            self._spark.range(n_tasks, numPartitions=n_tasks), map_partition, schema
        )

    def _checkpoint(self, rows: DataFrame) -> None:
        # Release the previous checkpoint and weights only after the new table is written.
        with self._ancestors.pop_all():
            folder = self._ancestors.enter_context(scratch_folder(self._spark, "state"))
            writer = rows.write.options(
                **_WRITE_OPTIONS, maxRecordsPerFile=self._blocks_per_file
            )
            writer.mode("append").parquet(folder.path)
            self._start_from(folder)
            n_bytes = sum(self._file_bytes.values())
            for config_key in (
                "spark.sql.files.minPartitionNum",
                "spark.sql.files.maxPartitionNum",
            ):
                self._spark.conf.set(config_key, self._partitions(n_bytes))
            self._replace_rows(
                self._spark.read.schema(PASS_SCHEMA).parquet(folder.path)
            )
        self._n_partitions = max(
            len(self._file_bytes), self._rows.rdd.getNumPartitions()
        )
        cores = self._spark.sparkContext.defaultParallelism
        fits_in_memory = n_bytes <= cache_capacity_bytes(self._spark)
        is_large = not fits_in_memory or n_bytes > cores * MAX_CACHED_BYTES_PER_CORE
        if is_large and can_open(uri(self._spark, folder.path)):
            self._storage = None
        else:
            self._storage = (
                StorageLevel.MEMORY_AND_DISK_DESER
                if fits_in_memory
                else StorageLevel.DISK_ONLY
            )

    def _rewrite(
        self, step: _Step, runs: Mapping[str, Run]
    ) -> dict[str, MomentAccumulator]:
        """Checkpoint a pass's output, deleting each old slice once its replacement is written."""
        sums = {name: MomentAccumulator() for name in runs}
        with self._ancestors.pop_all():
            folder = self._ancestors.enter_context(scratch_folder(self._spark, "state"))
            target = uri(self._spark, folder.path)
            for file_names in self._slices():
                slice_sums = self._sums(
                    self._map_files(file_names, step, PASS_SCHEMA, target), runs
                )
                sums = {name: sums[name].merged(slice_sums[name]) for name in runs}
                for name in file_names:
                    self._folder.remove_file(name)
            self._start_from(folder)
        return sums

    def _slices(self) -> Iterator[list[str]]:
        """Yield the checkpoint files in similarly sized slices, with equal file counts per core."""
        cores = self._spark.sparkContext.defaultParallelism
        file_sizes = self._file_bytes
        file_names = list(file_sizes)
        n_bytes = sum(file_sizes.values())
        target_bytes = min(
            max(cores * SLICE_BYTES_PER_CORE, n_bytes / MAX_SLICES), n_bytes / SLICES
        )
        while file_names:
            n_files = cores * max(
                round(target_bytes / (cores * file_sizes[file_names[0]])), 1
            )
            yield file_names[:n_files]
            file_names = file_names[n_files:]

    def _start_from(self, folder: ManagedFolder) -> None:
        # Sort files by size so that round-robin assignment balances the load across tasks.
        files_by_size = sorted(
            folder.files(*SUFFIXES).items(), key=lambda file: (-file[1], file[0])
        )
        self._folder, self._file_bytes = folder, dict(files_by_size)
        self._depth, self._unstored = 0, []

    def _partitions(self, n_bytes: int) -> int:
        return self._wanted_partitions or self._whole_waves(n_bytes)

    def _whole_waves(self, n_bytes: int) -> int:
        """Return a partition count divisible by the core count, so no cores idle in the last wave."""
        cores = self._spark.sparkContext.defaultParallelism
        return cores * (n_bytes // (cores * PARTITION_BYTES) + 1)

    def _replace_rows(self, rows: DataFrame | None) -> None:
        if self._rows is not None and self._rows.is_cached:
            self._rows.unpersist()
        self._rows = rows

    def _sums(
        self, rows: DataFrame, runs: Mapping[str, Run]
    ) -> dict[str, MomentAccumulator]:
        partials = rows.filter("term IS NOT NULL").selectExpr("run", "term", "total")
        if self._n_partitions > FAN_IN:
            partials = merge_totals(partials, ["run"], FAN_IN)
        if (
            self._n_partitions * sum(run.sums_bytes for run in runs.values())
            > MAX_UNMERGED_BYTES
        ):
            partials = merge_totals(partials, ["run"])
        batches_by_run = defaultdict(list)
        for batch in partials.toArrow().to_batches():
            for (name,), run_batch in split_by(batch, ["run"]):
                batches_by_run[name].append(run_batch)
        return {name: read_totals(batches_by_run[name]) for name in runs}


def _make_step(task_fn: InitFunction | PassFunction, runs: Broadcast) -> _Step:
    return lambda inputs: task_fn(inputs, runs.value)
