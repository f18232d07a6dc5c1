"""The training loop: one Spark job per sweep, for any number of concurrent runs.

Samples are shuffled once, after which their state stays on the executors. Each sweep broadcasts the
weights, updates the state, and collects only sums whose size depends on the layer widths.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    size,
)
from pyspark.sql.types import StructType

from gradfree.digits import TRAIN
from gradfree.functions.batches import Batches, split_by, to_vectors
from gradfree.run import Run
from gradfree.session import batch_keys_by_size, local_table, releasing_shuffles
from gradfree.sources.files import scratch_folder
from gradfree.training.blocks import Block, stored_bytes, totals_to_batches
from gradfree.training.lineage import StateLineage, cache_capacity_bytes
from gradfree.training.starts import StateInitializer, random_start, stored_start
from gradfree.training.sweep import EpochReport, Memory, RunProgress, SamplePass

CHECKPOINT_INTERVAL = 10
MAX_RUNS_IN_EVERY_PARTITION = 16

# Adding state makes samples many times larger, so use small row groups to allow small input splits.
SAMPLE_GROUP_BYTES = 4 * 2**20

HISTORY_SCHEMA = (
    "run string, epoch int, split string, n bigint, loss double, accuracy double, "
    "residual double, stale_epochs int, best_epoch int"
)

_log = logging.getLogger(__name__)


class Trainer:
    """Trains multiple runs concurrently. Use as a context manager to release its resources.

    Args:
        samples: ``sample_id``, ``features`` and either a ``target`` vector or an integer ``label``.
        runs: Runs keyed by name. Each trains until its own stopping criteria are met.
        roles: Map column from run name to the sample's split, for each run that uses the sample.
            Only ``train`` affects weights and only ``validation`` affects early stopping; all
            splits are evaluated. By default, every run uses every sample with its ``split`` value.
        start: Initializer for the per-sample state, from ``training.starts``.
        partitions: Approximate number of tasks per sweep. By default, based on the state size.
        is_spread: Whether the samples have already been shuffled by ID, for example during
            deduplication. If so, they are not shuffled again.
        memory: Per-run memory representing earlier samples that are not reprocessed.
        checkpoint_interval: Maximum number of sweeps between state checkpoints.
    """

    def __init__(
        self,
        samples: DataFrame,
        runs: Mapping[str, Run],
        roles: Column | None = None,
        start: StateInitializer = random_start,
        partitions: int | None = None,
        is_spread: bool = False,
        memory: Mapping[str, Memory] | None = None,
        checkpoint_interval: int = CHECKPOINT_INTERVAL,
    ):
        self.reports: list[EpochReport] = []
        self._spark = samples.sparkSession
        self._has_state = False
        self._lineage = StateLineage(self._spark, checkpoint_interval, partitions)
        try:
            run_samples = _explode_by_run(samples, runs, roles, start)
            partitioned = _place(run_samples, len(runs), partitions, is_spread)
            sums = self._lineage.begin(
                partitioned, partial(_initialize_partition, start=start), runs
            )
            self._progress = {
                name: RunProgress(name, run, sums[name], (memory or {}).get(name))
                for name, run in runs.items()
            }
        except BaseException:
            self.close()
            raise

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        """Release the cached state, its checkpoint and the broadcast weights."""
        self._lineage.close()

    @property
    def runs(self) -> dict[str, Run]:
        """All runs as of the last completed sweep."""
        return {name: progress.run for name, progress in self._progress.items()}

    @property
    def finished(self) -> bool:
        """Whether every run has reached its last epoch or been stopped early."""
        return not any(run.sweeps_left for run in self.runs.values())

    @property
    def start_reports(self) -> list[EpochReport]:
        """Metrics from before this trainer's first sweep, for runs that needed no warm-up."""
        return [
            report
            for progress in self._progress.values()
            for report in progress.start_reports
        ]

    def sweep(self, keep_state: bool = False) -> list[EpochReport]:
        """Advance every active run by one sweep. Warm-up sweeps produce no reports.

        With ``keep_state``, :meth:`state` is available afterwards.
        """
        active = [
            progress for progress in self._progress.values() if progress.run.sweeps_left
        ]
        if not active:
            return []
        start_time = time.perf_counter()
        # After the final sweep, blocks are needed only to expose the state or replace a stale one.
        is_last = all(progress.run.sweeps_left == 1 for progress in active)
        keep_blocks = not is_last or keep_state or self._has_state
        for progress in active:
            progress.refit()
        advance_fn = partial(_advance_partition, keep_state=keep_state)
        recompute_fn = partial(advance_fn, is_redone=True)
        sums = self._lineage.advance(
            advance_fn, recompute_fn, self.runs, keep=keep_blocks
        )
        self._has_state = keep_state
        reports = [
            report
            for progress in active
            for report in progress.record(sums[progress.name])
        ]
        self.reports.extend(reports)
        _log_sweep(time.perf_counter() - start_time, reports)
        return reports

    def finish(self) -> TrainingResult:
        """Run sweeps until every run has finished."""
        while not self.finished:
            self.sweep()
        return TrainingResult(self._spark, self.runs, self.reports, self.start_reports)

    def state(self) -> DataFrame:
        """Return ``run, sample_id, features, target, z1, z2, ..., multiplier`` per training sample.

        ``stored_start`` can resume from these rows. Write them out before the next sweep or the end
        of the ``with`` block, as both release the underlying data. Runs that finished in a sweep
        without ``keep_state`` have no rows.
        """
        if not self._has_state and not self.finished:
            raise RuntimeError(
                "the state is only available after a sweep with keep_state"
            )
        depth = max(
            (len(run.settings.layers) - 1 for run in self.runs.values()), default=3
        )
        vectors = ["features", "target", *state_columns(depth)]
        schema = "run string, sample_id bigint, " + ", ".join(
            f"{v} array<double>" for v in vectors
        )
        unstack_fn = partial(_unstack_partition, vectors=vectors)
        return self._lineage.map_blocks(
            unstack_fn, self.runs, StructType.fromDDL(schema)
        )


@dataclass(frozen=True)
class TrainingResult:
    """Finished runs and their epoch reports."""

    spark: SparkSession
    runs: dict[str, Run]
    reports: Sequence[EpochReport]
    start_reports: Sequence[EpochReport] = ()

    def history(self) -> DataFrame:
        """Return one row per run, epoch and non-empty split, with the fields of ``EpochReport``."""
        return history_table(self.spark, self.reports)

    def final_reports(self) -> dict[str, dict[str, EpochReport]]:
        """Return the reports for the final weights, keyed by run and non-empty split."""
        final = {name: {} for name in self.runs}
        for report in self.reports:
            final[report.run][report.split] = report
        return final

    def final_metrics(self) -> DataFrame:
        """Return the rows of :meth:`history` for each run's final weights."""
        final = [
            report
            for splits in self.final_reports().values()
            for report in splits.values()
        ]
        return history_table(self.spark, final)


def train(samples: DataFrame, runs: Mapping[str, Run], **options) -> TrainingResult:
    """Train runs to completion. Accepts the same arguments as :class:`Trainer`.

    Runs share passes over the samples as long as their weights can be broadcast together. Runs on
    the same samples are trained in sequential batches if their states cannot be cached together, so
    a hyperparameter search needs only enough space for its largest candidate.
    """
    finished_runs, reports, start_reports = {}, [], []
    run_batches = _batch_runs(samples, runs, options.get("roles"))
    with ExitStack() as stack:
        if len(run_batches) > 1:
            scratch_dir = stack.enter_context(
                scratch_folder(samples.sparkSession, "samples")
            )
            samples = _written(samples, runs, options, scratch_dir.path)
            options["roles"] = col("roles")
        for run_batch in run_batches:
            with Trainer(
                samples, {name: runs[name] for name in run_batch}, **options
            ) as trainer:
                result = trainer.finish()
            finished_runs |= result.runs
            reports += result.reports
            start_reports += result.start_reports
    return TrainingResult(samples.sparkSession, finished_runs, reports, start_reports)


def history_table(spark: SparkSession, reports: Sequence[EpochReport]) -> DataFrame:
    """Convert epoch reports to a DataFrame."""
    return local_table(spark, reports, HISTORY_SCHEMA)


def state_columns(depth: int) -> list[str]:
    """Return the per-sample state column names for a network with ``depth`` weight matrices."""
    return [*(f"z{layer}" for layer in range(1, depth + 1)), "multiplier"]


def sample_columns(samples: DataFrame) -> list[Column | str]:
    """Return the sample columns required by a pass."""
    target_col = "target" if "target" in samples.columns else "label"
    return [col("sample_id").cast("bigint"), "features", target_col]


def roles_for_all_runs(runs: Mapping[str, Run]) -> Column:
    """Build a roles column that maps every run name to the sample's ``split`` value."""
    names = lit(list(runs)).cast("array<string>")
    return map_from_arrays(names, array_repeat("split", len(runs)))


def _batch_runs(
    samples: DataFrame, runs: Mapping[str, Run], roles: Column | None
) -> list[list[str]]:
    """Group run names into batches to be trained sequentially."""
    batches = batch_keys_by_size({name: run.sums_bytes for name, run in runs.items()})
    if len(batches) == len(runs):
        return batches
    roles = roles_for_all_runs(runs) if roles is None else roles
    run_samples = samples.select(
        size(roles).alias("n_roles"), explode(roles).alias("run", "split")
    )
    count_exprs = count_if(col("split") == TRAIN), count_if(col("split") != TRAIN)
    by_run = run_samples.filter(col("run").isin(list(runs))).groupBy("run")
    sizes, max_roles = dict.fromkeys(runs, 0), 1
    with releasing_shuffles(samples.sparkSession):
        run_counts = by_run.agg(*count_exprs, F.max("n_roles")).collect()
    for name, n_train, n_held_out, n_roles in run_counts:
        layers = runs[name].settings.layers
        max_roles = max(max_roles, n_roles)
        sizes[name] = n_train * stored_bytes(layers) + n_held_out * stored_bytes(
            layers, False
        )
    # Runs on disjoint subsets need no more space than a single run on the full dataset.
    single_run_bytes = max(*sizes.values(), sum(sizes.values()) / max_roles)
    max_bytes = max(cache_capacity_bytes(samples.sparkSession), single_run_bytes)
    return [
        sub_batch
        for batch in batches
        for sub_batch in batch_keys_by_size(
            {name: sizes[name] for name in batch}, max_bytes
        )
    ]


def _written(
    samples: DataFrame, runs: Mapping[str, Run], options: Mapping, path: str
) -> DataFrame:
    """Materialize the required columns and ``roles`` to Parquet for reuse across run batches."""
    roles = (
        roles_for_all_runs(runs) if options.get("roles") is None else options["roles"]
    )
    state_cols = _initial_state_columns(runs, options.get("start", random_start))
    selected_df = samples.select(
        roles.alias("roles"), *sample_columns(samples), *state_cols
    )
    with releasing_shuffles(samples.sparkSession):
        writer = selected_df.write.option("parquet.block.size", SAMPLE_GROUP_BYTES)
        writer.mode("append").parquet(path, compression="zstd")
    return samples.sparkSession.read.schema(selected_df.schema).parquet(path)


def _initial_state_columns(
    runs: Mapping[str, Run], start: StateInitializer
) -> list[str]:
    depth = max((len(run.settings.layers) - 1 for run in runs.values()), default=0)
    return state_columns(depth) if start is stored_start else []


def _explode_by_run(
    samples: DataFrame,
    runs: Mapping[str, Run],
    roles: Column | None,
    start: StateInitializer,
) -> DataFrame:
    """Explode each sample into one row per run that uses it."""
    role = explode(roles_for_all_runs(runs) if roles is None else roles).alias(
        "run", "split"
    )
    run_samples = samples.select(
        role, *sample_columns(samples), *_initial_state_columns(runs, start)
    )
    return run_samples.filter(col("run").isin(list(runs)) & col("split").isNotNull())


def _place(
    members: DataFrame, n_runs: int, partitions: int | None, is_spread: bool
) -> DataFrame:
    if partitions:
        return members.repartition(partitions)
    # Each partition emits sums for every run it contains, so partition by run when there are many.
    # Unlike a plain repartition, a rebalance splits skewed keys across partitions.
    if n_runs > MAX_RUNS_IN_EVERY_PARTITION:
        return members.hint("rebalance", "run")
    return members if is_spread else members.hint("rebalance", "sample_id")


def _log_sweep(seconds: float, reports: Sequence[EpochReport]) -> None:
    _log.info("%s sweep took %.1f s", "training" if reports else "warm-up", seconds)
    for run, epoch, split, _, loss, accuracy, *_ in reports:
        _log.info(
            "%s, epoch %d, %s: loss %.6f, accuracy %.4f",
            run,
            epoch,
            split,
            loss,
            accuracy,
        )


class _PassesByRun(dict):
    """Per-task mapping from run name to a lazily created :class:`SamplePass`."""

    def __init__(self, runs: Mapping[str, Run], is_redone: bool = False):
        self._runs = runs
        self._is_redone = is_redone

    def __missing__(self, name: str) -> SamplePass:
        self[name] = SamplePass(self._runs[name], self._is_redone)
        return self[name]

    def partial_sums(self) -> Batches:
        for name, sample_pass in self.items():
            yield from totals_to_batches(name, sample_pass.totals)


def _initialize_partition(
    batches: Batches, runs: Mapping[str, Run], start: StateInitializer
) -> Batches:
    passes = _PassesByRun(runs)
    for batch in batches:
        for (name, split), rows in split_by(batch, ["run", "split"]):
            for block in passes[name].enter(name, split, rows, start):
                yield block.to_batch()
    yield from passes.partial_sums()


def _advance_partition(
    blocks: Iterator[Block],
    runs: Mapping[str, Run],
    keep_state: bool,
    is_redone: bool = False,
) -> Iterator[Block | pa.RecordBatch]:
    passes = _PassesByRun(runs, is_redone)
    for block in blocks:
        if runs[block.run].sweeps_left:
            block = passes[block.run].advance(block, keep_state)
        yield block
    yield from passes.partial_sums()


def _unstack_partition(
    blocks: Iterator[Block], runs: Mapping[str, Run], vectors: list[str]
) -> Batches:
    for block in blocks:
        if not block.pre_activations:
            continue
        n_rows = len(block.sample_ids)
        names = ["features", "target", *state_columns(len(block.pre_activations))]
        matrices = [
            block.features,
            block.targets,
            *block.pre_activations,
            block.multiplier,
        ]
        columns = {
            name: to_vectors(matrix.astype(float))
            for name, matrix in zip(names, matrices)
        }
        null_column = pa.nulls(n_rows, pa.list_(pa.float64()))
        yield pa.record_batch(
            {"run": pa.repeat(block.run, n_rows), "sample_id": block.sample_ids}
            | {name: columns.get(name, null_column) for name in vectors}
        )
