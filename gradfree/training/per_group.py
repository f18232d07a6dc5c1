"""Training and scoring with one network per group (e.g. per writer), for any group count or size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradfree import session
from gradfree.digits import TRAIN
from gradfree.functions.batches import apply_tiled, split_by, to_matrix, to_vectors
from gradfree.functions.vectors import predict_class
from gradfree.network import Network
from gradfree.operators.samples import held
from gradfree.operators.scoring import broadcast_networks
from gradfree.run import Run
from gradfree.settings import Settings
from gradfree.sources.files import scratch_folder
from gradfree.sources.networks import unit_rows
from gradfree.sources.store import Commit
from gradfree.training.blocks import sample_bytes
from gradfree.training.starts import random_start
from gradfree.training.sweep import EpochReport, RunProgress, SamplePass
from gradfree.training.trainer import sample_columns, train

MAX_TASK_BYTES = 64 * 2**20
MAX_GROUPS_PER_WAVE = 1000
TASKS_PER_CORE = 2

# The table of large groups is replicated once per salt to avoid skew when it is joined.
SALTS = 1024

MODELS_TABLE = "group_networks"

_MODEL_COLUMNS = (
    "metrics array<struct<split: string, n: bigint, loss: double, accuracy: double>>, "
    "units array<struct<layer: int, out_idx: int, weights: array<double>>>"
)


def train_per_group(
    samples: DataFrame,
    key: str,
    settings: Settings,
    commit: Commit,
    max_task_rows: int | None = None,
) -> DataFrame:
    """Train and store a network for each non-null key that has a training sample.

    Returns the stored table ``<key>, metrics, units``: each split's final metrics and the weights.

    A group of up to ``max_task_rows`` samples is trained entirely within one task, with many groups
    per task. Larger groups are never loaded into a single task: they are trained together by the
    distributed trainer. Both paths produce the same network.
    """
    spark = samples.sparkSession
    settings = replace(settings, report_every_epoch=False)
    max_task_rows = max_task_rows or MAX_TASK_BYTES // sample_bytes(settings.layers)
    keyed_df = samples.where(col(key).isNotNull()).select(
        key, "split", *sample_columns(samples)
    )
    with held(keyed_df), scratch_folder(spark, "groups") as scratch:
        # Materialize the table so that Spark knows its size and broadcasts it only if it is small.
        _find_large_groups(keyed_df, key, max_task_rows).write.parquet(
            f"{scratch.path}/large"
        )
        large_groups = spark.read.parquet(f"{scratch.path}/large")

        # Groups are compute-heavy relative to their size, so partitions must not be coalesced.
        min_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        n_tasks = max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        small_group_samples = _join_large(
            keyed_df, large_groups, key, "anti"
        ).repartition(n_tasks, key)
        commit.replace(
            MODELS_TABLE, _train_small_groups(small_group_samples, key, settings)
        )

        for batch_df in _batch_large_groups(
            keyed_df, large_groups, key, settings, f"{scratch.path}/waves"
        ):
            commit.append(MODELS_TABLE, _train_large_groups(batch_df, key, settings))
    return commit.read(MODELS_TABLE)


def score_by_group(
    samples: DataFrame,
    models: DataFrame,
    key: str,
    settings: Settings,
    max_task_rows: int | None = None,
    fallback: Network | None = None,
) -> DataFrame:
    """Score each sample with its group's network or ``fallback``; scores are null without either.

    ``features`` is replaced by ``used_own``, ``scores`` and ``prediction``. Group weights are
    cogrouped with their samples rather than broadcast. Large groups are salted into shards, and the
    weights are replicated to each shard.
    """
    broadcast_fallback = broadcast_networks([fallback] if fallback else [])
    max_task_rows = max_task_rows or MAX_TASK_BYTES // sample_bytes(settings.layers)
    large_groups = session.checkpoint_table(
        _find_large_groups(samples, key, max_task_rows)
    )
    n_shards = coalesce(ceil(col("large_size") / max_task_rows), lit(1))
    salted_samples = _join_large(samples, large_groups, key, "left").select(
        *samples.columns, pmod(xxhash64("sample_id"), n_shards).alias("share")
    )
    sized_models = models.join(
        large_groups.where("salt = 0"), col(key) == col("large_key"), "left"
    )
    shard_id = explode(sequence(lit(0), n_shards - 1)).alias("share")
    replicated_models = sized_models.select(key, "units", shard_id)
    passthrough_schema = samples.drop("features").schema

    def score_shard(rows: pa.Table, model: pa.Table) -> pa.Table:
        scores = pa.nulls(rows.num_rows, pa.list_(pa.float64()))
        group_networks = [
            _network_from_units(units.values, settings) for units in model["units"]
        ]
        if rows.num_rows and (networks := group_networks + broadcast_fallback.value):
            features = to_matrix(rows["features"].combine_chunks(), settings.layers[0])
            scores = to_vectors(apply_tiled(networks[0].scores, features))
        output = rows.select(passthrough_schema.names).append_column(
            "used_own", pa.repeat(bool(group_networks), len(rows))
        )
        return output.append_column("scores", scores)

    schema = StructType(
        [
            *passthrough_schema,
            *StructType.fromDDL("used_own boolean, scores array<double>"),
        ]
    )
    cogrouped = salted_samples.groupBy(key, "share").cogroup(
        replicated_models.groupBy(key, "share")
    )
    scored_df = cogrouped.applyInArrow(score_shard, schema)
    return scored_df.withColumn("prediction", predict_class(col("scores")))


def _find_large_groups(samples: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return ``large_key, large_size, salt`` for groups over ``max_rows``, one row per salt."""
    group_sizes = samples.groupBy(col(key).alias("large_key")).agg(
        count("*").alias("large_size")
    )
    salt = explode(sequence(lit(0), lit(SALTS - 1)))
    return group_sizes.where(col("large_size") > max_rows).withColumn("salt", salt)


def _join_large(
    samples: DataFrame, large_groups: DataFrame, key: str, how: str
) -> DataFrame:
    salt_matches = pmod(F.hash("sample_id"), lit(SALTS)) == col("salt")
    return samples.join(
        large_groups, col(key).eqNullSafe(col("large_key")) & salt_matches, how
    )


def _model_schema(samples: DataFrame, key: str) -> StructType:
    return StructType([samples.schema[key], *StructType.fromDDL(_MODEL_COLUMNS)])


def _train_small_groups(samples: DataFrame, key: str, settings: Settings) -> DataFrame:
    session.ship_package(samples.sparkSession)
    schema = _model_schema(samples, key)
    arrow_schema = to_arrow_schema(schema)

    def train_group(group: pa.Table) -> pa.Table:
        (rows,) = group.sort_by("sample_id").combine_chunks().to_batches()
        if TRAIN not in rows["split"].unique().to_pylist():
            return arrow_schema.empty_table()
        model = _model_row(key, rows[key][0].as_py(), *_train_in_task(rows, settings))
        return pa.Table.from_pylist([model], arrow_schema)

    return samples.groupBy(key).applyInArrow(train_group, schema)


def _train_in_task(
    rows: pa.RecordBatch, settings: Settings
) -> tuple[Run, list[EpochReport]]:
    run = Run.start(settings)
    init_pass = SamplePass(run)
    blocks = [
        block
        for (split,), split_rows in split_by(rows, ["split"])
        for block in init_pass.enter("group", split, split_rows, random_start)
    ]
    progress = RunProgress("group", run, init_pass.totals)
    reports = []
    while sweeps_left := progress.run.sweeps_left:
        sweep = SamplePass(progress.refit())
        if sweeps_left > 1:
            blocks = [sweep.advance(block) for block in blocks]
        else:
            for block in blocks:
                sweep.evaluate(block)
        reports = progress.record(sweep.totals)
    return progress.run, reports


def _batch_large_groups(
    samples: DataFrame, large_groups: DataFrame, key: str, settings: Settings, path: str
) -> Iterator[DataFrame]:
    """Yield the large groups' samples in batches, each with a bounded number of whole groups."""
    max_broadcast_groups = max(
        session.MAX_BROADCAST_BYTES // Run.start(settings).sums_bytes, 1
    )
    n_batches = math.ceil(
        large_groups.count() / SALTS / min(max_broadcast_groups, MAX_GROUPS_PER_WAVE)
    )
    large_group_samples = _join_large(samples, large_groups, key, "semi")
    if n_batches == 1:
        yield large_group_samples
    elif n_batches > 1:
        batch_id = pmod(xxhash64(key), lit(n_batches))
        large_group_samples.withColumn("wave", batch_id).write.partitionBy(
            "wave"
        ).parquet(path)
        staged_df = samples.sparkSession.read.parquet(path)
        yield from (
            staged_df.where(col("wave") == n).drop("wave") for n in range(n_batches)
        )


def _train_large_groups(samples: DataFrame, key: str, settings: Settings) -> DataFrame:
    name_col = col(key).cast("string")
    groups = (
        samples.where(col("split") == TRAIN)
        .select(name_col.alias("name"), key)
        .distinct()
    )
    keys_by_run = dict(session.collect_small(groups, 2 * MAX_GROUPS_PER_WAVE))
    runs = {run_name: Run.start(settings) for run_name in keys_by_run}
    result = train(samples, runs, roles=create_map(name_col, "split"))
    models = [
        _model_row(
            key, keys_by_run[run_name], result.runs[run_name], list(reports.values())
        )
        for run_name, reports in result.final_reports().items()
    ]
    schema = _model_schema(samples, key)
    table = pa.Table.from_pylist(models, to_arrow_schema(schema))
    return samples.sparkSession.createDataFrame(table, schema)


def _model_row(
    key: str, value: object, run: Run, reports: Sequence[EpochReport]
) -> dict:
    return {
        key: value,
        "metrics": [
            (report.split, report.n, report.loss, report.accuracy) for report in reports
        ],
        "units": unit_rows(run.network).to_struct_array().combine_chunks(),
    }


def _network_from_units(units: pa.StructArray, settings: Settings) -> Network:
    layers = split_by(pa.RecordBatch.from_struct_array(units), ["layer"])
    weights = tuple(np.array(to_matrix(rows["weights"])) for _, rows in layers)
    return Network(weights, settings.activation, settings.input_divisor)
