"""Exact medians for arbitrarily large groups.

Spark's built-in ``median`` holds all distinct values of a group in a single task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, floor, spark_partition_id

from gradfree.session import checkpoint_table


def exact_median(
    df: DataFrame, key: str, value: str, partitions: int | None = None
) -> DataFrame:
    """Return ``<key>, median`` for each non-null key that has a non-null value.

    The key may be a struct. Value counts are range-partitioned, so a large group spans many
    partitions. Per-partition counts identify the partitions containing the middle ranks, and only
    those are searched.
    """
    counts = df.filter(col(value).isNotNull()).groupBy(key, value).count()
    partitioned = counts.repartitionByRange(
        *([partitions] if partitions else []), key, value
    )
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    checkpointed = checkpoint_table(
        partitioned.withColumn("slice", spark_partition_id())
    )

    lower_rank = ceil(col("n") / 2)
    upper_rank = floor(col("n") / 2) + 1
    last_rank = col("last_rank")
    contains_median = (last_rank >= lower_rank) & (
        last_rank - col("count") < upper_rank
    )

    key_window = Window.partitionBy(key)
    median_partitions = (
        checkpointed.groupBy(key, "slice")
        .agg(F.sum("count").alias("count"))
        .withColumn("n", F.sum("count").over(key_window))
        .withColumn("last_rank", F.sum("count").over(key_window.orderBy("slice")))
        .filter(contains_median)
        .select(key, "slice", "n", (last_rank - col("count")).alias("before"))
    )
    partition_window = Window.partitionBy(key, "slice").orderBy(value)
    return (
        checkpointed.join(median_partitions, [key, "slice"])
        .withColumn("last_rank", col("before") + F.sum("count").over(partition_window))
        .filter(contains_median)
        .groupBy(key)
        .agg(avg(value).alias("median"))
    )
