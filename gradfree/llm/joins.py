"""Join rows to per-key aggregates when the join key may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gradfree.llm.documents import temp_column_name


def join_summaries(
    df: DataFrame, summaries: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join null-safely on ``key`` so that adaptive query execution can split skewed partitions.

    A plain join would reuse the partitioning of the aggregation that produced ``summaries``, which
    prevents skew splitting. The null-safe comparison forces a separate shuffle of ``summaries``.
    """
    right_key = temp_column_name(key)
    condition = col(key).eqNullSafe(col(right_key))
    return df.join(summaries.withColumnRenamed(key, right_key), condition, how).drop(
        right_key
    )
