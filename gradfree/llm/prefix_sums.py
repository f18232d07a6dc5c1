"""Distributed prefix sums over a whole table or groups of any size, using only SQL functions.

A window over an entire table or one large group runs in a single task. To avoid this, rows are
range-partitioned by sort key into partitions of roughly equal size. The partition totals are
accumulated into offsets, which are added to a windowed sum within each partition. The choice of
range boundaries affects task balance but never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from gradfree.llm.documents import temp_column_name

_SAMPLES_PER_RANGE = 32


def build_range_partitioner(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[Column, int]:
    """Return an expression for each row's range partition id, and the number of ranges."""
    keys = df.select(*order_by)
    n_rows = keys.count()
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_interval = max(1, -(-n_rows // (n_partitions * _SAMPLES_PER_RANGE)))
    sample = keys.filter(pmod(xxhash64(*order_by), sample_interval) == 0).distinct()
    sorted_keys = sort_array(collect_list(struct(*order_by)))
    bounds = F.filter(
        sorted_keys, lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
    )
    n_bounds, bounds_json = sample.agg(size(bounds), to_json(bounds)).first()
    bounds_literal = from_json(lit(bounds_json), ArrayType(keys.schema))

    def bisect(index: Column, step: Column) -> Column:
        should_advance = get(bounds_literal, index + step - 1) <= struct(*order_by)
        return when(should_advance, index + step).otherwise(index)

    steps = [2**bit for bit in range(n_bounds.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), bisect), n_bounds + 1


def with_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    narrow: DataFrame | None = None,
) -> DataFrame:
    """Add a per-group exclusive prefix sum column for each named integer expression in ``values``.

    Rows are grouped by ``group_by`` and sorted by ``order_by``, ascending with nulls first. Both
    should be narrow columns, because about 32 keys per partition are collected to choose the range
    boundaries; pass wide columns as ``tie_break`` instead. The input is shuffled once. Computing
    boundaries and totals takes extra passes, which use ``narrow``, if given: a projection of the
    same rows that is cheaper to scan.
    """
    range_col = temp_column_name("range")
    offset_col = temp_column_name("carried")
    narrow = df if narrow is None else narrow
    range_id, n_ranges = build_range_partitioner(narrow, [*group_by, *order_by])

    def sum_preceding(window: Window, exprs: Mapping[str, Column]) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: F.sum(expr).over(preceding).alias(name)
            for name, expr in exprs.items()
        }

    ranges = narrow.withColumn(range_col, range_id).groupBy(range_col, *group_by)
    totals = ranges.agg(*(F.sum(value).alias(name) for name, value in values.items()))
    offset_sums = sum_preceding(
        Window.partitionBy(*group_by).orderBy(range_col), {n: col(n) for n in values}
    )
    # Only a range's first group can start in an earlier range, so there is at most one row per range.
    offsets = totals.select(
        struct(range_col, *group_by, *offset_sums.values()).alias(offset_col)
    ).filter(col(offset_col)[next(iter(values))].isNotNull())
    local_sums = sum_preceding(
        Window.partitionBy(range_col, *group_by).orderBy(*order_by, *tie_break), values
    )
    join_condition = [
        col(name).eqNullSafe(col(offset_col)[name]) for name in (range_col, *group_by)
    ]
    return (
        df.withColumn(range_col, range_id)
        .repartitionById(n_ranges, range_col)
        .withColumns(local_sums)
        .join(broadcast(offsets), join_condition, "left")
        .withColumns(
            {n: zeroifnull(n) + zeroifnull(col(offset_col)[n]) for n in values}
        )
        .drop(range_col, offset_col)
    )
