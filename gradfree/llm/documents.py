"""Input helpers shared by the operators: ids, sizes and temporary column names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    regexp_count,
    transform,
    when,
)

QUANTISED_LIMIT = 2**61


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Return one (integer id, content) row per id, for operators that reference rows by id.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the maximum content
    value is kept. The content column is shuffled only if duplicates exist.
    """
    df = df.select(col(id_col).cast("long"), content_col).filter(
        col(id_col).isNotNull()
    )
    if df.groupBy(id_col).count().filter(col("count") > 1).isEmpty():
        return df
    return df.groupBy(id_col).agg(F.max(content_col).alias(content_col))


def utf8(text: Column) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Cast each element to double, multiply by ``scale`` and round down to an integer.

    Elements that are not finite, or whose scaled magnitude exceeds ``QUANTISED_LIMIT``, become null.
    """

    def quantise(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return when(F.abs(scaled) <= QUANTISED_LIMIT, floor(scaled))

    return transform(embedding, quantise)


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int}"
