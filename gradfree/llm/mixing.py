"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected number of copies, which is usually fractional. The
cumulative sum of these values, shifted by a random offset, assigns each document an interval, and
the document is emitted once per integer in that interval. Its copy count is therefore the expected
value rounded up or down, without bias. Documents are sorted by size, which keeps each source's word
count within one document of its target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gradfree.llm.documents import temp_column_name, word_count
from gradfree.llm.prefix_sums import with_prefix_sums
from gradfree.llm.workspace import materialize, workspace
from gradfree.session import local_table

# Copy counts use fixed-point integers (units of 2 ** -24), so results don't depend on summation order.
_FRACTION_BITS = 24

# A mapping from source name to weight, or a sequence of weights cycled over the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (``doc_id``, ``source``, ``text``) to sample.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each source
    is capped at ``max_copies`` times its own word count, and any excess is redistributed to the
    others by weight. A null source is treated as a regular source that sorts last. Sources missing
    from a weight mapping get zero weight. Null or blank texts have zero words but are still sampled.
    Rows are deduplicated on id, source and text, with nulls treated as equal. Long texts are counted
    in full and never split or truncated. Other columns are ignored, and empty input returns no rows.

    Returns one row per document with ``doc_id``, ``source``, ``text_hash``, its ``size`` in words,
    its source's ``source_size`` and ``target``, and the number of ``copies`` to emit.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_copies) < 0:
        raise ValueError("expected weights, and no weight, budget or limit below 0")
    with workspace(docs.sparkSession, "mixing") as ws:
        doc_sizes = docs.select(
            *_document_key_columns(), word_count(col("text")).alias("size")
        )
        doc_sizes = ws.store(doc_sizes.distinct())
        sources = ws.store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = _with_targets(
            ws.store(_with_weights(sources, weights)), budget, max_copies
        )

        source_targets = sources.withColumnRenamed("source", "name")
        sampling_rate = zeroifnull(try_divide("target", "source_size"))
        doc_rates = doc_sizes.join(
            source_targets, col("source").eqNullSafe(col("name"))
        ).withColumn("due", F.round(sampling_rate * 2**_FRACTION_BITS).cast("long"))
        cumulative_rates = with_prefix_sums(
            ws.store(doc_rates),
            {"before": col("due")},
            ["size", "doc_id", "text_hash"],
            ["source"],
        )
        start = col("before") + pmod(xxhash64(lit(seed), "source"), 2**_FRACTION_BITS)
        int_bounds = [
            shiftright(bound, _FRACTION_BITS) for bound in (start, start + col("due"))
        ]
        plan = cumulative_rates.select(
            *doc_sizes.columns,
            "source_size",
            "target",
            (int_bounds[1] - int_bounds[0]).alias("copies"),
        )
        return materialize(plan, "mixture")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Sample documents according to :func:`plan_mixture`, returning one full row per copy.

    For duplicate rows of a document, the non-key columns come from an arbitrary row.
    """
    key_col = temp_column_name("document")
    copies_col = temp_column_name("copies")
    plan = plan_mixture(docs, weights, budget, max_copies, seed).filter(
        col("copies") > 0
    )
    plan = plan.select(struct("doc_id", "source", "text_hash"), "copies").toDF(
        key_col, copies_col
    )
    sampled = (
        docs.withColumn(key_col, struct(*_document_key_columns()))
        .dropDuplicates([key_col])
        .join(plan, key_col)
    )
    return sampled.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def _document_key_columns() -> list[Column]:
    return [col("doc_id"), col("source"), xxhash64("text").alias("text_hash")]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = local_table(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
        weight = zeroifnull("weight")
    else:
        sources = sources.withColumn("unnamed", col("source").isNull())
        sources = with_prefix_sums(sources, {"rank": lit(1)}, ["unnamed", "source"])
        weight_array = lit([float(weight) for weight in weights])
        weight = get(weight_array, pmod("rank", len(weights)).cast("int"))
    return sources.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_copies: float) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Words per unit of weight are increased until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * float(max_copies)
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * words_per_weight >= cap)
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("words"),
            zeroifnull(F.sum(when(is_capped, col("source_size")))).alias("full_words"),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        remaining = budget * stats.words - max_copies * stats.full_words
        words_per_weight = max(words_per_weight, remaining / float(stats.open_weight))
        n_capped = stats.n_full
