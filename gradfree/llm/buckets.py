"""Cluster similar documents, given buckets such that every similar pair shares at least one.

Candidate pairs are never materialised. Documents are partitioned into *tiles* of bounded size, and
a task compares the documents of a tile until their connected components are known. For a group of
duplicates, this takes one comparison per member. There are two passes:

1. Each bucket is split into tiles, and each document is assigned to at most two: one from its
   largest bucket and one from an arbitrary bucket. This connects the tiles of a large group of
   duplicates.
2. A bucket that still spans several components may have a missing edge. Its *outsiders*, the
   members outside its largest component, are compared with all its members, block by block.

Pages generated from the same template share buckets without being similar, so nearly all are
outsiders. When the outsiders exceed one block, the members are instead rebucketed by each of their
rarest elements; see ``jaccard``. No edge is missed regardless of bucket size, and the cost is
quadratic only for documents that share rare elements without being similar.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gradfree.llm.arrays import duplicate_run_mask, run_start_mask, runs
from gradfree.llm.chunks import map_groups
from gradfree.llm.components import LINKS_SCHEMA, connected_components
from gradfree.llm.joins import join_summaries
from gradfree.llm.workspace import Workspace

BLOCK_BYTES = 2**21
_DOCUMENT_BYTES = 2**10

# Given a chunk's contents, returns a function mapping (row, candidate rows) to the matching rows.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def with_representative(rows: DataFrame, digest: str) -> DataFrame:
    """Add ``representative``, the minimum ``doc_id`` per digest. Null digests never match."""
    by_digest = rows.filter(col(digest).isNotNull()).groupBy(digest)
    stats = by_digest.agg(
        F.min("doc_id").alias("representative"), count("*").alias("n")
    )
    joined = join_summaries(rows, stats.filter(col("n") > 1).drop("n"), digest, "left")
    return joined.withColumn("representative", coalesce("representative", "doc_id"))


def components_within_buckets(
    members: DataFrame,
    contents: DataFrame,
    matcher: Matcher,
    workspace: Workspace,
    block_bytes: int = BLOCK_BYTES,
    prefix_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find connected components of documents that share a bucket and match under ``matcher``.

    ``members`` has ``doc_id``, ``bucket`` and ``n_bytes`` (the content size). ``contents`` has
    ``doc_id`` and ``content``. ``prefix_fn`` computes ``jaccard.prefixes`` for a subset of the
    contents; omit it if the buckets are already keyed by rare elements. The output format is the
    same as for ``connected_components``.
    """
    candidates = workspace.store(
        _find_candidates(members, block_bytes).join(contents, "doc_id")
    )
    first_pass = candidates.withColumnRenamed("doc_id", "component_id")
    components = connected_components(_link_tiles(first_pass, matcher), workspace)

    labelled = _with_components(candidates.drop("content"), components)
    tiled = labelled.select("*", col("tiles")[0].alias("tile"), inline("buckets"))
    unresolved = workspace.store(
        _filter_unresolved_members(tiled.withColumn("leads", lit(True)))
    )
    loads = (
        unresolved.filter("outsider")
        .groupBy("head")
        .agg(F.sum("load").alias("outside"))
    )
    max_load = loads.agg(F.max("outside")).first()[0]
    if max_load is None:
        return components
    if prefix_fn and max_load > block_bytes:
        sized = join_summaries(unresolved, loads, "head")
        is_hot = col("outside") > block_bytes
        hot = candidates.join(sized.filter(is_hot), "doc_id", "semi").select(
            "doc_id", "content"
        )
        refined = _filter_unresolved_members(
            _rebucket_by_element(workspace.store(prefix_fn(hot)), labelled)
        )
        unresolved = workspace.store(
            sized.filter(~is_hot).drop("outside").unionByName(refined)
        )
    tile_assignments = _meetings(unresolved, block_bytes)
    second_pass = tile_assignments.join(
        candidates.select("doc_id", "content"), "doc_id"
    )
    edges = workspace.store(_link_tiles(second_pass, matcher))
    return (
        components
        if edges.isEmpty()
        else connected_components(components.union(edges), workspace)
    )


def _find_candidates(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return documents that share a bucket, with ``load``, shared ``buckets`` and ``tiles``."""
    members = members.withColumn("load", col("n_bytes") + _DOCUMENT_BYTES)
    buckets = members.groupBy("bucket").agg(
        count("*").alias("n"),
        F.min("doc_id").alias("head"),
        ceil(F.sum("load") / block_bytes).alias("n_tiles"),
    )
    salt = xxhash64("doc_id", "bucket")
    tile = xxhash64("bucket", pmod(salt, "n_tiles"))
    tiles = array(max_by(tile, struct("n", "bucket")), min_by(tile, salt))
    shared = join_summaries(members, buckets.filter(col("n") > 1), "bucket")
    return shared.groupBy("doc_id").agg(
        F.max("load").alias("load"),
        collect_list(struct("bucket", "head")).alias("buckets"),
        array_distinct(tiles).alias("tiles"),
    )


def _with_components(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and, for non-root documents, the component's edge ``count``."""
    sized = join_summaries(components, components.groupBy("parent").count(), "parent")
    joined = candidates.join(sized, col("doc_id") == col("node"), "left")
    return joined.withColumn("component_id", coalesce("parent", "doc_id"))


def _rebucket_by_element(prefixes: DataFrame, labelled: DataFrame) -> DataFrame:
    """Bucket documents by prefix element, each in its own tile to mark it as not yet compared."""
    members = prefixes.select("doc_id", col("element").alias("bucket"), "leads")
    heads = members.groupBy("bucket").agg(xxhash64(F.min("doc_id")).alias("head"))
    with_heads = join_summaries(members, heads, "bucket")
    return with_heads.join(labelled, "doc_id").withColumn("tile", col("doc_id"))


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span multiple components and multiple tiles.

    Any missing edge has an endpoint outside the bucket's largest component, and an endpoint with
    ``leads`` set. The smaller of these two sets is marked as the outsiders. Buckets with the same
    ``head`` (derived from their minimum id) overlap heavily and are merged.
    """
    spans_multiple = [F.min(name) != F.max(name) for name in ("component_id", "tile")]
    buckets = members.groupBy("bucket").agg(
        max_by("component_id", struct("count", "component_id")).alias("largest"),
        (spans_multiple[0] & spans_multiple[1] & bool_or("leads")).alias("open"),
        (count_if("leads") < count("*") - zeroifnull(F.max("count"))).alias("few_lead"),
    )
    outside = col("component_id") != col("largest")
    return (
        join_summaries(members, buckets.filter("open"), "bucket")
        .groupBy("head", "doc_id", "component_id", "load")
        .agg(
            F.max(when(col("few_lead"), col("leads")).otherwise(outside)).alias(
                "outsider"
            )
        )
    )


def _meetings(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign ``tiles`` that pair every block of outsiders with every block of members."""
    sizes = members.groupBy("head").agg(
        ceil(F.sum(when(col("outsider"), col("load"))) / block_bytes).alias("n_rows"),
        ceil(F.sum("load") / block_bytes).alias("n_columns"),
    )

    def build_tiles(count_col: str, tile_fn: Callable[[Column], Column]) -> Column:
        return transform(sequence(lit(0), col(count_col) - 1), tile_fn)

    row, column = (pmod(xxhash64("doc_id", lit(n)), n) for n in ("n_rows", "n_columns"))
    as_member = build_tiles("n_rows", lambda i: xxhash64("head", i, column))
    as_outsider = build_tiles("n_columns", lambda i: xxhash64("head", row, i))
    tiles = when(col("outsider"), array_union(as_member, as_outsider)).otherwise(
        as_member
    )
    sized = join_summaries(members, sizes, "head")
    return sized.select("doc_id", "component_id", tiles.alias("tiles"))


def _link_tiles(rows: DataFrame, matcher: Matcher) -> DataFrame:
    """Return edges that merge matching components per tile. A tile emits fewer edges than rows."""

    def find_edges(chunk: pa.RecordBatch) -> pa.RecordBatch:
        chunk = chunk.filter(
            duplicate_run_mask(run_start_mask(chunk["tile"].to_numpy()))
        )
        find_matches = matcher(chunk["content"]) if len(chunk) else None
        old_labels = chunk["component_id"].to_numpy()
        labels = old_labels.copy()
        for start, stop in runs(chunk["tile"].to_numpy()):
            tile_labels = labels[start:stop]
            for row in range(start, stop - 1):
                candidates = (
                    row + 1 + np.flatnonzero(labels[row + 1 : stop] != labels[row])
                )
                if not len(candidates):
                    break
                matched = labels[np.append(find_matches(row, candidates), row)]
                if len(matched) > 1:
                    tile_labels[np.isin(tile_labels, matched)] = matched.min()
        changed = old_labels != labels
        return pa.record_batch({"node": old_labels[changed], "parent": labels[changed]})

    exploded = rows.select(explode("tiles").alias("tile"), "component_id", "content")
    return map_groups(exploded, "tile", "content", find_edges, LINKS_SCHEMA)
