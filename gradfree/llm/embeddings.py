"""Near-duplicate embedding detection using one HNSW graph per shard.

Distinct vectors are hash-partitioned into shards of bounded size. A task builds each shard's graph
and increases its beam width until a recall audit against brute-force search passes. Every vector
then queries every shard: a task loads one graph and streams the stored vectors through it in
batches, so each pair has two chances to be found. Cosine similarities are verified in double
precision, and tasks emit only matches. For a query in a dense cluster of near duplicates, matches
are counted rather than listed, and reduced to enough edges to connect the components.

Shuffle and storage size are O(vectors). The number of searches is O(vectors * shards).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from gradfree.functions.batches import slices, to_matrix
from gradfree.llm.arrays import lengths_to_offsets, mix64
from gradfree.llm.components import connected_components, with_component
from gradfree.llm.documents import deduplicate_by_id
from gradfree.llm.hnsw import NO_NODE, Graph
from gradfree.llm.joins import join_summaries
from gradfree.llm.workspace import SharedTable, materialize, workspace
from gradfree.session import ship_package

# The graphs use single precision, so allow for rounding error to avoid missing a pair.
_ROUNDING_TOLERANCE = 1e-4
_QUERY_BLOCK, _SCAN_CELLS = 1024, 2**19

# Result row kinds. Each row describes the matches that a ``node`` from shard ``home`` has in a
# target ``shard``: a single match, the total match count, or the count of matches in a dense
# cluster. Each row also names a ``parent`` in the node's connected component; for a single match,
# this is the matched node.
_PAIR, _ALL, _CROWDED = range(3)
_RESULT_COLUMNS = ("kind", "node", "home", "shard", "parent", "n_linked")


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    A recall audit uses ``audit_queries`` real queries and as many synthetic probes. Each probe lies
    right at the threshold from a vector in the shard, where matches are hardest to find. Both sets
    must reach ``min_recall``. A shard holds about ``shard_values`` scalar values, by default
    131,072 vectors of dimension 64. ``min_shards`` parallelises graph building on small tables.
    """

    threshold: float = 0.9
    min_recall: float = 0.95
    audit_queries: int = 256
    degree: int = 16
    first_beam: int = 32
    shard_values: int = 2**23
    min_shards: int = 2

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 <= self.min_recall <= 1):
            raise ValueError(
                "the threshold must be between 0 and 1, and the recall from 0 to 1"
            )
        if (
            min(self.degree, self.first_beam) < 2
            or min(self.shard_values, self.min_shards) < 1
        ):
            raise ValueError(
                "expected a degree and beam of at least 2, and at least one shard"
            )


def near_duplicate_vectors(
    embeddings: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Cluster near-duplicate vectors (``vec_id``, ``embedding``) by cosine similarity.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Vectors of different dimensions never match, however large the dimensions. Identical valid
    vectors always match. Other columns are ignored, and empty input returns no rows. See
    ``deduplicate_by_id`` for the handling of null and duplicate ids.

    Returns one row per vector with ``vec_id``, ``n_links`` (the number of direct matches),
    ``component_id`` (the smallest id in its connected component), ``kept`` (whether that id is its
    own), and the ``widest_beam`` and lowest ``audited_recall`` across its searches.
    """
    ship_package(embeddings.sparkSession)
    vectors = deduplicate_by_id(embeddings, "vec_id", "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (is_finite & exists("embedding", lambda x: x != 0)).eqNullSafe(True)
    digest = array(*(xxhash64(lit(salt), "embedding") for salt in range(2))).alias(
        "digest"
    )
    with workspace(embeddings.sparkSession, "embeddings") as ws:
        grouped = vectors.filter(is_valid).groupBy(
            "embedding", size("embedding").alias("width")
        )
        nodes = ws.store(
            grouped.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        graphs = ws.store(_build_graphs(nodes, ws.share(nodes), config))
        matches = ws.store(_query_graphs(graphs, ws.share(graphs), config))

        totals = nodes.select("node", "copies", "width", digest).join(
            _count(matches), "node", "left"
        )
        totals = with_component(totals, "node", connected_components(matches, ws))
        audit_stats = graphs.groupBy("width").agg(
            F.max("beam").alias("widest_beam"), F.min("recall").alias("audited_recall")
        )
        totals = join_summaries(totals, audit_stats, "width")
        valid_vectors = join_summaries(
            vectors.filter(is_valid).select("vec_id", digest), totals, "digest"
        )
        all_vectors = valid_vectors.unionByName(
            vectors.filter(~is_valid).select("vec_id"), True
        )
        component = coalesce("component_id", "vec_id")
        result = all_vectors.select(
            "vec_id",
            (zeroifnull("n_linked") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component.alias("component_id"),
            (component == col("vec_id")).alias("kept"),
            "widest_beam",
            "audited_recall",
        )
        return materialize(result, "classes")


def _build_graphs(
    nodes: DataFrame, queries: SharedTable, config: VectorSearchConfig
) -> DataFrame:
    """Build one graph per shard.

    Adds each node's ``shard``, ``place`` and ``edges``, and its shard's ``beam`` and ``recall``.
    """
    required_shards = ceil(F.sum("width") / config.shard_values)
    shard_counts = nodes.groupBy("width").agg(
        greatest(required_shards, lit(config.min_shards)).alias("shard")
    )
    n_tasks = shard_counts.agg(F.max("shard")).first()[0] or 1
    shard_id = pmod(xxhash64("node"), "shard").cast("int")
    nodes = join_summaries(nodes, shard_counts, "width").withColumn("shard", shard_id)

    def build_shard_graph(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(mix64(rows["node"].to_numpy().view(np.uint64))))
        shard = _Shard(rows, config)
        query_batches = _filter_matching_width(
            queries.batches(["width", "embedding"], config.audit_queries), rows
        )
        beam, recall = shard.audit(
            _l2_normalise(to_matrix(next(query_batches)["embedding"]))
        )
        graph_columns = {
            "place": pa.array(np.arange(len(rows))),
            "edges": _layers_to_edge_lists(shard.graph.layers),
            "beam": pa.repeat(pa.scalar(beam, pa.int32()), len(rows)),
            "recall": pa.repeat(recall, len(rows)),
        }
        return pa.table(
            {name: rows[name] for name in rows.column_names} | graph_columns
        )

    graph_schema = "place bigint, edges array<int>, beam int, recall double"
    shards = nodes.repartitionById(n_tasks, "shard").groupBy("shard", "width")
    return shards.applyInArrow(
        build_shard_graph, f"{nodes.schema.toNullable().toDDL()}, {graph_schema}"
    )


def _query_graphs(
    graphs: DataFrame, queries: SharedTable, config: VectorSearchConfig
) -> DataFrame:
    """Run all queries against each graph, split across tasks if cores outnumber graphs."""
    n_shards = (graphs.agg(F.max("shard")).first()[0] or 0) + 1
    tasks_per_shard = -(
        -graphs.sparkSession.sparkContext.defaultParallelism // n_shards
    )

    def query_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("place")
        shard = _Shard(rows, config)
        columns = ["width", "node", "shard", "copies", "embedding"]
        query_batches = _filter_matching_width(
            queries.batches(columns, _QUERY_BLOCK), rows
        )
        for batch in islice(
            query_batches, key[0].as_py() % tasks_per_shard, None, tasks_per_shard
        ):
            yield pa.concat_batches(
                list(shard.findings(batch, rows["beam"][0].as_py()))
            )

    first_task = col("shard") * tasks_per_shard
    tasks = graphs.withColumn(
        "task", explode(sequence(first_task, first_task + tasks_per_shard - 1))
    )
    tasks = tasks.repartitionById(n_shards * tasks_per_shard, "task").groupBy(
        "task", "width"
    )
    return tasks.applyInArrow(
        query_shard, ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
    )


def _count(found: DataFrame) -> DataFrame:
    """Count the vectors of other nodes that match each ``node``, without double counting."""
    kind = col("kind")
    dense_nodes = found.filter(kind == _ALL).selectExpr(
        "node AS parent", "shard AS home"
    )
    pairs = (
        found.filter(kind == _PAIR)
        .join(dense_nodes, ["parent", "home"], "anti")
        .distinct()
    )
    grouped = pairs.unionByName(found.filter(kind.isin(_ALL, _CROWDED))).groupBy(
        "node", "shard"
    )
    match_count = coalesce(
        F.max(when(kind == _ALL, col("n_linked"))), F.sum("n_linked")
    )
    return (
        grouped.agg(match_count.alias("n"))
        .groupBy("node")
        .agg(F.sum("n").alias("n_linked"))
    )


def _filter_matching_width(
    batches: Iterator[pa.RecordBatch], shard: pa.Table
) -> Iterator[pa.RecordBatch]:
    return filter(
        len,
        (
            batch.filter(pc.equal(batch["width"], shard["width"][0]))
            for batch in batches
        ),
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _layers_to_edge_lists(layers: list[np.ndarray]) -> pa.ListArray:
    """Concatenate each node's adjacency lists across all layers that contain it."""
    node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency = np.concatenate(layers)[np.argsort(node_indices, kind="stable")]
    offsets = lengths_to_offsets(np.bincount(node_indices) * adjacency.shape[1]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, adjacency.ravel())


def _edge_lists_to_layers(edges: pa.ListArray) -> list[np.ndarray]:
    lengths = edges.value_lengths().to_numpy()
    adjacency = edges.flatten().to_numpy().reshape(-1, lengths[-1])
    layer_counts = lengths // lengths[-1]
    starts = lengths_to_offsets(layer_counts)[:-1]
    return [
        adjacency[starts[layer_counts > level] + level]
        for level in range(layer_counts[0])
    ]


def _build_result_batch(*columns: np.ndarray | int) -> pa.RecordBatch:
    return pa.record_batch(
        [c.astype(np.int64) for c in np.broadcast_arrays(*columns)], _RESULT_COLUMNS
    )


class _Shard:
    """A shard's nodes, ordered by ``place``, and their graph, built if ``edges`` is absent."""

    def __init__(self, rows: pa.Table, config: VectorSearchConfig):
        self._rows, self._search = rows, config
        self._ids = rows["node"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._given = to_matrix(rows["embedding"].combine_chunks())
        unit_vectors = np.empty(self._given.shape, np.float32)
        for chunk in slices(len(unit_vectors), _QUERY_BLOCK):
            unit_vectors[chunk] = _l2_normalise(self._given[chunk])
        if "edges" in rows.column_names:
            self.graph = Graph(
                unit_vectors, _edge_lists_to_layers(rows["edges"].combine_chunks())
            )
        else:
            self.graph = Graph.build(unit_vectors, config.degree, config.first_beam)

    def audit(self, queries: np.ndarray) -> tuple[int, float]:
        """Widen the beam until queries and probes reach ``min_recall``; return (beam, recall)."""
        beam, query_sets = self._search.first_beam, [queries, self._probes()]
        while (
            recall := min(self._recall(q, beam) for q in query_sets)
        ) < self._search.min_recall:
            beam += beam // 2
        return beam, recall

    def findings(self, block: pa.RecordBatch, beam: int) -> Iterator[pa.RecordBatch]:
        """Yield the matches between a query batch and this shard, in both directions."""
        ids, home_shards, copies = (
            block[name].to_numpy() for name in ("node", "shard", "copies")
        )
        queries = _l2_normalise(to_matrix(block["embedding"]))
        shard_id = self._rows["shard"][0].as_py()
        query_idx, node_idx, is_dense = self._answer(queries, beam)
        pair_mask = ~is_dense[query_idx] & (ids[query_idx] != self._ids[node_idx])
        query_idx = query_idx[pair_mask]
        node_idx = node_idx[pair_mask]
        match_ids = self._ids[node_idx]
        yield _build_result_batch(
            _PAIR,
            ids[query_idx],
            home_shards[query_idx],
            shard_id,
            match_ids,
            self._copies[node_idx],
        )
        yield _build_result_batch(
            _PAIR,
            match_ids,
            shard_id,
            home_shards[query_idx],
            ids[query_idx],
            copies[query_idx],
        )

        for home_shard in np.unique(home_shards[is_dense]):
            dense_idx = np.flatnonzero(is_dense & (home_shards == home_shard))
            nodes = np.append(ids[dense_idx], self._ids)
            weights = np.append(copies[dense_idx], self._copies)
            n_linked = np.zeros_like(nodes)
            roots = np.arange(len(nodes))
            for query_idx, node_idx in self._scan(queries[dense_idx]):
                not_self = nodes[query_idx] != self._ids[node_idx]
                endpoints = query_idx[not_self], node_idx[not_self] + len(dense_idx)
                for src, dst in (endpoints, endpoints[::-1]):
                    np.add.at(n_linked, src, weights[dst])
                roots = _union_sets(roots, *endpoints)
            query_rows = slice(len(dense_idx))
            match_rows = np.flatnonzero(n_linked[len(dense_idx) :]) + len(dense_idx)
            yield _build_result_batch(
                _ALL,
                nodes[query_rows],
                home_shard,
                shard_id,
                nodes[roots[query_rows]],
                n_linked[query_rows],
            )
            yield _build_result_batch(
                _CROWDED,
                nodes[match_rows],
                shard_id,
                home_shard,
                nodes[roots[match_rows]],
                n_linked[match_rows],
            )

    def _answer(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return verified (query, node) index pairs and a mask of queries needing a full scan.

        A query needs a full scan if it hits a dense cluster: matches and near misses fill at least
        a quarter of its beam. Such a cluster may overflow the beam or contain unreachable nodes.
        """
        threshold = self._search.threshold
        node_idx, cosines = self.graph.search(queries.astype(np.float32), beam)
        is_candidate = (cosines >= threshold - _ROUNDING_TOLERANCE) & (
            node_idx != NO_NODE
        )
        is_nearby = (1 - cosines <= 1.5 * (1 - threshold)) & (node_idx != NO_NODE)
        is_dense = (4 * is_nearby.sum(axis=1) >= beam) | (beam >= len(self._ids))
        query_idx = np.nonzero(is_candidate)[0]
        node_idx = node_idx[is_candidate]
        is_match = (
            np.einsum(
                "ij,ij->i", queries[query_idx], _l2_normalise(self._given[node_idx])
            )
            >= threshold
        )
        return query_idx[is_match], node_idx[is_match], is_dense

    def _scan(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matching (query, node) index pairs by brute force, in bounded-size chunks."""
        for chunk in slices(len(self._ids), _SCAN_CELLS // max(queries.shape) + 1):
            cosines = queries @ _l2_normalise(self._given[chunk]).T
            query_idx, node_idx = np.nonzero(cosines >= self._search.threshold)
            yield query_idx, node_idx + chunk.start

    def _recall(self, queries: np.ndarray, beam: int) -> float:
        """Return the mean recall over queries that have at least one true match."""
        n_true = sum(
            np.bincount(query_idx, minlength=len(queries))
            for query_idx, _ in self._scan(queries)
        )
        query_idx, _, is_dense = self._answer(queries, beam)
        n_found = np.where(
            is_dense, n_true, np.bincount(query_idx, minlength=len(queries))
        )
        return (
            float(np.mean(n_found[n_true > 0] / n_true[n_true > 0]))
            if n_true.any()
            else 1.0
        )

    def _probes(self) -> np.ndarray:
        """Sample the shard's vectors and rotate each to just within the similarity threshold."""
        rng = np.random.default_rng(0)
        sample_idx = rng.permutation(len(self._ids))[: self._search.audit_queries]
        vectors = _l2_normalise(self._given[sample_idx])
        orthogonal = rng.normal(size=vectors.shape)
        orthogonal -= vectors * np.einsum("ij,ij->i", orthogonal, vectors)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        angle = 0.999 * np.arccos(self._search.threshold)
        return np.cos(angle) * vectors + np.sin(angle) * orthogonal


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair's endpoints, compressing every path to point at its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
