import numpy as np
import pytest
from pyspark.sql.functions import lit

from gradfree.llm import embeddings, jobs
from gradfree.llm.embeddings import VectorSearchConfig, near_duplicate_vectors
from gradfree.llm.hnsw import Graph
from gradfree.session import local_table
from tests.llm.support import components
from tests.support import INF, NAN


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search(spark, rows, **overrides):
    df = local_table(spark, rows, "vec_id bigint, embedding array<double>")
    df = df.withColumns(dict.fromkeys(["node", "shard", "kept"], lit("mine")))
    return sorted(near_duplicate_vectors(df, VectorSearchConfig(**overrides)).collect())


def brute_force_deduplicate(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    component_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (node, adjacency[node].sum() - 1, root, root == node)
        for node, root in sorted(component_ids.items())
    ]


@pytest.mark.parametrize("size", [1, 2, 33, 3000])
def test_hnsw_finds_nearest_neighbours_despite_near_duplicate_cluster(size):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(size, 32))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors = normalize_vectors(vectors).astype(np.float32)
    queries = normalize_vectors(vectors + 0.05 * rng.normal(size=vectors.shape)).astype(
        np.float32
    )
    nodes, similarities = Graph.build(vectors, degree=16, beam=32).search(
        queries, beam=32
    )
    assert (
        np.mean(similarities[:, 0] >= (queries @ vectors.T).max(axis=1) - 0.01) >= 0.98
    )
    expected = (vectors[nodes[:, 0]] * queries).sum(axis=1)
    np.testing.assert_allclose(similarities[:, 0], expected, atol=1e-5)


def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(600, 16))
    angles = np.arange(8) * 0.4
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    cluster = base_vectors[0] + 0.2 * rng.normal(size=(300, 16))
    vectors = np.vstack(
        [
            base_vectors,
            3 * base_vectors[:50] + base_vectors[50:100],
            chain,
            cluster,
            base_vectors[[7] * 40],
        ]
    )
    n = len(vectors)

    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [NAN] * 16,
        [NAN] * 16,
        [INF, 1.0],
        [None, 1.0],
    ]
    edge_cases = [[1e300, 1e300], [1e-300, 1e-300], [5.0], [-5.0]]
    rows = list(enumerate(vectors.tolist() + invalid_vectors + edge_cases))
    actual = search(spark, [*rows, rows[3], (None, rows[3][1])], shard_values=170 * 16)
    expected = brute_force_deduplicate(vectors) + [
        (vec_id, 0, vec_id, True) for vec_id in range(n, n + 12)
    ]
    expected[n + 8 : n + 10] = [(n + 8, 1, n + 8, True), (n + 9, 1, n + 8, False)]
    assert [row[:4] for row in actual] == expected


def test_beam_width_increases_until_recall_target_is_met(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 48))
    vectors = np.vstack([vectors, vectors[:500] + 0.45 * rng.normal(size=(500, 48))])
    actual = search(
        spark, list(enumerate(vectors.tolist())), degree=3, first_beam=5, min_shards=2
    )
    assert min(row.widest_beam for row in actual) > 5
    assert min(row.audited_recall for row in actual) >= 0.95
    edge_counts = np.array([row.n_links for row in actual])
    expected = np.array(brute_force_deduplicate(vectors))[:, 1]
    assert (
        edge_counts <= expected
    ).all() and edge_counts.sum() >= 0.95 * expected.sum() > 0


def test_job_matches_brute_force_and_stores_only_edges(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 64))
    vectors = np.vstack([vectors, vectors[:40] + 0.2 * vectors[40:80]]).astype(
        np.float32
    )
    vectors_df = local_table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    stored_counts = []
    original_count = embeddings._count
    monkeypatch.setattr(
        embeddings,
        "_count",
        lambda df: stored_counts.append(df.count()) or original_count(df),
    )
    actual = jobs.near_duplicate_embeddings(spark, str(tmp_path)).collect()
    assert sorted(row[:4] for row in actual) == brute_force_deduplicate(
        vectors.astype(float)
    )
    assert stored_counts[0] <= 4 * 40


def test_empty_input_returns_no_rows(spark):
    assert search(spark, []) == []
