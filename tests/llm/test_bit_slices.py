import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gradfree.llm import jobs, sql
from gradfree.llm.bit_slices import SlicedShard, build_index, search_index
from gradfree.session import local_table, sibling_session
from tests.support import assert_same_rows, query_tables


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(results)


def assert_shard_is_exact(vectors, queries, k):
    ids = np.random.default_rng(0).permutation(len(vectors))
    shard = SlicedShard.of(ids, vectors)
    actual = np.hstack(list(shard.top_rows(np.arange(len(queries)), queries, k)))
    expected = brute_force_top_k(
        list(zip(ids, vectors.tolist())), enumerate(queries.tolist()), k
    )
    assert sorted(actual.T.tolist()) == sorted(
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    )


@settings(derandomize=True, database=None, deadline=None, max_examples=200)
@given(
    st.integers(1, 140),
    st.integers(0, 6),
    *[st.integers(0, 29)] * 2,
    st.integers(1, 12),
)
def test_shard_returns_exact_top_k(n_rows, n_dims, row_bits, query_bits, k):
    rng = np.random.default_rng(n_rows)
    vectors = rng.integers(1 - 2**row_bits, 2**row_bits, (n_rows, n_dims))
    assert_shard_is_exact(
        vectors, rng.integers(1 - 2**query_bits, 2**query_bits, (4, n_dims)), k
    )


def test_multi_strip_shard_returns_exact_top_k():
    rng = np.random.default_rng(1)
    assert_shard_is_exact(
        rng.integers(-9, 9, (40_000, 3)), rng.integers(-9, 9, (3, 3)), 25
    )


def test_sharded_search_matches_brute_force_with_ties_and_invalid_rows(spark):
    spark = sibling_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    )
    vectors = np.random.default_rng(2).integers(-600, 600, (400, 8)).tolist()
    vectors += [vectors[0]] * 200 + [[0] * 8, [], [900, -900], [500] * 3000]
    rows = [(2**62 - 7 * n, vector) for n, vector in enumerate(vectors)] + [
        (-5, vectors[9])
    ] * 2
    invalid_rows = [
        (None, [999] * 8),
        (1, None),
        (2, [None] + [999] * 7),
        (3, [2**40] * 8),
    ]
    queries = [*rows[:600:50], *rows[-6:-1], (77, [1] * 8)]

    def create_df(data, id_col):
        conflicting_cols = dict.fromkeys(
            ["rank", "score", "ids", "slices"], lit("mine")
        )
        return local_table(
            spark, data, f"{id_col} bigint, vector array<bigint>"
        ).withColumns(conflicting_cols)

    index_df = build_index(
        create_df(rows + invalid_rows, "vec_id").repartition(3), shard_values=500
    )
    assert index_df.count() > 8
    result_df = search_index(
        index_df, create_df(queries + queries[:2] + invalid_rows, "query_id"), k=10
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows, queries, 10)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_search_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    rows = [(n, [n, 1]) for n in range(n_rows)]
    df = local_table(spark, rows, "vec_id bigint, vector array<bigint>")
    result_df = search_index(
        build_index(df), df.withColumnRenamed("vec_id", "query_id")
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows, rows, 10)


def test_job_matches_reference_sql(spark, medium_tables):
    expected = query_tables(medium_tables, sql.HIGHEST_INNER_PRODUCTS)
    assert expected
    assert_same_rows(jobs.highest_inner_products(spark, medium_tables), expected)
