import numpy as np
import pytest

from gradfree.llm import buckets, jobs, sql
from gradfree.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_classes
from tests.llm.support import (
    documents,
    generate_edited_text,
    generate_text,
    find_similar_components,
    words,
)
from tests.support import assert_same_rows, query_tables


def shingles(text, length):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + length])
        for i in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def test_clusters_match_brute_force_when_groups_span_many_tiles(spark):
    texts = [None, "", " \n", None, "One two", "one\tTWO ", "two one", "É", "é"]
    texts += [
        generate_text(1, 40_000),
        generate_edited_text(1, 40_000, 50, 0),
        *[generate_text(2, 60)] * 30,
    ]
    # Add many pairs just above and below the threshold, and a transitive chain with dissimilar endpoints.
    texts += [
        generate_edited_text(3, 120, 1 + variant % 4, variant) for variant in range(80)
    ]
    texts += [
        " ".join(words(4, 300)[start : start + 150]) for start in range(0, 150, 9)
    ]
    texts += [
        generate_text(3, 120),
        *(generate_text(seed, 50) for seed in range(10, 30)),
    ]
    # Sharing 17 of 20 shingles puts this pair exactly at the 0.85 threshold.
    texts += [" ".join(map(str, range(22))), " ".join(map(str, range(19)))]
    rows = [((37 * n) % 211 - 50, text) for n, text in enumerate(texts)]

    docs_df = documents(
        spark, [*rows, rows[12], (rows[13][0], None), (None, texts[12])]
    )
    actual = near_duplicate_classes(
        docs_df, MinHash(3, 0.85), block_bytes=12_000
    ).collect()
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in rows}
    component_ids = find_similar_components(shingle_sets, 85)
    assert sorted(actual) == sorted(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )
    assert component_ids[rows[-1][0]] == component_ids[rows[-2][0]]


def test_templated_pages_are_compared_only_if_they_share_a_rare_shingle(
    spark, monkeypatch
):
    def generate_page(page_id, n_unique_words):
        return " ".join(
            [generate_text(1, 160), *(f"p{page_id}w{i}" for i in range(n_unique_words))]
        )

    # With only 20 unique words, a page's rarest shingles include some from the template.
    texts = [generate_page(n, 40 if n % 2 else 20) for n in range(300)]
    texts += [generate_page(n, 38) for n in range(1, 40, 2)] + [
        generate_page(1000 + n, 12) for n in range(4)
    ]
    comparisons = []
    plan_comparisons = buckets._meetings

    def record_comparisons(members, block_bytes):
        comparisons.extend(plan_comparisons(members, block_bytes).collect())
        return plan_comparisons(members, block_bytes)

    monkeypatch.setattr(buckets, "_meetings", record_comparisons)
    docs_df = documents(spark, list(enumerate(texts)))
    actual = near_duplicate_classes(
        docs_df, MinHash(3, 0.85), block_bytes=12_000
    ).collect()
    component_ids = find_similar_components(
        {n: shingles(text, 3) for n, text in enumerate(texts)}, 85
    )
    assert {row.doc_id: row.component_id for row in actual} == component_ids
    assert len(set(component_ids.values())) == 301
    assert 0 < sum(len(row.tiles) for row in comparisons) < 4 * len(texts)


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(1, 0.8)
    texts = [
        " ".join(map(str, range(start, start + 90))).encode()
        for start in range(0, 3000, 10)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(texts))
    estimates = (signatures[1:] == signatures[:-1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.2
    )
    assert (1 - 0.8**minhash.band_width) ** minhash.n_bands <= minhash.miss_probability


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (deduplicated_df.columns, deduplicated_df.collect()) == (docs_df.columns, [])


def test_job_matches_reference_sql(spark, small_tables):
    expected = query_tables(small_tables, sql.NEAR_DUPLICATE_CLASSES)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(jobs.near_duplicate_documents(spark, small_tables), expected)
