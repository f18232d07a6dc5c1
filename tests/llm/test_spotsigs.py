import pytest
from pyspark.sql.functions import lit

from gradfree.llm import jobs
from gradfree.llm.jaccard import jaccard
from gradfree.llm.spotsigs import (
    COMMON_WORDS,
    SpotSigs,
    fingerprint_texts,
    similar_prose_classes,
)
from tests.llm.support import (
    documents,
    generate_edited_text,
    jaccard_similarity,
    generate_text,
    find_similar_components,
    extract_spot_chains,
    words,
)
from tests.support import read_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " .!",
    "the",
    "The THE of",
    "menu | home | shop",
    "menu home shop",
    "is x",
]
EDGE_CASE_TEXTS += [
    "One. Two!\tthree?four www.site.org five\rsix\n\n- seven ... eight.",
    "\nend.",
]


def extract_chains(text, length=2, distance=1):
    return extract_spot_chains(text, set(COMMON_WORDS), length, distance)


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_signatures_match_reference_chains(length, distance):
    texts = [*EDGE_CASE_TEXTS, *(generate_edited_text(1, 80, n, n) for n in range(6))]
    spotsigs = SpotSigs(chain_length=length, distance=distance)
    actual = spotsigs.signature_sets([(text or "").encode() for text in texts])
    expected = [extract_chains(text, length, distance) for text in texts]
    for sigs_a, chains_a in zip(actual, expected):
        assert len(sigs_a) == len(chains_a)
        for sigs_b, chains_b in zip(actual, expected):
            similarity = jaccard_similarity(chains_a, chains_b)
            assert jaccard(sigs_a, sigs_b) == similarity
            assert jaccard(sigs_a, sigs_b, floor=0.8) == (
                similarity if similarity >= 0.8 else 0
            )


def generate_filler_text(prefix, n_words, words_per_line):
    """Generate menu-like lines of pipe-separated synthetic words."""
    return "".join(
        f"{prefix}{n}" + (" | " if (n + 1) % words_per_line else "\n")
        for n in range(n_words)
    )


def signature_similarity(*texts):
    return jaccard(*SpotSigs().signature_sets([text.encode() for text in texts]))


def test_isolated_anchor_does_not_dominate_similarity():
    text_a = generate_filler_text("ka", 60, 2)
    text_b = generate_filler_text("lo", 60, 2)
    footer = " the small print"
    assert signature_similarity(text_a, text_a + footer) > 0.9
    assert signature_similarity(text_a + footer, text_b + footer) < 0.1
    assert (
        signature_similarity(
            generate_filler_text("ka", 60, 60) + footer,
            generate_filler_text("lo", 60, 60) + footer,
        )
        < 0.5
    )


def test_similarity_is_independent_of_menu_length():
    article = generate_text(1, 200)
    similarities = {
        signature_similarity(
            generate_filler_text("ka", n, n) + article,
            generate_filler_text("lo", n, n) + article,
        )
        for n in (15, 16, 60)
    }
    assert len(similarities) == 1 and similarities.pop() > 0.95


def test_fingerprints_mostly_ignore_menus_and_cover_full_text(spark):
    article = generate_text(2, 30_000) + " the closing words"
    rows = [
        *[(1, article)] * 2,
        (None, "Home | Shop | Cart\n" + article),
        (3, article + " is new"),
    ]
    docs = documents(spark, [*rows, (4, None)]).withColumn("other", lit(article))
    actual = fingerprint_texts(
        docs.withColumn("fingerprint", lit(0)), ["other"]
    ).collect()
    assert [row.fingerprint == row.other_fingerprint for row in actual] == [
        1,
        1,
        0,
        0,
        0,
    ]
    n = len(extract_chains(article))
    assert [row.near_other for row in actual] == [1, 1, n / (n + 1), n / (n + 1), 0]
    assert (actual[-1].fingerprint, actual[-1].n_signatures, actual[-1].size) == (
        "",
        0,
        "mine",
    )
    assert fingerprint_texts(docs.limit(0)).collect() == []


def test_similarity_classes_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(3, 50)] * 20,
        *(generate_text(seed, 40) for seed in range(10, 20)),
    ]
    texts += [
        generate_edited_text(4, 100, 1 + variant % 6, variant) for variant in range(60)
    ]
    texts += [" ".join(words(5, 900)[: int(60 * 1.2**step)]) for step in range(15)]
    rows = [((37 * n) % 211, text) for n, text in enumerate(texts)]
    docs = documents(spark, [*rows, rows[9], (None, texts[9])])
    actual = similar_prose_classes(docs, block_bytes=8000).collect()
    chains = {doc_id: extract_chains(text) for doc_id, text in rows}
    component_ids = find_similar_components(chains, 80)
    assert sorted(actual) == sorted(
        (n, len(chains[n]), component_ids[n], component_ids[n] == n) for n in chains
    )


def test_empty_input_returns_no_classes(spark):
    assert similar_prose_classes(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_tables):
    chains = {
        row["doc_id"]: extract_chains(row["text"])
        for row in read_rows(small_tables, "documents")
    }
    actual = jobs.similar_prose_documents(spark, small_tables).collect()
    assert {row.doc_id: row.component_id for row in actual} == find_similar_components(
        chains, 80
    )
