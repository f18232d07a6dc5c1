import numpy as np
import pytest

from gradfree.llm.arrays import mix64
from gradfree.llm.bm25 import BLOCK_DOCUMENTS, NO_SCORE, Shard
from gradfree.llm.postings import (
    CorpusStats,
    Postings,
    compute_document_frequencies,
    merge_document_frequencies,
)
from gradfree.llm.words import WITHOUT_PUNCTUATION, Words
from gradfree.session import local_table
from tests.llm.support import ReferenceBm25, plain_words, generate_text
from tests.support import read_rows


def search(texts, seeds, depth, block_documents, spread=1):
    """Build a shard from two segments of non-seed documents and return it with each seed's ranking."""
    words = Words.of([text.encode() for text in texts], WITHOUT_PUNCTUATION)
    terms, indices = np.unique(words.hashes, return_inverse=True)
    postings = Postings.of(0, indices, np.diff(words.bounds), terms)
    weighted = postings.weighed(
        postings.holders, CorpusStats(len(texts), postings.values.sum(), 1)
    )
    weighted = Postings.from_bytes(weighted.to_bytes())
    candidates = np.setdiff1d(postings.rows, seeds)
    shard = Shard(
        [weighted.only(candidates[1::2]), weighted.only(candidates[::2])],
        block_documents,
    )
    bucket_keys = np.array(seeds, np.uint64)
    spreads = np.full(len(seeds), spread)
    indices, scores = shard.search(
        shard.queries([weighted.only(seeds)]), depth, bucket_keys, spreads
    )
    tier = int(spread > 1)
    results = zip(shard.rows[indices[tier]].tolist(), scores[tier].tolist())
    return shard, [
        [hit for hit in zip(*result) if hit[1] != NO_SCORE] for result in results
    ]


def generate_bilingual_texts(count):
    texts = [generate_text(n % 250, n * 7 % 120) for n in range(count)]
    return [
        f"{text} ".replace(" ", "x ") if n % 3 else text for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("depth", "block_documents"), [(1, 4096), (5, 50), (400, 7)])
def test_rankings_match_brute_force_including_ties(depth, block_documents):
    texts = generate_bilingual_texts(330) + ["", "", generate_text(1, 5000)]
    seeds = [*range(0, 330, 11), 331, 332]
    reference = ReferenceBm25(texts)
    candidates = [n for n in range(len(texts)) if n not in seeds]
    _, actual = search(texts, seeds, depth, block_documents)
    assert actual == [reference.ranking(seed, candidates)[:depth] for seed in seeds]


def test_upper_bounds_prune_other_language_blocks():
    seeds = [n for n in range(60) if n * 7 % 120 > 20]
    shard, _ = search(
        generate_bilingual_texts(600), seeds, depth=5, block_documents=4096
    )
    assert shard.blocks_skipped >= len(seeds)


def test_prunes_other_language_blocks_despite_some_bilingual_documents():
    def generate_document(language, seed, n_common):
        common_prefix = "".join(f"c{(seed + n) % 40} " for n in range(n_common))
        return f"{common_prefix}{generate_text(seed, 60)} ".replace(
            " ", "xy"[language % 2] + " "
        )

    texts, seeds = [generate_document(n, n, 36) for n in range(600)], [*range(40)]
    texts += [
        generate_document(n, n, 36) + generate_document(n + 1, n + 100, 5)
        for n in range(600, 660)
    ]
    shard, actual = search(texts, seeds, depth=5, block_documents=4096)
    reference = ReferenceBm25(texts)
    candidates = [n for n in range(len(texts)) if n not in seeds]
    assert actual == [reference.ranking(seed, candidates)[:5] for seed in seeds]
    assert shard.blocks_skipped >= len(seeds)


@pytest.mark.parametrize("spread", [1, 8])
def test_rankings_in_large_block_match_brute_force(spread):
    texts = [f"the of is {generate_text(n, n % 90)}" for n in range(5000)]
    seeds = [*range(0, 5000, 17)]
    shard, actual = search(texts, seeds, 3, BLOCK_DOCUMENTS, spread)
    buckets = mix64(shard.rows.view(np.uint64)) % spread
    reference = ReferenceBm25(texts)
    assert actual == [
        reference.ranking(n, shard.rows[buckets == n % spread].tolist())[:3]
        for n in seeds
    ]


def test_second_tier_ranks_only_documents_in_seed_hash_bucket():
    texts = generate_bilingual_texts(200)
    seeds = [5, 6, 7, 8]
    buckets = mix64(np.arange(200, dtype=np.uint64)) % 4
    reference = ReferenceBm25(texts)
    bucket_rows = [
        [n for n in range(200) if buckets[n] == seed % 4 and n not in seeds]
        for seed in seeds
    ]
    expected = [
        reference.ranking(seed, rows)[:10] for seed, rows in zip(seeds, bucket_rows)
    ]
    assert search(texts, seeds, 10, 64, spread=4)[1] == expected


def test_supports_64_bit_row_ids():
    postings = Postings.of(
        2**40, np.array([0, 1, 1, 0]), np.array([1, 1, 2]), np.uint64([5, 9])
    )
    weighted = Postings.from_bytes(
        postings.weighed(postings.holders, CorpusStats(3, 4, 1)).to_bytes()
    )
    shard = Shard([weighted.only(postings.rows[1:])])
    seed = weighted.only(postings.rows[:1])
    indices, _ = shard.search(shard.queries([seed]), 2, np.uint64([0]), np.array([1]))
    assert shard.rows[indices[0, 0]].tolist() == [2**40 + 2, 2**40 + 1]


def test_min_score_from_earlier_shards_keeps_ties_and_drops_lower_scores():
    term_indices = np.array([0, 1, 0, 1, 0, 2, 0, 2, 2, 2])
    lengths = np.full(5, 2)
    postings = Postings.of(0, term_indices, lengths, np.uint64([5, 7, 9]))
    weighted = postings.weighed(postings.holders, CorpusStats(5, 10, 1))
    shard = Shard([weighted.only([1, 2, 3, 4])])
    queries = Shard.queries([weighted.only([0])])
    search_args = queries, 4, np.uint64([0]), np.array([1])
    _, all_scores = shard.search(*search_args)
    indices, scores = shard.search(*search_args, least=all_scores[..., 1])
    assert shard.rows[indices[0, 0, :3]].tolist() == [1, 2, 3]
    assert scores[0, 0].tolist() == [*all_scores[0, 0, :3], NO_SCORE]
    assert (
        shard.search(*search_args, least=all_scores[..., 0] + 1)[1] == NO_SCORE
    ).all()


def test_document_frequencies_stay_compact_with_one_high_frequency_term(spark):
    term_indices = np.append(np.zeros(70_000, int), np.arange(1, 1000))
    terms = np.arange(1000, dtype="u8")
    segment = Postings.of(0, term_indices, np.ones_like(term_indices), terms).to_bytes()
    segments_df = local_table(spark, [(0, segment)], "segment bigint, postings binary")
    doc_freqs = compute_document_frequencies(
        segments_df, len(terms), longest_query=1
    ).toArrow()
    assert merge_document_frequencies(doc_freqs).tolist() == [70_000] + [1] * 999
    assert sum(map(len, doc_freqs["counts"].to_pylist())) < 4 * len(terms)


def test_scores_of_long_duplicates_do_not_overflow():
    long_text = " ".join(f"w{n}" for n in range(30_000))
    texts = [long_text, long_text, *(generate_text(n, 10) for n in range(20))]
    (ranking,) = search(texts, [0], 1, 4096)[1]
    assert ranking == ReferenceBm25(texts).ranking(0, [1]) and ranking[0][1] > 2**16


def test_quantized_weights_approximate_floating_point_rankings(medium_tables):
    texts = [row["text"] for row in read_rows(medium_tables, "documents")]
    seeds = [*range(0, len(texts), 50)]
    candidates = [n for n in range(len(texts)) if n % 50]
    reference = ReferenceBm25(texts, rounded=float)
    n_matches = 0
    for seed, ranking in zip(seeds, search(texts, seeds, 10, 256)[1]):
        expected = dict(reference.ranking(seed, candidates)[:10])
        n_matches += len(expected.keys() & dict(ranking).keys())
        tolerance = len(set(plain_words(texts[seed]))) / 2
        assert all(
            abs(expected.get(row, score) - score) <= tolerance for row, score in ranking
        )
    assert n_matches >= 0.98 * 10 * len(seeds)
