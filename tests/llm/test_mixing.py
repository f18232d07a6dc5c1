from collections import Counter

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from gradfree.llm import jobs
from gradfree.llm.mixing import mix_sources, plan_mixture
from tests.llm.support import documents, generate_text, split_words
from tests.support import read_rows


def test_targets_are_capped_and_met_within_one_document(spark):
    rows = [(n, generate_text(n, 1 + n % 19), "B") for n in range(380)]
    rows += [(400 + n, generate_text(n, 10), "a") for n in range(100)]
    rows += [
        (600, generate_text(0, 100), "Z"),
        (601, None, "Z"),
        (None, " \t", "Z"),
        (700, "", "é"),
    ]
    rows += [(800 + n, generate_text(n, 1700), None) for n in range(3)]
    docs_df = documents(spark, rows + rows[:5])
    plan = plan_mixture(docs_df, (3, 1, 2), budget=1.5).collect()

    # The sorted sources B, Z, a, é and null get weights 3, 1, 2, 3 and 1. All but the last are capped.
    targets = {"B": 7600, "Z": 200, "a": 2000, "é": 0, None: 15_000 - 9800}
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in rows
    }
    assert len(plan) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        n_words = sum(row.size for row in source_rows)
        assert {(row.target, row.source_size) for row in source_rows} == {
            (target, n_words)
        }
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )
    assert {row.copies for row in plan if row.source in ("B", "Z", "a")} == {2}


def test_copy_counts_match_rounded_sampling_rate_and_are_deterministic(spark):
    rows = [(n, generate_text(n, 5), ["up", "down", "out"][n % 3]) for n in range(300)]
    docs_df = documents(spark, [*rows, rows[0], (None, None, None)])
    mixed_df = mix_sources(docs_df, {"up": 5, "down": 1}, budget=0.5)
    copy_counts = Counter(mixed_df.collect())
    assert mixed_df.columns == docs_df.columns and copy_counts.keys() <= set(
        docs_df.collect()
    )
    assert Counter((row.source, n) for row, n in copy_counts.items()) == {
        ("up", 1): 75,
        ("up", 2): 25,
        ("down", 1): 25,
    }
    assert (
        Counter(
            mix_sources(docs_df.repartition(3), {"up": 5, "down": 1}, 0.5).collect()
        )
        == copy_counts
    )


def test_job_matches_reference_systematic_sampling(spark, small_tables):
    mixture_df = jobs.source_mixture(spark, small_tables)
    rows = mixture_df.withColumn(
        "offset", pmod(xxhash64(lit(0), "source"), 2**24)
    ).collect()
    docs_by_id = {row["doc_id"]: row for row in read_rows(small_tables, "documents")}
    sizes = {
        doc_id: len(split_words(row["text"])) for doc_id, row in docs_by_id.items()
    }
    totals = Counter()
    for doc_id, row in docs_by_id.items():
        totals[row["source"]] += sizes[doc_id]
    weights = dict(zip(sorted(totals), [3, 1, 2] * len(totals)))
    targets = {}
    for source in sorted(totals, key=lambda source: totals[source] / weights[source]):
        fraction = weights[source] / sum(
            weights[other] for other in totals if other not in targets
        )
        remaining_budget = 1.5 * totals.total() - sum(targets.values())
        targets[source] = min(fraction * remaining_budget, 2 * totals[source])

    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    prefix_sums = {row.source: row.offset / 2**24 for row in rows}
    for row in sorted(rows, key=lambda row: (sizes[row.doc_id], row.doc_id)):
        previous_sum = prefix_sums[row.source]
        prefix_sums[row.source] += targets[row.source] / totals[row.source]
        assert (row.size, row.source_size) == (sizes[row.doc_id], totals[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * (
            int(prefix_sums[row.source]) - int(previous_sum)
        )


def test_long_document_is_counted_and_sampled_without_truncation(spark):
    rows = [(1, generate_text(1, 200_000)), (2, "two words")]
    assert plan_mixture(documents(spark, rows), [1]).first().source_size == 200_002
    mixed_df = mix_sources(documents(spark, rows), [1], budget=2)
    assert sorted(row[:2] for row in mixed_df.collect()) == sorted(rows * 2)


def test_empty_input_returns_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(documents(spark, []), [1]).collect() == []
    with pytest.raises(ValueError, match="below 0"):
        mix_sources(documents(spark, []), [-1])
