import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gradfree.llm.chunks import map_groups
from gradfree.llm.components import LINKS_SCHEMA, connected_components
from gradfree.llm.prefix_sums import build_range_partitioner, with_prefix_sums
from gradfree.llm.words import (
    LOWER_CASE,
    WITHOUT_PUNCTUATION,
    HashIndex,
    ChunkVocabulary,
    Words,
)
from gradfree.llm.workspace import workspace
from gradfree.session import local_table, sibling_session
from gradfree.sources.files import exists
from tests.llm.support import components


@settings(derandomize=True, database=None, deadline=None)
@given(st.lists(st.text("aAbÉ\0 \t\n\x0b\xa0" + "x" * 20, max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [
        text.encode() for text in [*texts, "x" * 16 + "ab", "x" * 16 + "ba", "x" * 5000]
    ]
    actual = Words.of(encoded, LOWER_CASE)
    expected = [text.lower().split() for text in encoded]
    assert np.diff(actual.bounds).tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(all_words))
        == len(set(actual.hashes))
        == len(set(zip(all_words, actual.hashes)))
    )


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.text("aAbé.,' \n", max_size=30), min_size=1), min_size=1, max_size=3
    )
)
def test_vocabulary_expansion_matches_full_text_tokenization(chunks):
    chunks = [[text.encode() for text in texts] for texts in chunks]
    vocabulary = ChunkVocabulary(chunks)
    parts = [part.respelled(WITHOUT_PUNCTUATION) for part in vocabulary.parts]
    expanded = vocabulary.expand((part.hashes, np.diff(part.bounds)) for part in parts)
    for texts, (hashes, counts) in zip(chunks, expanded, strict=True):
        expected = Words.of(texts, WITHOUT_PUNCTUATION)
        assert hashes.tolist() == expected.hashes.tolist()
        assert counts.tolist() == np.diff(expected.bounds).tolist()


def test_stored_tables_are_readable_without_spark_until_released(spark):
    df = spark.range(-100, 100, 2, 3).selectExpr("id * 5 AS key", "string(id) AS value")
    with workspace(spark, "test") as ws:
        stored_df = ws.store(df)
        lookup = ws.lookup(df, "key", n_keys=150)
        batches = list(ws.share(stored_df).batches(["key"], n_rows=7))
        assert pa.concat_batches(batches)["key"].to_pylist() == list(
            range(-500, 500, 10)
        )
        assert [lookup.get(key)["value"].as_py() for key in (-500, 20)] == ["-100", "4"]
        assert lookup.get(5) == lookup.get(1) == {}
        files = stored_df.inputFiles()
        ws.release(stored_df)
        assert not any(exists(spark, file) for file in files)


def test_hash_index_handles_unsorted_and_empty_input():
    query_hashes = np.array([7, 2**63, 3, 7], np.uint64)
    query_positions, index_positions = HashIndex(
        np.array([2**63, 7], np.uint64)
    ).find(query_hashes)
    assert (query_positions.tolist(), index_positions.tolist()) == (
        [0, 1, 3],
        [1, 0, 1],
    )
    assert not len(HashIndex(np.array([], np.uint64)).find(query_hashes)[0])


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_group(chunk):
        groups, counts = np.unique(chunk["group"].to_numpy(), return_counts=True)
        return pa.record_batch({"group": groups, "n": counts})

    small_batch_spark = sibling_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    df = small_batch_spark.range(400).selectExpr(
        "bigint(sqrt(id)) - 5 AS group", "'x' AS content"
    )
    actual = map_groups(
        df, "group", "content", count_by_group, "group bigint, n bigint"
    ).collect()
    assert sorted(actual) == [(root - 5, 2 * root + 1) for root in range(20)]


def test_prefix_sums_split_skewed_group_across_partitions(spark):
    rows = [
        (n, ["hot", "hot", "hot", None, f"cold {n % 7}"][n % 5], n % 11)
        for n in range(600)
    ]
    df = local_table(spark, rows, "id bigint, source string, size bigint")
    result_df = with_prefix_sums(df, {"before": col("size")}, ["id"], ["source"])
    totals, expected = Counter(), []
    for row_id, source, size in rows:
        expected.append((row_id, source, size, totals[source]))
        totals[source] += size
    assert sorted(result_df.collect()) == expected

    row_id, n_ranges = build_range_partitioner(df, ["source", "id"])
    assert n_ranges > 2
    assert df.groupBy(row_id).count().agg(F.max("count")).first()[0] < 250


def test_connected_components_handles_long_path_hub_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (70, 71),
        (71, 70),
    ]
    with workspace(spark, "test") as ws:
        components_df = connected_components(
            local_table(spark, [*edges, (None, 5)], LINKS_SCHEMA), ws
        )
        actual = sorted(components_df.collect())
        files = components_df.inputFiles()
    expected = components({node for edge in edges for node in edge}, edges)
    assert actual == sorted(pair for pair in expected.items() if pair[0] != pair[1])
    assert not any(exists(spark, file) for file in files)
