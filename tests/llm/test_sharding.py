import re
import zlib
from collections import Counter

import pyarrow.parquet as pq

from gradfree.llm import jobs
from gradfree.llm.sharding import assign_shards, write_shards
from tests.llm.support import documents, generate_text
from tests.support import get_physical_plan, read_rows


def test_shards_are_contiguous_and_split_at_equal_byte_targets(spark):
    rows = [(None, "no id"), (-1, None), (0, ""), (1, "é"), (1, "é"), (1, "tied id")]
    rows += [
        (n, generate_text(n, 20_000 if n == 200 else n % 90)) for n in range(2, 400)
    ]
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    expected, offset, shard_counts = [], 0, Counter()
    for (doc_id, _), size in zip(rows, sizes):
        shard = int((offset + size / 2) * 8 / sum(sizes))
        expected.append((doc_id, size, shard, shard_counts[shard], "mine"))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1

    sharded_df = assign_shards(documents(spark, rows[::-1]), 8)
    actual_df = sharded_df.select("doc_id", "size", "shard", "slot", "count").orderBy(
        "shard", "slot"
    )
    assert actual_df.collect() == expected


def test_job_balances_shard_bytes_without_python_udfs(spark, small_tables):
    sharded_df = jobs.balanced_shards(spark, small_tables)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(sharded_df)
    )
    rows = sharded_df.collect()
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += row.size
    assert max(abs(shard_bytes[n] - shard_bytes.total() / 8) for n in range(8)) <= max(
        r.size for r in rows
    )
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_tables, "documents")}
    expected = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.text_crc32 for row in rows} == expected


def test_write_shards_preserves_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [(n, "x") for n in range(300)]), 2, str(tmp_path / "out")
    )
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    written_ids = [
        n for file in files for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_ids == list(range(150, 300))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
