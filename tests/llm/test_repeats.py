import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gradfree.llm import jobs
from gradfree.llm.bwt import repeated_intervals, build_shard_bwts, suffix_array
from gradfree.llm.repeats import remove_repeats, repeated_spans
from tests.llm.support import documents, generate_text
from tests.support import read_rows

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=200
)
byte_strings = st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes)
all_byte_values = st.just(bytes(range(256)))


def brute_force_spans(rows, min_bytes):
    seen, spans = set(), {}
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if content[start : start + min_bytes] in seen:
                repeat_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(content[start : start + min_bytes])
        spans[doc_id] = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
    return spans


@deterministic_settings
@given(byte_strings)
def test_suffix_array_is_sorted(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@deterministic_settings
@given(
    st.lists(byte_strings | all_byte_values, max_size=8),
    st.integers(1, 12),
    st.integers(1, 99),
)
def test_merged_bwt_intervals_match_single_suffix_array(texts, length, shard_symbols):
    expected, offset = defaultdict(set), 0
    for text in texts:
        for start in range(len(text) - length + 1):
            expected[text[start : start + length]].add(offset + start)
        offset += len(text)
    positions, is_start = repeated_intervals(
        build_shard_bwts(texts, shard_symbols), length
    )
    intervals = [
        set(group) for group in np.split(positions, np.flatnonzero(is_start))[1:]
    ]
    assert intervals == [
        group for _, group in sorted(expected.items()) if len(group) > 1
    ]


def test_spans_match_brute_force_with_skewed_anchors(spark):
    passage = generate_text(1, 60)
    line = generate_text(2, 9)
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 3000,
        "ab" * 51,
        generate_text(3, 7) * 9,
        passage[:150],
    ]
    texts += [
        passage[150:],
        "y" * 60,
        "y" * 60,
        generate_text(4, 40_000),
        generate_text(4, 40_000)[100_000:],
    ]
    texts += [
        f"{generate_text(n, n % 30)}{passage[: 80 + 5 * n]}{generate_text(-n - 0.5, 12)}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(n % 7, 12)}\n{line}\n{generate_text(n % 5, 12)}"
        for n in range(60)
    ]
    rows = [((37 * n) % 211 - 50, text) for n, text in enumerate(texts)]

    spans_df = repeated_spans(
        documents(spark, [*rows, rows[11], (None, passage)]), group_segments=6
    )
    expected = {
        doc_id: spans for doc_id, spans in brute_force_spans(rows, 100).items() if spans
    }
    assert dict(spans_df.collect()) == expected


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    # é and è share their first byte, é and ĩ their last.
    rows = [
        (1, "abcdé éwxyz"),
        (2, "1abcdè2"),
        (2, "1abcdè2"),
        (3, "3ĩwxyz4"),
        (4, "abcd"),
    ]
    docs = documents(spark, [*rows, (5, None), (None, "abcd")])
    deduped_df = remove_repeats(docs, min_bytes=4)
    assert deduped_df.columns == docs.columns
    texts = [row.text for row in deduped_df.orderBy("doc_id").collect()]
    assert texts == ["abcd", "abcdé éwxyz", "12", "12", "3ĩ4", "", None]


def test_different_text_with_same_doc_id_is_unchanged(spark):
    rows = [
        (1, "z" + generate_text(1, 60)),
        (2, "z" + generate_text(1, 60)),
        (2, "a short text of its own"),
    ]
    actual = remove_repeats(documents(spark, rows)).collect()
    assert sorted(row[:2] for row in actual) == [rows[0], (2, ""), rows[2]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    ]
    spans, expected = brute_force_spans(rows, 100), []
    for doc_id, text in rows:
        remaining = bytearray(content := text.encode())
        for start, stop in reversed(spans[doc_id]):
            del remaining[start:stop]
        stats = len(content), len(content) - len(remaining), len(spans[doc_id])
        expected.append((doc_id, *stats, hashlib.sha256(remaining).hexdigest()))
    assert sorted(jobs.repeated_passages(spark, small_tables).collect()) == sorted(
        expected
    )
