"""Exact substring deduplication across a corpus, using merged Burrows-Wheeler transforms (BWTs).

A *window* is a substring of ``min_bytes`` bytes at some offset in a document. A single corpus-wide
index would need a shuffle for every merge pass, so windows are first partitioned so that identical
ones are co-located:

1. A window's *anchor* is its minimizer: the minimum hash of its substrings of a fixed, shorter
   length. A *segment* is a span of text whose windows share an anchor. A window whose anchor occurs
   nowhere else is unique, which filters out most of the text before indexing.
2. The remaining segments are shuffled by anchor. Each task builds sharded BWTs of its distinct
   segments, merges them, and uses the repeated intervals to find duplicates of earlier windows.
3. A skewed anchor (one with too many segments) is salted across several tasks. The first occurrences
   within each task are reprocessed with longer anchors, up to the full window length.

Hashes are only used to group windows; everything that is removed has been compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gradfree.llm.arrays import (
    lengths_to_offsets,
    odd_constants,
    ragged_range,
    run_start_mask,
    sorted_distinct,
)
from gradfree.llm.bwt import MAX_MERGED_SYMBOLS, repeated_intervals, build_shard_bwts
from gradfree.llm.chunks import map_chunks, map_groups, utf8_texts
from gradfree.llm.documents import deduplicate_by_id, temp_column_name, utf8
from gradfree.llm.joins import join_summaries
from gradfree.llm.workspace import Workspace, materialize, workspace

GROUP_SEGMENTS = 2**13
_SEGMENT_WINDOWS = 2**8

# There is roughly one segment per 35 bytes and table overhead is per value, so each segment is
# packed into two values. Its cut stores the length in these low bits and the text offset in the
# high bits. The lowest bit of its anchor flags that the segment may contain internal repeats.
_LENGTH_BITS = 20
_ANCHORS_SCHEMA = "doc_id bigint, start int, anchors array<bigint>, cuts array<bigint>"
_MATCHES_SCHEMA = "doc_id bigint, start int, stop int, content binary"


def repeated_spans(
    docs: DataFrame, min_bytes: int = 100, group_segments: int = GROUP_SEGMENTS
) -> DataFrame:
    """Find spans where documents (``doc_id``, ``text``) repeat ``min_bytes`` of earlier UTF-8 text.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same
    document, even if the two overlap. Matches never cross document boundaries. Null, empty and
    too-short texts have no repeats, and long texts are searched in full. Other columns are ignored,
    and empty input returns no rows. See ``deduplicate_by_id`` for null and duplicate ids.
    ``group_segments`` limits the segments per anchor in one task and does not affect the result.

    Returns ``doc_id`` and ``spans`` for each document with repeats. Spans are the sorted, maximal
    ranges of repeated bytes, each with a zero-based ``start`` and an exclusive ``stop``.
    """
    if not 1 <= min_bytes <= 2**16 or group_segments < 2:
        raise ValueError(
            "min_bytes must be from 1 to 65536, and group_segments at least 2"
        )
    texts = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", lit(0).alias("start"), utf8(col("text")).alias("content")
    )
    group_segments = min(
        group_segments, MAX_MERGED_SYMBOLS // 4 // (min_bytes + _SEGMENT_WINDOWS)
    )
    anchor_lengths = chain([min_bytes // 3, min_bytes * 7 // 8], repeat(min_bytes))
    with workspace(docs.sparkSession, "repeats") as scratch:
        repeats = []
        for seed, anchor_bytes in enumerate(anchor_lengths):
            search = _RepeatSearch(
                min_bytes, max(anchor_bytes, 1), group_segments, seed
            )
            matches = search.run(texts, scratch)
            repeats.append(matches.where(col("content").isNull()))
            texts = matches.where(col("content").isNotNull()).drop("stop")
            if texts.isEmpty():
                break
        return materialize(
            _merge_adjacent_spans(reduce(DataFrame.union, repeats)), "repeated-spans"
        )


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove the sorted byte ``spans`` from ``content``. Null ``spans`` leave it unchanged."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length(content)))
    remaining = zip_with(
        starts, stops, lambda a, b: substring(content, a + 1, b - a).cast("string")
    )
    return when(spans.isNull(), content).otherwise(
        array_join(remaining, "").cast("binary")
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the :func:`repeated_spans` from ``text``, preserving all rows and other columns.

    A span boundary can fall inside a multi-byte character. To keep the text valid UTF-8, a character
    is kept or removed along with its first byte. Rows with a null text or id are unchanged. Among
    rows that share an id, only those with the text selected by ``deduplicate_by_id`` are modified.
    """
    repeats_col = temp_column_name("repeats")
    digest = xxhash64("text")
    digests = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", digest.alias("digest")
    )
    spans = repeated_spans(docs, min_bytes).join(digests, "doc_id")
    join_condition = [
        col("doc_id") == col(repeats_col)["doc_id"],
        digest == col(repeats_col)["digest"],
    ]
    content = col("text").cast("binary")

    def align_to_char_boundary(offset: Column) -> Column:
        def skip_continuation_byte(pos: Column, _: Column) -> Column:
            return pos + substring(content, pos + 1, 1).between(b"\x80", b"\xbf").cast(
                "int"
            )

        return aggregate(lit([1, 2, 3]), offset, skip_continuation_byte)

    aligned_spans = transform(
        col(repeats_col)["spans"],
        lambda span: struct(
            *(
                align_to_char_boundary(span[field]).alias(field)
                for field in ("start", "stop")
            )
        ),
    )
    return (
        docs.join(spans.select(struct("*").alias(repeats_col)), join_condition, "left")
        .withColumn(repeats_col, aligned_spans)
        .withColumn("text", remove_spans(content, col(repeats_col)).cast("string"))
        .drop(repeats_col)
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """One search pass over texts (``doc_id``, ``start``, ``content``) with a fixed anchor length."""

    window_bytes: int
    anchor_bytes: int
    group_segments: int
    seed: int

    def run(self, texts: DataFrame, scratch: Workspace) -> DataFrame:
        """Return repeated spans (null ``content``) and unresolved spans (with ``content``)."""
        with workspace(texts.sparkSession, "anchors") as anchor_scratch:
            anchors = anchor_scratch.store(
                map_chunks(texts, "content", self._anchors, _ANCHORS_SCHEMA)
            )
            cuts = scratch.store(self._shared(anchors))
        segments = texts.join(cuts, ["doc_id", "start"]).select("*", inline("cuts"))
        offset = shiftright("cut", _LENGTH_BITS).cast("int")
        n_bytes = pmod("cut", 2**_LENGTH_BITS).cast("int")
        start = (col("start") + offset).alias("start")
        salt = pmod(xxhash64("doc_id", start), "n_groups")
        grouped = segments.select(
            xxhash64(shiftright("anchor", 1), salt).alias("group"),
            (col("n_groups") > 1).alias("crowded"),
            (pmod("anchor", 2) == 1).alias("repeats"),
            "doc_id",
            start,
            substring("content", offset + 1, n_bytes).alias("content"),
        )
        return scratch.store(
            map_groups(grouped, "group", "content", self._compare, _MATCHES_SCHEMA)
        )

    def _shared(self, anchors: DataFrame) -> DataFrame:
        """Collect, per text, the ``cuts`` of segments whose anchor occurs more than once."""
        key = shiftright("anchor", 1).alias("key")
        counts = anchors.select(explode("anchors").alias("anchor")).groupBy(key)
        counts = counts.agg(
            ((count("*") > 1) | (pmod(F.max("anchor"), 2) == 1)).alias("shared"),
            ceil(count("*") / self.group_segments).alias("n_groups"),
        )
        exploded = inline(arrays_zip("anchors", "cuts")).alias("anchor", "cut")
        segments = anchors.select("doc_id", "start", exploded).withColumn("key", key)
        cuts = collect_list(struct("anchor", "cut", "n_groups")).alias("cuts")
        shared = join_summaries(segments, counts.where("shared"), "key")
        return shared.groupBy("doc_id", "start").agg(cuts)

    def _anchors(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Segment each text and compute every segment's anchor and cut (packed offset and length)."""
        texts = utf8_texts(chunk["content"])
        bounds = lengths_to_offsets([len(text) for text in texts])
        hashes = self._substring_hashes(b"".join([*texts, bytes(self.window_bytes)]))
        hashes_per_window = self.window_bytes - self.anchor_bytes + 1
        minimizers = _sliding_reduce(
            hashes, hashes_per_window, lambda a, b, _: np.minimum(a, b)
        )

        run_starts = np.flatnonzero(run_start_mask(minimizers))
        start_limits = np.maximum(bounds[1:] - self.window_bytes + 1, bounds[:-1])
        edges = sorted_distinct(np.concatenate([run_starts, bounds, start_limits]))
        n_segments = -(-np.diff(edges) // _SEGMENT_WINDOWS)
        starts = (
            np.repeat(edges[:-1], n_segments)
            + ragged_range(0, n_segments) * _SEGMENT_WINDOWS
        )
        stops = np.append(starts[1:], edges[-1])[: len(starts)]
        rows = np.searchsorted(bounds, starts, side="right") - 1
        in_bounds = starts < start_limits[rows]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        stops = stops[in_bounds]

        # Identical windows in one segment imply that its anchor occurs twice with no other in between.
        max_minimizers = _sliding_reduce(
            np.pad(minimizers, hashes_per_window - 1),
            hashes_per_window,
            lambda a, b, _: np.maximum(a, b),
        )
        anchor_hashes = hashes[hashes == max_minimizers]
        repeated_anchors = anchor_hashes[~run_start_mask(anchor_hashes)]
        anchors = minimizers[starts].view(np.int64) & ~1 | np.isin(
            minimizers[starts], repeated_anchors
        )
        cuts = (starts - bounds[rows]) << _LENGTH_BITS | (
            stops - starts + self.window_bytes - 1
        )
        offsets = np.searchsorted(rows, np.arange(len(bounds))).astype(np.int32)
        return (
            chunk.select(["doc_id", "start"])
            .append_column("anchors", pa.ListArray.from_arrays(offsets, anchors))
            .append_column("cuts", pa.ListArray.from_arrays(offsets, cuts))
        )

    def _substring_hashes(self, data: bytes) -> np.ndarray:
        constants = odd_constants(256 + 16, seed=100 + self.seed)
        byte_hashes = constants.take(np.frombuffer(data, np.uint8))
        multipliers = constants[256:]
        return _sliding_reduce(
            byte_hashes,
            self.anchor_bytes,
            lambda a, b, level: a * multipliers[level] + b,
        )

    def _compare(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Find repeated windows in a batch of complete segment groups."""
        chunk = chunk.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        # Identical segments are indexed once. Ids are assigned in order of first occurrence, so
        # the minimum position in an interval is the first occurrence of its window.
        segment_ids = pc.dictionary_encode(chunk["content"]).indices.to_numpy()
        is_first = run_start_mask(np.maximum.accumulate(segment_ids))
        distinct = chunk.select(["group", "repeats"]).to_pandas()[is_first]
        # A segment that is alone in its group can only have internal repeats.
        indexed_rows = distinct.index[
            distinct.duplicated("group", keep=False) | distinct["repeats"]
        ]
        segments = chunk["content"].take(indexed_rows.to_numpy()).to_pylist()

        positions, is_interval_start = repeated_intervals(
            build_shard_bwts(segments), self.window_bytes
        )
        first_positions = np.minimum.reduceat(
            positions, np.flatnonzero(is_interval_start)
        )
        repeat_positions = positions[
            positions != first_positions[np.cumsum(is_interval_start) - 1]
        ]

        lengths = pc.binary_length(chunk["content"]).to_numpy()
        bounds = lengths_to_offsets(lengths - self.window_bytes + 1)
        is_repeat = np.repeat(~is_first, np.diff(bounds))
        is_repeat[
            ragged_range(bounds[indexed_rows], lengths[indexed_rows])[repeat_positions]
        ] = True
        return self._stretches(chunk, is_repeat, bounds)

    def _stretches(
        self, chunk: pa.RecordBatch, is_repeat: np.ndarray, bounds: np.ndarray
    ) -> pa.RecordBatch:
        """Build spans of repeated windows, and of windows that may occur earlier in another task."""
        edges = sorted_distinct(
            np.concatenate([np.flatnonzero(run_start_mask(is_repeat)), bounds])
        )
        rows = np.searchsorted(bounds, edges[:-1], side="right") - 1
        should_emit = (
            is_repeat[edges[:-1]]
            | chunk["crowded"].to_numpy(zero_copy_only=False)[rows]
        )
        rows = rows[should_emit]
        starts = edges[:-1][should_emit]
        stops = edges[1:][should_emit]
        unresolved = np.flatnonzero(~is_repeat[starts])
        starts = starts - bounds[rows]
        stops = stops - bounds[rows] + self.window_bytes - 1

        contents = [None] * len(rows)
        segments = chunk["content"].take(rows[unresolved]).to_pylist()
        for span_index, segment in zip(unresolved, segments, strict=True):
            contents[span_index] = segment[starts[span_index] : stops[span_index]]
        segment_offsets = chunk["start"].to_numpy()[rows]
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "start": (segment_offsets + starts).astype(np.int32),
                "stop": (segment_offsets + stops).astype(np.int32),
                "content": pa.array(contents, pa.binary()),
            }
        )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two sub-windows that may overlap."""
    for level in range((width - 1).bit_length()):
        step = min(2**level, width - 2**level)
        values = combine(values[:-step], values[step:], level)
    return values


def _merge_adjacent_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. Assumes start order is also stop order."""
    collected_spans = sort_array(collect_list(struct("start", "stop"))).alias("all")
    sorted_spans = col("all")
    last_index = size("all") - 1
    first_spans = F.filter(
        sorted_spans,
        lambda span, i: (i == 0) | (span.start > get(sorted_spans, i - 1).stop),
    )
    last_spans = F.filter(
        sorted_spans,
        lambda span, i: (i == last_index)
        | (span.stop < get(sorted_spans, i + 1).start),
    )
    merged_spans = zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a.start.alias("start"), b.stop.alias("stop")),
    )
    return (
        matches.groupBy("doc_id")
        .agg(collected_spans)
        .select("doc_id", merged_spans.alias("spans"))
    )
