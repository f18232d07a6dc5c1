"""Pack lexically similar documents into training sequences.

Texts are tokenized, indexed and split without being shuffled. A long document first fills as many
full windows as it can. The remaining tokens in the corpus need a known number of windows, and one
seed document is chosen per window. Seeds are the documents with the fewest terms, since they have
the least context of their own. Each seed starts a sequence, which is filled greedily with the
unassigned documents that BM25 ranks highest for it across the corpus; see ``bidding``. Documents
are split only at window boundaries, and total padding is less than one window.

Memory use is bounded at every stage. The search is exact, so its cost scales with the number of
seeds times the number of documents that share their vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gradfree.functions.batches import Batches, map_batches
from gradfree.llm.arrays import lengths_to_offsets, ragged_range, runs, sorted_distinct
from gradfree.llm.bidding import ROW_OVERHEAD, BiddingConfig, fill_windows, create_pool
from gradfree.llm.chunks import iter_chunks, utf8_texts
from gradfree.llm.postings import CorpusStats, Postings, compute_document_frequencies
from gradfree.llm.prefix_sums import with_prefix_sums
from gradfree.llm.tokens import load_encoder
from gradfree.llm.words import WITHOUT_PUNCTUATION, ChunkVocabulary
from gradfree.llm.workspace import Lookup, materialize, workspace
from gradfree.session import check_broadcast_size, local_table
from gradfree.sources.files import read_bytes

_DOCUMENT_BYTES = 256
# Batch segments in lightweight passes so that task startup and file opening don't dominate the runtime.
_SEGMENTS_PER_TASK = 16

# The first row of each segment also stores the postings and term count for the whole segment.
_ENCODED_SCHEMA = (
    "doc_id bigint, address bigint, segment bigint, digest bigint, doc_tokens bigint, "
    "n_words bigint, n_terms bigint, ids binary, postings binary, n_entries bigint"
)
_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset")
_PIECES_SCHEMA = (
    "doc_id bigint, row_id bigint, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids_crc32 bigint"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. ``tokenizer`` is the path to a ``tokenizers`` file.

    Each index segment covers about ``segment_bytes`` of text. This setting does not affect the result.
    """

    tokenizer: str
    end_id: int
    window: int = 4096
    segment_bytes: int = 6 * 2**20
    bidding: BiddingConfig = BiddingConfig()

    def __post_init__(self):
        if self.window < 1 or self.end_id < 0 or not 1 <= self.segment_bytes <= 2**24:
            raise ValueError(
                "expected a window, an id for ends, and segments of at most 16 MiB"
            )


def pack_documents(
    docs: DataFrame, packing: PackingConfig, with_ids: bool = True
) -> DataFrame:
    """Split documents (``doc_id``, ``text``) into pieces and assign each a position in a sequence.

    Each document is encoded as its token ids followed by ``end_id``. Null or empty texts encode to
    ``end_id`` alone, and long texts span multiple sequences. Every row is packed, even if its id is
    null or duplicated, and is assigned a ``row_id``: its position when sorted by term count, id and
    text hash. Score ties are broken by the smaller ``row_id``. Rows with the same id, such as copies
    from source mixing, share a sequence only if the seed has no other candidates. Other columns are
    ignored, and empty input returns no rows.

    Returns one row per piece with ``doc_id``, ``row_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` (consecutive from 0) and ``offset`` in that
    sequence, ``ids_crc32`` (the CRC-32 of its token ids as little-endian 32-bit integers) and, if
    ``with_ids`` is set, the token ``ids``.
    """
    spark, window = docs.sparkSession, packing.window
    address = monotonically_increasing_id().alias("address")
    docs = docs.select(col("doc_id").cast("long"), address, "text")
    tokenizer_json = read_bytes(spark, packing.tokenizer).decode()
    check_broadcast_size(len(tokenizer_json))
    encode = partial(
        _encode_segments, spark.sparkContext.broadcast(tokenizer_json), packing
    )
    schema = _PIECES_SCHEMA + ", ids array<int>" * with_ids

    with workspace(spark, "packing") as ws:
        encoded = ws.store(map_batches(docs, encode, _ENCODED_SCHEMA))
        metadata = encoded.drop("ids", "postings").withColumn(
            "rest", col("doc_tokens") % window
        )
        metadata = ws.store(metadata.hint("rebalance", "segment"))
        agg_exprs = [
            *map(count, ["*", "n_entries"]),
            *map(F.sum, ["n_words", "n_entries", "rest"]),
        ]
        n_documents, n_segments, n_words, n_entries, n_remainder_tokens = metadata.agg(
            *agg_exprs
        ).first()
        if not n_documents:
            return local_table(spark, [], schema)
        corpus_stats = CorpusStats(n_documents, n_words, n_segments)
        n_seeds = -(-n_remainder_tokens // window)
        parallelism = spark.sparkContext.defaultParallelism
        n_tasks = -(-n_segments // (_SEGMENTS_PER_TASK * parallelism)) * parallelism
        ranked_docs = ws.store(
            _assign_row_ids(metadata, window, n_seeds).coalesce(n_tasks)
        )

        items, segments = _build_pool_items(ranked_docs, window), encoded.where(
            col("n_entries").isNotNull()
        )
        segments = segments.select("segment", "postings").coalesce(n_tasks)
        longest_query = (
            ranked_docs.where("is_seed").agg(F.max("n_terms")).first()[0] or 0
        )
        doc_freqs = compute_document_frequencies(segments, n_entries, longest_query)
        pool = create_pool(
            segments, doc_freqs, items, corpus_stats, packing.bidding, ws
        )
        allocations = fill_windows(pool, corpus_stats, packing.bidding, ws)

        places = ws.lookup(
            _compute_placements(ranked_docs, allocations, window), "segment", n_segments
        )
        tokenized = encoded.select("segment", "address", "doc_id", "doc_tokens", "ids")
        split = partial(_split_documents, places, with_ids)
        return materialize(
            map_batches(tokenized.coalesce(n_tasks), split, schema), "pieces"
        )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the end ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = flatten("pieces.ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat(ids, array_repeat(lit(pad_id), window - size(ids))).alias("ids"),
            transform("pieces", lambda piece: piece.offset + piece.length).alias(
                "offsets"
            ),
        )
    )


def _iter_segments(
    batches: Batches, segment_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    chunks, n_bytes = [], 0
    for chunk in iter_chunks(batches, "text", min(segment_bytes, 2**19)):
        chunks.append(chunk)
        n_bytes += chunk.nbytes + _DOCUMENT_BYTES * len(chunk)
        if n_bytes >= segment_bytes:
            yield chunks
            chunks, n_bytes = [], 0
    if chunks:
        yield chunks


def _encode_segments(
    tokenizer: Broadcast, packing: PackingConfig, batches: Batches
) -> Batches:
    """Tokenize and index consecutive rows as segments, each identified by its first row's address."""
    for chunks in _iter_segments(batches, packing.segment_bytes):
        texts, ids, doc_lengths = (
            [utf8_texts(chunk["text"]) for chunk in chunks],
            [],
            [],
        )
        encoder = load_encoder(tokenizer.value)
        vocabulary = ChunkVocabulary(texts)
        encoded_by_word = vocabulary.expand(map(encoder.encode_words, vocabulary.parts))
        for tokens, counts in (
            encoded_by_word if encoder.by_word else map(encoder.encode, texts)
        ):
            dtype = np.promote_types(tokens.dtype, np.min_scalar_type(packing.end_id))
            tokens = np.insert(tokens.astype(dtype), np.cumsum(counts), packing.end_id)
            ids += [
                tokens[start:stop].tobytes()
                for start, stop in pairwise(lengths_to_offsets(counts + 1))
            ]
            doc_lengths.append(counts + 1)
        rows = pa.concat_batches([chunk.drop_columns("text") for chunk in chunks])
        first_address = rows["address"][0].as_py()
        n_rows = len(rows)
        postings = _build_segment_postings(first_address, vocabulary)
        columns = {
            "segment": np.full(n_rows, first_address),
            "digest": [
                xxhash.xxh3_64_intdigest(text) >> 1 for chunk in texts for text in chunk
            ],
            "doc_tokens": np.concatenate(doc_lengths),
            "n_words": postings.lengths().astype(np.int64),
            "n_terms": np.bincount(postings.documents, minlength=n_rows),
            "ids": ids,
            "postings": [postings.to_bytes(), *[None] * (n_rows - 1)],
            "n_entries": [len(postings.terms), *[None] * (n_rows - 1)],
        }
        yield pa.record_batch(
            {name: rows[name] for name in rows.schema.names} | columns
        )


def _build_segment_postings(first_row: int, vocabulary: ChunkVocabulary) -> Postings:
    parts = [part.respelled(WITHOUT_PUNCTUATION) for part in vocabulary.parts]
    hashes = np.concatenate([part.hashes for part in parts])
    terms = sorted_distinct(hashes)
    term_indices = pd.Index(terms).get_indexer(hashes).astype(np.int32)
    counts = np.concatenate([np.diff(part.bounds) for part in parts])
    return Postings.of(first_row, *vocabulary.scatter(term_indices, counts), terms)


def _assign_row_ids(metadata: DataFrame, window: int, n_seeds: int) -> DataFrame:
    """Add ``row_id``, ``is_seed`` and ``first_whole`` (the sequence id of the first full window)."""
    increments = {"row_id": lit(1), "first_whole": floor(col("doc_tokens") / window)}
    order_by = ["is_whole", "n_terms", "doc_id", "digest", "address"]
    metadata = metadata.drop("n_words", "n_entries").withColumn(
        "is_whole", col("rest") == 0
    )
    return with_prefix_sums(metadata, increments, order_by).withColumns(
        {
            "is_seed": col("row_id") < n_seeds,
            "first_whole": col("first_whole") + n_seeds,
        }
    )


def _build_pool_items(ranked_docs: DataFrame, window: int) -> DataFrame:
    """Return seeds with their free window capacity and other documents with their remaining tokens."""
    tokens = when(col("is_seed"), window - col("rest")).otherwise(col("rest"))
    family_id = coalesce("doc_id", col("row_id") + (1 - 2**63))
    return ranked_docs.where(~col("is_whole")).select(
        "segment",
        "address",
        "row_id",
        "is_seed",
        (col("n_terms") + ROW_OVERHEAD).alias("load"),
        tokens.alias("tokens"),
        lit(1).cast("long").alias("spread"),
        array(family_id).alias("families"),
    )


def _compute_placements(
    ranked_docs: DataFrame, allocations: DataFrame, window: int
) -> DataFrame:
    """Compute the placement of every piece. A document's full windows precede its remainder."""

    def sum_preceding_lengths(partition_by: str, *order_by: str) -> Column:
        window_spec = Window.rowsBetween(Window.unboundedPreceding, 0).partitionBy(
            partition_by
        )
        return F.sum("length").over(window_spec.orderBy(*order_by)) - col("length")

    def project(pieces: DataFrame, *exprs: Column) -> DataFrame:
        columns = (
            expr.cast("long").alias(name)
            for name, expr in zip(_PLACEMENT_COLUMNS, exprs, strict=True)
        )
        return pieces.select("segment", "address", "row_id", *columns)

    seeds = ranked_docs.where("is_seed").selectExpr(
        "row_id", "row_id", "-1", "0", "rest"
    )
    spans = allocations.union(seeds).withColumn(
        "offset", sum_preceding_lengths("seed", "auction", "rank")
    )
    spans = spans.withColumn(
        "skipped", sum_preceding_lengths("row_id", "auction", "seed")
    )
    full_window_tokens = col("doc_tokens") - col("rest")
    window_index = col("number")
    remainder_cols = full_window_tokens + col("skipped"), *map(
        col, ["length", "seed", "offset"]
    )
    window_indices = explode(
        sequence(lit(0), (full_window_tokens / window).cast("long") - 1)
    )
    full_windows = ranked_docs.where(full_window_tokens > 0).withColumn(
        "number", window_indices
    )
    full_window_cols = (
        window_index * window,
        lit(window),
        col("first_whole") + window_index,
        lit(0),
    )
    return project(full_windows, *full_window_cols).union(
        project(ranked_docs.join(spans, "row_id"), *remainder_cols)
    )


def _split_documents(places: Lookup, with_ids: bool, batches: Batches) -> Batches:
    """Split tokenized documents into pieces, caching one segment's placements at a time."""

    @lru_cache(maxsize=1)
    def load_placements(segment: int) -> pa.RecordBatch:
        placements = places.rows(segment).sort_by(
            [("address", "ascending"), ("start", "ascending")]
        )
        return pa.concat_batches(placements.to_batches())

    for chunk in iter_chunks(batches, "ids"):
        segments = chunk["segment"].to_numpy()
        for start, stop in runs(segments):
            yield _split_chunk(
                chunk[start:stop], load_placements(int(segments[start])), with_ids
            )


def _split_chunk(
    chunk: pa.RecordBatch, places: pa.RecordBatch, with_ids: bool
) -> pa.RecordBatch:
    doc_lengths = chunk["doc_tokens"].to_numpy()
    token_bytes = b"".join(chunk["ids"].to_pylist())
    tokens = np.frombuffer(
        token_bytes, f"u{len(token_bytes) // doc_lengths.sum()}"
    ).astype("<i4")
    addresses = chunk["address"].to_numpy()
    starts, stops = (
        places["address"].to_numpy().searchsorted([addresses, addresses + 1])
    )
    doc_indices = np.arange(len(chunk)).repeat(stops - starts)
    places = places.take(ragged_range(starts, stops - starts))
    lengths = places["length"].to_numpy()
    token_starts = (
        lengths_to_offsets(doc_lengths)[doc_indices] + places["start"].to_numpy()
    )
    ids = [
        tokens[start : start + n]
        for start, n in zip(token_starts.tolist(), lengths.tolist())
    ]
    pieces = {"doc_id": chunk["doc_id"].take(doc_indices), "row_id": places["row_id"]}
    pieces["doc_tokens"] = doc_lengths[doc_indices]
    pieces |= {name: places[name] for name in _PLACEMENT_COLUMNS}
    pieces["ids_crc32"] = [zlib.crc32(piece) for piece in ids]
    if with_ids:
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        pieces["ids"] = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
    return pa.record_batch(pieces)
