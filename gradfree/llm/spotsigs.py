"""Fingerprint the prose in documents, based on SpotSigs (Theobald et al., SIGIR 2008).

Stopwords such as "the" and "is" are frequent in prose and rare in menus and advertisements, so they
serve as anchors. A *spot signature* is an anchor plus the next few content words, and a fingerprint
is the set of a text's signatures. The first word of a line or sentence is also an anchor, so text
without stopwords still gets a fingerprint. Fingerprints are compared by Jaccard similarity.
"""

from __future__ import annotations

import base64
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    length,
    log,
    sha2,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gradfree.llm.arrays import lengths_to_offsets, mix64, sorted_distinct
from gradfree.llm.buckets import (
    BLOCK_BYTES,
    components_within_buckets,
    with_representative,
)
from gradfree.llm.chunks import map_chunks, utf8_texts
from gradfree.llm.components import with_component
from gradfree.llm.documents import deduplicate_by_id
from gradfree.llm.jaccard import (
    POSTINGS_SCHEMA,
    SetFamily,
    jaccard,
    build_postings,
    prefixes,
)
from gradfree.llm.words import WITHOUT_PUNCTUATION, HashIndex, Words
from gradfree.llm.workspace import materialize, workspace

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
COMMON_WORDS = (
    "a an the is are was were be been have has had do does did can will said there this that it "
    "of and or to in on at by for from with as "
    "der die das den dem des ein eine ist sind war hat und oder zu von mit auf für im nicht sich "
    "le la les un une du de est sont et à au en dans sur par pour avec que qui "
    "el los las una es son y del al por para con se no"
).split()

_IS_BREAK = bytes(chr(byte) in "\n\r.!?" for byte in range(256))
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor that chains ``chain_length`` content words at a stride of ``distance``."""

    anchors: Sequence[str] = tuple(COMMON_WORDS)
    chain_length: int = 2
    distance: int = 1

    def __post_init__(self):
        if min(self.chain_length, self.distance) < 1:
            raise ValueError(
                "the length of a chain and its distance must be at least 1"
            )

    @cached_property
    def _anchor_index(self) -> HashIndex:
        return HashIndex(
            Words.of([" ".join(self.anchors).encode()], WITHOUT_PUNCTUATION).hashes
        )

    def signature_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit signatures of each text.

        Texts are tokenized on ASCII whitespace and punctuation, with A-Z lowercased. Chains are
        truncated at the end of the text. A sentence ends at one of ``.!?`` followed by whitespace.
        A menu therefore adds one signature per line regardless of line length, and only texts
        without words have no signatures.
        """
        words = Words.of(texts, WITHOUT_PUNCTUATION)
        is_anchor = np.zeros(len(words.starts), bool)
        is_anchor[self._anchor_index.find(words.hashes)[0]] = True
        spot_indices = np.flatnonzero(is_anchor | _sentence_start_mask(texts, words))

        content_hashes = np.append(words.hashes[~is_anchor], np.uint64(0))
        content_offsets = lengths_to_offsets(~is_anchor)
        text_ends = content_offsets[words.bounds[words.owners[spot_indices] + 1]]
        chain_indices, signatures = (
            content_offsets[spot_indices + 1] - 1,
            words.hashes[spot_indices],
        )
        for _ in range(self.chain_length):
            chain_indices = chain_indices + self.distance
            signatures = (
                mix64(signatures)
                + content_hashes[np.where(chain_indices < text_ends, chain_indices, -1)]
            )
        bounds = np.searchsorted(spot_indices, words.bounds)
        return [
            sorted_distinct(signatures[start:stop]) for start, stop in pairwise(bounds)
        ]


def _sentence_start_mask(texts: Sequence[bytes], words: Words) -> np.ndarray:
    """Return a boolean mask of the words that start a line or sentence."""
    joined = b"\n".join([b"", *texts, b" "])
    data = np.frombuffer(joined, np.uint8)
    delimiters = np.frombuffer(joined.translate(_IS_BREAK), bool)
    delimiters = np.flatnonzero(delimiters)
    sentence_ends = delimiters[
        _IS_SPACE[data[delimiters]] | _IS_SPACE[data[delimiters + 1]]
    ]
    is_start = np.zeros(len(words.starts) + 1, bool)
    is_start[np.searchsorted(words.starts, sentence_ends)] = True
    return is_start[:-1]


def fingerprint_texts(
    df: DataFrame,
    compare_cols: Sequence[str] = (),
    min_similarity: float = 0.0,
    extractor: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Replace the ``text`` column with its ``fingerprint`` and compare it with other text columns.

    A fingerprint is the sorted signatures as base64-encoded little-endian 64-bit integers; it is
    empty if the text is null or has no words. Each column in ``compare_cols`` is replaced with
    ``<name>_fingerprint`` and ``near_<name>``, its Jaccard similarity to ``text``. Two empty
    fingerprints score 1. Scores below ``min_similarity`` are reported as 0, and sets whose sizes
    differ too much to reach it are not compared. Long texts are processed in full. Each input row,
    including duplicates, produces one output row, so empty input returns no rows. Other columns are
    passed through unless their names collide with an output column.
    """
    new_fields = ["fingerprint string", "n_signatures bigint"]
    new_fields += [
        f"{name}_fingerprint string, near_{name} double" for name in compare_cols
    ]
    new_fields = StructType.fromDDL(", ".join(new_fields))
    passthrough_fields = df.drop("text", *compare_cols, *new_fields.names).schema

    def encode_base64(signature_sets: Sequence[np.ndarray]) -> pa.Array:
        return pa.array(
            [base64.b64encode(s.astype("<u8")) for s in signature_sets], pa.string()
        )

    def fingerprint_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        text_sets = extractor.signature_sets(utf8_texts(chunk["text"]))
        new_cols = [
            encode_base64(text_sets),
            [len(signatures) for signatures in text_sets],
        ]
        for name in compare_cols:
            other_sets = extractor.signature_sets(utf8_texts(chunk[name]))
            similarities = [
                jaccard(*pair, min_similarity)
                for pair in zip(text_sets, other_sets, strict=True)
            ]
            new_cols += [encode_base64(other_sets), similarities]
        passthrough_cols = chunk.select(passthrough_fields.names).columns
        return pa.record_batch(
            [*passthrough_cols, *new_cols],
            [*passthrough_fields.names, *new_fields.names],
        )

    return map_chunks(
        df, "text", fingerprint_chunk, StructType([*passthrough_fields, *new_fields])
    )


def similar_prose_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    extractor: SpotSigs = SpotSigs(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose fingerprint similarity is at least ``threshold``.

    The result is exact. Fingerprints are partitioned by size, so similar ones fall in the same or
    adjacent partitions. Within those, only fingerprints that share one of their rarest signatures
    are compared (prefix filtering). Texts that are null or have no words match nothing, and long
    texts are processed in full. Other columns are ignored, and empty input returns no rows. See
    ``deduplicate_by_id`` for null and duplicate ids.

    Returns one row per document: ``doc_id``, ``n_signatures``, ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def compute_signatures(chunk: pa.RecordBatch) -> pa.RecordBatch:
        signature_sets = extractor.signature_sets(utf8_texts(chunk["text"]))
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "content": [s.tobytes() for s in signature_sets],
            }
        )

    def build_matcher(contents: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        family = SetFamily(_sets(contents), threshold)
        return lambda row, candidates: family.similar(
            row, family.possible(row, candidates)
        )

    docs = deduplicate_by_id(docs, "doc_id", "text")
    with workspace(docs.sparkSession, "spotsigs") as scratch:
        fingerprints = scratch.store(
            map_chunks(
                docs, "text", compute_signatures, "doc_id bigint, content binary"
            )
        )
        n_signatures = (length("content") / 8).cast("long")
        digest = when(n_signatures > 0, sha2("content", 256)).alias("digest")
        summaries = fingerprints.select(
            "doc_id", n_signatures.alias("n_signatures"), digest
        )
        summaries = scratch.store(
            with_representative(summaries, "digest").drop("digest")
        )
        distinct = fingerprints.join(
            summaries.filter("doc_id = representative"), "doc_id", "semi"
        )
        postings = scratch.store(
            map_chunks(distinct, "content", _postings, POSTINGS_SCHEMA)
        )
        bucket_members = _assign_buckets(postings, threshold)
        components = components_within_buckets(
            bucket_members, fingerprints, build_matcher, scratch, block_bytes
        )
        is_canonical = (col("doc_id") == col("component_id")).alias("kept")
        clusters = with_component(summaries, "representative", components)
        return materialize(
            clusters.select("doc_id", "n_signatures", "component_id", is_canonical),
            "classes",
        )


def _sets(contents: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(content, np.int64) for content in contents.to_pylist()]


def _postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
    return build_postings(chunk["doc_id"], _sets(chunk["content"]))


def _assign_buckets(postings: DataFrame, threshold: float) -> DataFrame:
    """Bucket each set by each of its rarest signatures, in two adjacent size partitions."""
    # The epsilon prevents rounding error from separating a pair that is exactly at the threshold.
    partition = floor(log("size") / (1e-9 - math.log(threshold)))
    return (
        prefixes(postings, threshold)
        .withColumn("partition", explode(array(partition, partition + 1)))
        .withColumns(
            {"bucket": xxhash64("partition", "element"), "n_bytes": 8 * col("size")}
        )
        .select("doc_id", "bucket", "n_bytes")
    )
