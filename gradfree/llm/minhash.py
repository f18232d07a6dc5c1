"""Near-duplicate document detection with MinHash LSH.

Each document's word shingles are reduced to a MinHash signature using universal hash functions.
Documents whose signatures match on an entire band share a bucket. Candidate pairs in a bucket are
filtered on their full signatures and then verified on their full shingle sets. The resulting
matches are clustered into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from gradfree.functions.batches import slices
from gradfree.llm.arrays import (
    lengths_to_offsets,
    odd_constants,
    ragged_range,
    mix64,
    sorted_distinct,
)
from gradfree.llm.buckets import (
    BLOCK_BYTES,
    components_within_buckets,
    with_representative,
)
from gradfree.llm.chunks import map_chunks, utf8_texts
from gradfree.llm.components import with_component
from gradfree.llm.documents import deduplicate_by_id
from gradfree.llm.jaccard import POSTINGS_SCHEMA, SetFamily, build_postings, prefixes
from gradfree.llm.words import LOWER_CASE, Words
from gradfree.llm.workspace import materialize, workspace

_SKETCHES_SCHEMA = "doc_id bigint, n_shingles bigint, n_bytes bigint, digest binary, buckets array<bigint>"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that control the similarity threshold and recall.

    The number of bands is derived from ``miss_probability``, the probability that a pair exactly at
    the threshold shares no band. It also bounds the signature filter's false negative rate for such pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_width) < 1:
            raise ValueError("shingles and bands need a length of at least 1")
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold must be in (0, 1] and the miss probability in (0, 1)"
            )

    @cached_property
    def n_bands(self) -> int:
        """Minimum number of bands that satisfies ``miss_probability``."""
        band_miss_probability = max(
            1 - self.threshold**self.band_width, self.miss_probability
        )
        return math.ceil(math.log(self.miss_probability, band_miss_probability))

    @cached_property
    def _coefficients(self) -> np.ndarray:
        """Multipliers and increments of the hash functions ``a * x + b`` modulo 2 ** 32."""
        return odd_constants(2 * self.n_bands * self.band_width, seed=2).astype(
            np.uint32
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.of(texts, LOWER_CASE)
        n_words = np.diff(words.bounds)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = ragged_range(words.bounds[:-1], counts)
        doc_lengths = np.repeat(n_words, counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset, factor in enumerate(odd_constants(self.shingle_words, seed=3)):
            shingles += (
                words.hashes.take(starts + offset, mode="clip")
                * factor
                * (offset < doc_lengths)
            )
        shingles = mix64(shingles)
        return [
            sorted_distinct(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature matrix, with one row per shingle set."""
        multipliers, increments = self._coefficients.reshape(2, -1, 1)
        signatures = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, sets, strict=True):
            for batch_slice in slices(len(shingles), 1024):
                hashes = multipliers * shingles[batch_slice].astype(np.uint32)
                hashes += increments
                np.minimum(signature, hashes.min(axis=1), out=signature)
        return signatures

    def sketch(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the size, digest and LSH buckets of each document's shingle set."""
        texts = utf8_texts(chunk["text"])
        sets = self.shingle_sets(texts)
        weighted = self.signatures(sets) * odd_constants(
            self.n_bands * self.band_width, seed=4
        )
        buckets = weighted.reshape(-1, self.band_width).sum(axis=1).view(np.int64)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * self.n_bands
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "n_bytes": [len(text) for text in texts],
                "digest": pa.array(digests, pa.binary()),
                "buckets": pa.ListArray.from_arrays(offsets, buckets),
            }
        )

    def postings(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return one posting per distinct shingle in each document's ``content``."""
        return build_postings(
            chunk["doc_id"], self.shingle_sets(utf8_texts(chunk["content"]))
        )

    def matcher(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters candidate rows to the near duplicates of a given row."""
        sets = self.shingle_sets(utf8_texts(texts))
        signatures = self.signatures(sets)
        set_family = SetFamily(sets, self.threshold)
        n_hashes = signatures.shape[1]
        # By Hoeffding's inequality, a similar pair is very unlikely to match on fewer hashes than this.
        min_matches = self.threshold * n_hashes - math.sqrt(
            -math.log(self.miss_probability) * n_hashes / 2
        )

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = set_family.possible(row, candidates)
            n_matches = (signatures[candidates] == signatures[row]).sum(axis=1)
            return set_family.similar(row, candidates[n_matches >= min_matches])

        return find_matches


def near_duplicate_classes(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by the Jaccard similarity of their shingle sets.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    yields a single shingle of all its words. Null or blank texts have no shingles and never match.
    Other identical texts always match, and long texts are not truncated. Other columns are ignored,
    and empty input returns no rows. See ``deduplicate_by_id`` for null and duplicate ids.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """

    def compute_prefixes(docs_subset: DataFrame) -> DataFrame:
        postings = ws.store(
            map_chunks(docs_subset, "content", minhash.postings, POSTINGS_SCHEMA)
        )
        return prefixes(postings, minhash.threshold)

    docs = deduplicate_by_id(docs, "doc_id", "text")
    with workspace(docs.sparkSession, "minhash") as ws:
        sketches = ws.store(map_chunks(docs, "text", minhash.sketch, _SKETCHES_SCHEMA))
        sketches = ws.store(with_representative(sketches, "digest").drop("digest"))
        representatives = sketches.filter("doc_id = representative AND n_shingles > 0")
        bucket_members = representatives.select(
            "doc_id", "n_bytes", explode("buckets").alias("bucket")
        )
        texts = docs.withColumnRenamed("text", "content")
        components = components_within_buckets(
            bucket_members, texts, minhash.matcher, ws, block_bytes, compute_prefixes
        )
        is_kept = (col("doc_id") == col("component_id")).alias("kept")
        clusters = with_component(sketches, "representative", components)
        return materialize(
            clusters.select("doc_id", "n_shingles", "component_id", is_kept), "classes"
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Rows with a null id are retained. Rows that share an id are retained or dropped together.
    """
    duplicates = near_duplicate_classes(docs, minhash).filter(~col("kept"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")
