"""Vectorised word tokenisation and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from gradfree.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    odd_constants,
    ragged_range,
    mix64,
)

_SPACE = ord(" ")
_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)
_PER_BYTE, _PER_BLOCK = odd_constants(2, seed=1)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Translation tables that define the word separators and whether ASCII letters are lowercased.
PRESERVE_CASE = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
WITHOUT_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, fold_case=True
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], translation_table: bytes) -> Words:
        """Tokenise UTF-8 texts using one of the translation tables above."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        return cls._between_spaces(
            data, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    @classmethod
    def _between_spaces(cls, data: bytes, text_bounds: np.ndarray) -> Words:
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        return cls(
            data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_bounds)
        )

    def as_texts(self, indices: np.ndarray) -> Words:
        """Return the words at ``indices``, each as a separate text."""
        lengths = self.lengths[indices]
        data = np.frombuffer(self.data, np.uint8).take(
            ragged_range(self.starts[indices], lengths + 1)
        )
        starts = lengths_to_offsets(lengths + 1)[:-1] + 1
        bounds = np.arange(len(indices) + 1)
        return Words(b"".join([b" ", data, b" " * 8]), starts, lengths, bounds)

    def respelled(self, translation_table: bytes) -> Words:
        """Retokenise the texts after applying an additional translation table."""
        text_bounds = np.append(self.starts, len(self.data))[self.bounds]
        return self._between_spaces(self.data.translate(translation_table), text_bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        hashes = mix64(self.prefixes(8) + self.lengths.view(np.uint64) * _PER_BYTE)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_blocks)
        offsets = ragged_range(1, n_blocks) << 3
        blocks = self._read(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets, 8
        )
        blocks = mix64(blocks + offsets.view(np.uint64) * _PER_BLOCK + hashes[word_idx])
        hashes[long_word_idx] = np.add.reduceat(
            blocks, lengths_to_offsets(n_blocks)[:-1]
        )
        return hashes

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most 8) of each word, packed into an integer."""
        return self._read(self.starts, self.lengths, n_bytes)

    def _read(
        self, starts: np.ndarray, lengths: np.ndarray, n_bytes: int
    ) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTES[np.minimum(lengths, n_bytes)]


class ChunkVocabulary:
    """Deduplicates words across chunks of texts so each distinct word is processed only once."""

    def __init__(self, chunks: Iterable[Sequence[bytes]]):
        chunks = [Words.of(texts, PRESERVE_CASE) for texts in chunks]
        hashes = np.concatenate([words.hashes for words in chunks])
        word_ids, unique_hashes = pd.factorize(hashes, size_hint=len(hashes) // 8)
        offsets = lengths_to_offsets([len(words.starts) for words in chunks])[1:-1]
        first_idx = np.full(len(unique_hashes), len(word_ids))
        np.minimum.at(first_idx, word_ids, np.arange(len(word_ids)))
        new_by_chunk = zip(
            chunks, np.split(first_idx, first_idx.searchsorted(offsets)), [0, *offsets]
        )
        self.parts = [
            words.as_texts(indices - start) for words, indices, start in new_by_chunk
        ]
        self._texts = [
            (ids, words.bounds)
            for words, ids in zip(chunks, np.split(word_ids, offsets))
        ]

    def expand(
        self, results: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Map per-word ``(values, counts)`` for ``parts`` to per-text results for each chunk."""
        values, counts = map(np.concatenate, zip(*results, strict=True))
        values_by_word = RaggedArray(values, lengths_to_offsets(counts))
        for word_ids, bounds in self._texts:
            chunk_values, word_bounds = values_by_word.take(word_ids)
            yield chunk_values, np.diff(word_bounds[bounds])

    def scatter(
        self, values: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated output of :meth:`expand`.

        This is faster than :meth:`expand` when nearly all words have exactly one value.
        """
        starts = lengths_to_offsets(counts)
        chunks = []
        lengths = []
        first_values = np.pad(values, (0, 1)).take(starts[:-1])
        is_ragged = counts != 1
        for word_ids, bounds in self._texts:
            ragged_idx = np.flatnonzero(is_ragged.take(word_ids))
            sizes = counts.take(word_ids[ragged_idx])
            ragged_values = values.take(
                ragged_range(starts.take(word_ids[ragged_idx]), sizes)
            )
            insert_idx = (ragged_idx - np.arange(len(ragged_idx))).repeat(sizes)
            chunks.append(
                np.insert(
                    np.delete(first_values.take(word_ids), ragged_idx),
                    insert_idx,
                    ragged_values,
                )
            )
            lengths.append(
                np.diff(
                    bounds
                    + lengths_to_offsets(sizes - 1)[ragged_idx.searchsorted(bounds)]
                )
            )
        return np.concatenate(chunks), np.concatenate(lengths)


class HashIndex:
    """A sorted index of hashes. Most lookups miss, so a bitmap prefilters the binary search."""

    _BITS = 18

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._possible = np.zeros(2**self._BITS, bool)
        self._possible[self._slots(hashes)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``hashes`` and in the original indexed array."""
        candidate_idx = np.flatnonzero(self._possible[self._slots(hashes)])
        sorted_idx = (
            np.searchsorted(self._sorted, hashes[candidate_idx], side="right") - 1
        )
        is_match = self._sorted[sorted_idx] == hashes[candidate_idx]
        return candidate_idx[is_match], self._order[sorted_idx[is_match]]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._BITS)).view(np.int64)
