"""Batch tokenization with a word cache, so each distinct word is tokenized roughly once.

A tokenizer that discards whitespace maps a word to the same ids regardless of context. Caching the
ids of recent words is several times faster than tokenizing the full text. Each tokenizer is checked
for this property at load time; those that fail fall back to full-text tokenization.
"""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Sequence
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from gradfree.llm.arrays import lengths_to_offsets, ragged_range
from gradfree.llm.merges import BpeMerges
from gradfree.llm.words import PRESERVE_CASE, Words

_CACHE_WORDS, _IDS_PER_WORD = 2**21, 8

# Lookup table: whether a pair of UTF-8 bytes ends in an ASCII or Latin-1 letter.
_LETTERS = np.tile([bytes([byte]).isalpha() for byte in range(256)], (256, 1))
_LETTERS[0xC3, 0x80:0xC0] = [
    chr(code_point).isalpha() for code_point in range(0xC0, 0x100)
]

# Covers the cases where a word's ids could depend on adjacent words, spacing or trailing characters.
_PROBE_TEXT = " It's  a\ttest,\n\nof 12 Words.. and wörds; é. \u0301x (a)  don't. ΣΑΣ 語。 qzxv!\r\n"
_PROBE_TEXT += "".join(f"a{mark}s b{mark}{mark} " for mark in string.punctuation)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Load an encoder from a ``tokenizers`` JSON string, cached across a worker's tasks."""
    return Encoder(Tokenizer.from_str(definition))


def release_encoder() -> None:
    """Clear the worker's cached encoder to free memory for other work."""
    load_encoder.cache_clear()


class Encoder:
    """Batch encoder whose ids match ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._merges = BpeMerges(tokenizer)
        self._dtype = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._hashes = np.zeros(_CACHE_WORDS, np.uint64)
        self._counts = np.zeros(_CACHE_WORDS, np.uint8)
        self._ids = np.zeros((_CACHE_WORDS, _IDS_PER_WORD), self._dtype)
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = set(string.punctuation).difference(added_chars)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        probe_ids, _ = self.encode_words(
            Words.of([_PROBE_TEXT.encode()], PRESERVE_CASE)
        )
        self.by_word = probe_ids.tolist() == self._encode_whole(_PROBE_TEXT)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and the token count of each text."""
        if self.by_word:
            return self.encode_words(Words.of(texts, PRESERVE_CASE))
        return self._flatten(
            [self._encode_whole(text.decode(errors="replace")) for text in texts]
        )

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, for texts already split on whitespace. Requires ``by_word``."""
        words = _split_trailing_punctuation(words, self._is_mark)
        slots = (words.hashes & (_CACHE_WORDS - 1)).view(np.int64)
        cached_ids = self._ids.take(slots, axis=0)
        counts = self._counts.take(slots).astype(np.int64)
        starts = np.arange(len(slots)) * _IDS_PER_WORD

        misses = np.flatnonzero(self._hashes.take(slots) != words.hashes)
        _, first_idx, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        new_ids, new_starts, new_counts = self._encode_new(words, new_idx)
        starts[misses], counts[misses] = (
            cached_ids.size + new_starts[inverse],
            new_counts[inverse],
        )

        cacheable = np.flatnonzero(new_counts <= _IDS_PER_WORD)
        new_slots, first_per_slot = np.unique(
            slots[new_idx[cacheable]], return_index=True
        )
        to_cache = cacheable[first_per_slot]
        self._hashes[new_slots], self._counts[new_slots] = (
            words.hashes[new_idx[to_cache]],
            new_counts[to_cache],
        )
        padded_ids = np.pad(new_ids, (0, _IDS_PER_WORD))
        self._ids[new_slots] = padded_ids[
            new_starts[to_cache, None] + np.arange(_IDS_PER_WORD)
        ]

        ids = np.concatenate([cached_ids.ravel(), new_ids]).take(
            ragged_range(starts, counts)
        )
        return ids, np.diff(lengths_to_offsets(counts)[words.bounds])

    def _encode_new(self, words: Words, indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode the words at ``indices``, returning the ids and each word's offset and count."""
        padded_lengths = words.lengths[indices] + 1
        data = np.frombuffer(words.data, np.uint8)[
            ragged_range(words.starts[indices], padded_lengths)
        ]
        data[np.cumsum(padded_lengths) - 1] = ord(" ")
        ids, counts = self._merges.encode(data.tobytes().decode(errors="replace"))

        starts = lengths_to_offsets(counts)[:-1]
        fallback = np.flatnonzero(counts == 0)
        spans = zip(
            words.starts[indices[fallback]].tolist(),
            words.lengths[indices[fallback]].tolist(),
        )
        strings = (
            words.data[start : start + n].decode(errors="replace") for start, n in spans
        )
        fallback_ids, counts[fallback] = self._flatten(
            [*map(self._encode_whole, strings)]
        )
        starts[fallback] = len(ids) + lengths_to_offsets(counts[fallback])[:-1]
        return np.concatenate([ids.astype(self._dtype), fallback_ids]), starts, counts

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _flatten(self, id_lists: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.fromiter(chain.from_iterable(id_lists), self._dtype)
        return ids, np.fromiter(map(len, id_lists), np.int64)


def _split_trailing_punctuation(words: Words, is_punctuation: bytes) -> Words:
    """Split words where punctuation follows a letter, to reduce the number of distinct words."""
    data = np.frombuffer(words.data, np.uint8)
    punct_idx = np.flatnonzero(
        np.frombuffer(words.data.translate(is_punctuation), bool)
    )
    split_points = punct_idx[_LETTERS[data[punct_idx - 2], data[punct_idx - 1]]]
    insert_idx = np.searchsorted(words.starts, split_points)
    starts = np.insert(words.starts, insert_idx, split_points)
    lengths = (
        np.insert(words.starts + words.lengths, insert_idx - 1, split_points) - starts
    )
    bounds = words.bounds + np.searchsorted(insert_idx, words.bounds, side="right")
    return Words(words.data, starts, lengths, bounds)
