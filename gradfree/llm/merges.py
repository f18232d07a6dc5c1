"""Vectorised byte-pair encoding (BPE) merges for batches of Latin-letter words.

Most distinct words in a corpus are rare sequences of Latin letters. Calling the tokenizer on each
takes longer than the rest of packing combined, so they are encoded with array operations instead.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

from gradfree.llm.arrays import lengths_to_offsets, odd_constants, ragged_range

_LATIN_END = 0x180
_WIDTH = 24
_NO_ID, _NO_RANK = -1, 2**32 - 1
_SLOT_BITS, (_MIX,) = 19, odd_constants(1, seed=2)


class _PairRanks:
    """Hash table from token pair to merge rank, with a binary search fallback for collisions."""

    def __init__(self, pairs: np.ndarray):
        missing_rank = len(pairs)
        self._shared = len(pairs) + 1
        self._pairs, slots = np.append(pairs, [2**62] * 2), self._slots(pairs)
        collisions = np.flatnonzero(np.bincount(slots).take(slots) > 1)
        collisions = np.append(collisions[np.argsort(pairs[collisions])], missing_rank)
        self._crowded = collisions, self._pairs[collisions]
        self._table = np.full(
            2**_SLOT_BITS, missing_rank, np.min_scalar_type(self._shared)
        )
        self._table[slots] = np.arange(len(pairs))
        self._table[slots[collisions[:-1]]] = self._shared

    def of(self, pairs: np.ndarray) -> np.ndarray:
        ranks, (collisions, sorted_pairs) = (
            self._table.take(self._slots(pairs)),
            self._crowded,
        )
        unresolved = np.flatnonzero(ranks == self._shared)
        ranks[unresolved] = collisions.take(
            sorted_pairs.searchsorted(pairs.take(unresolved))
        )
        return ranks | (self._pairs.take(ranks) != pairs) * np.uint32(_NO_RANK)

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * _MIX >> 64 - _SLOT_BITS).view(np.int64)


class BpeMerges:
    """A tokenizer's merge rules, and its symbol ids for the letters that never split a word."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_supported = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        vocabulary, pairs = (
            (model["vocab"], model["merges"]) if is_supported else ({}, [])
        )
        packed_pairs = [vocabulary[a] << 32 | vocabulary[b] for a, b in pairs]
        self._ranks = _PairRanks(np.array(packed_pairs, np.int64))
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

        # Two entries per code point: its word-internal symbol ids, then its word-final ones.
        encodings = [[]] * (2 * _LATIN_END + 2)
        for code_point, symbols in _normalised_letter_map(tokenizer).items():
            final_symbols = [
                *symbols[:-1],
                symbols[-1] + (model.get("end_of_word_suffix") or ""),
            ]
            if vocabulary.keys() >= {*symbols, *final_symbols}:
                encodings[2 * code_point] = [vocabulary[symbol] for symbol in symbols]
                encodings[2 * code_point + 1] = [
                    vocabulary[symbol] for symbol in final_symbols
                ]
        self._symbols = np.array(
            [symbol_id for encoding in encodings for symbol_id in encoding], np.int64
        )
        self._lengths = np.array([len(encoding) for encoding in encodings])

    def encode(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-terminated words as token ids and per-word counts (0 if unsupported)."""
        code_points = np.frombuffer(words.encode("utf-32-le"), "<i4")
        word_ends = np.flatnonzero(code_points == ord(" "))
        encoding_idx = 2 * np.minimum(code_points, _LATIN_END)
        encoding_idx[word_ends - 1] += 1
        lengths = self._lengths[encoding_idx]
        word_offsets = np.append(0, word_ends + 1)
        n_symbols = np.diff(lengths_to_offsets(lengths)[word_offsets])
        is_supported = (
            np.diff(lengths_to_offsets(lengths == 0)[word_offsets]) == 1
        ) & (n_symbols < _WIDTH)

        lengths *= is_supported.repeat(np.diff(word_offsets))
        symbol_ids = self._symbols[
            ragged_range(lengths_to_offsets(self._lengths)[encoding_idx], lengths)
        ]
        ids = np.full(len(is_supported) * _WIDTH, _NO_ID)
        counts = n_symbols * is_supported
        positions = ragged_range(np.arange(0, len(ids), _WIDTH), counts)
        ids[positions] = symbol_ids
        self._merge(ids, positions)
        ids = ids.take(positions)
        token_idx = np.flatnonzero(ids != _NO_ID)
        return ids.take(token_idx), np.diff(
            token_idx.searchsorted(lengths_to_offsets(counts))
        )

    def _merge(self, ids: np.ndarray, positions: np.ndarray) -> None:
        """Repeatedly merge each row's lowest-rank adjacent pair in place, leftmost on ties."""
        to_next, to_previous = np.ones((2, len(ids)), np.int8)
        ranks = np.full(len(ids), _NO_RANK, np.uint32)
        rows = np.arange(len(ids) // _WIDTH)
        changed = positions
        successors = positions + 1
        while len(changed):
            ranks[changed] = self._ranks.of(
                ids.take(changed) << 32 | ids.take(successors)
            )
            left = rows * _WIDTH + ranks.reshape(-1, _WIDTH).take(rows, axis=0).argmin(
                axis=1
            )
            min_ranks = ranks.take(left)
            mergeable = np.flatnonzero(min_ranks != _NO_RANK)
            rows = rows.take(mergeable)
            left = left.take(mergeable)
            before = left - to_previous.take(left)
            right = left + to_next.take(left)
            after = right + to_next.take(right)
            ids[left] = self._merged.take(min_ranks.take(mergeable))
            ids[right], ranks[right] = _NO_ID, _NO_RANK
            to_next[left] = to_previous[after] = (after - left).astype(np.int8)
            changed = np.concatenate([before, left])
            successors = np.concatenate([left, after])


def _normalised_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map code points of Latin letters that never split a word to the form the model receives."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

    def pre_tokenize(text: str) -> list[str]:
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalise(text))
        ]

    letter_map = {}
    for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
        normalised = "".join(pre_tokenize(letter))
        if normalised and pre_tokenize(f"{letter}a{letter}{letter}") == [
            f"{normalised}a{normalised}{normalised}"
        ]:
            letter_map[ord(letter)] = normalised
    return letter_map
