"""Burrows-Wheeler transforms (BWTs) of string shards, merged by interleave refinement.

Suffixes are sorted once, within shards that fit in the CPU cache. The merge follows Holt and
McMillan (Bioinformatics 2014) and reads only the BWTs, without comparing suffixes: each pass
stable-sorts the interleave of the shards by the symbol preceding each suffix, which extends the
sorted prefix by one symbol. As in Egidi and Manzini (SPIRE 2017), the passes also track intervals
of suffixes with a common prefix and prune those that are already resolved.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gradfree.llm.arrays import (
    lengths_to_offsets,
    duplicate_run_mask,
    ragged_range,
    run_start_mask,
)

SEPARATOR = 0
SHARD_SYMBOLS = 2**15
MAX_SYMBOLS = 2**21 - 1
MAX_MERGED_SYMBOLS = 2**24 - 1

_ROW_BITS = MAX_MERGED_SYMBOLS << 16
_PASSES_PER_PRUNING = 4


@dataclass(frozen=True)
class ShardBwt:
    """A shard's BWT: each sorted suffix's preceding symbol, position and offset in its string.

    Positions (``places``) are byte offsets into all shards' strings concatenated in input order.
    """

    symbols: np.ndarray
    places: np.ndarray
    preceding: np.ndarray


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(text)
    bits = len(text).bit_length()
    base = int(text.max(initial=0)) + 2
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    depth = int((63 - bits) / math.log2(base))
    padded = np.pad(text.astype(np.int64) + 1, (0, depth))
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys *= base
        keys += padded[shift : shift + size]

    order = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        packed = np.sort(keys << bits | suffixes)
        order[slots] = suffixes = packed & (2**bits - 1)
        starts = run_start_mask(packed >> bits)
        ranks[suffixes] = np.maximum.accumulate(slots * starts) + 1
        tied = np.flatnonzero(duplicate_run_mask(starts))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] << bits | ranks[np.minimum(suffixes + depth, size)]
        depth *= 2
    return order


def build_shard_bwts(
    strings: Sequence[bytes], shard_symbols: int = SHARD_SYMBOLS
) -> list[ShardBwt]:
    """Split strings round-robin into shards of about ``shard_symbols`` and build their BWTs."""
    lengths = np.array([len(string) for string in strings], np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    data = np.frombuffer(b"".join([*strings, b" "]), np.uint8)
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbols = codes.astype(np.min_scalar_type(codes[-1]))[data]

    n_shards = max(
        1, min(len(strings), math.ceil((len(data) + len(strings)) / shard_symbols))
    )
    transforms = []
    for shard in range(n_shards):
        padded_lengths = lengths[shard::n_shards] + 1
        positions = ragged_range(starts[shard::n_shards], padded_lengths)
        text = symbols[positions]
        text[np.cumsum(padded_lengths) - 1] = SEPARATOR
        order = suffix_array(text)
        local_offsets = ragged_range(0, padded_lengths)
        transforms.append(
            ShardBwt(text[order - 1], positions[order], local_offsets[order])
        )
    return transforms


def repeated_intervals(
    shards: Sequence[ShardBwt], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find merged suffix array intervals with a common prefix of at least ``length`` bytes.

    Returns the suffix positions, sorted by that prefix, and a mask marking the start of each
    interval. Common prefixes never cross a string boundary.
    """
    symbols = np.concatenate([shard.symbols for shard in shards])
    if len(symbols) > MAX_MERGED_SYMBOLS:
        raise ValueError(f"a merge takes at most {MAX_MERGED_SYMBOLS} symbols")
    # Each entry packs a row's interval id, its LF-mapped row and its BWT symbol into one integer.
    lf_steps = _last_to_first(shards) << 16 | symbols
    # The interleave starts as a single interval in shard order. Skip suffixes that cannot be
    # extended by `length` bytes within their string, since they would be dropped later anyway.
    rows = np.flatnonzero(
        np.concatenate([shard.preceding >= length for shard in shards])
    )
    starts = run_start_mask(np.zeros(len(rows), bool))
    for depth in range(1, length + 1):
        entries = lf_steps.take(rows) | np.cumsum(starts) << 40
        entries = entries.take(np.argsort(entries.astype(symbols.dtype), kind="stable"))
        starts = run_start_mask(entries & ~_ROW_BITS)
        # Prune singleton intervals: a unique prefix stays unique when extended.
        if depth % _PASSES_PER_PRUNING == 0 or depth == length:
            is_repeated = duplicate_run_mask(starts)
            entries = entries[is_repeated]
            starts = starts[is_repeated]
        rows = (entries & _ROW_BITS) >> 16
    return np.concatenate([shard.places for shard in shards])[rows], starts


def _last_to_first(shards: Sequence[ShardBwt]) -> np.ndarray:
    """Compute the LF mapping from each shard row to the suffix starting one symbol earlier."""
    bounds = lengths_to_offsets([len(shard.symbols) for shard in shards])
    rows = np.empty(bounds[-1], np.int64)
    for shard, start, stop in zip(shards, bounds, bounds[1:], strict=False):
        rows[start:stop][np.argsort(shard.symbols, kind="stable")] = np.arange(
            start, stop
        )
    return rows
