"""Vectorized MD5 (RFC 1321) for batches of short strings, avoiding per-string call overhead."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_INITIAL_STATE = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_SINES = [int(abs(math.sin(step + 1)) * 2**32) for step in range(64)]

# One entry per 16-step round: round function, message word stride and offset, rotation amounts.
_ROUNDS = (
    (lambda b, c, d: d ^ b & (c ^ d), 1, 0, (7, 12, 17, 22)),
    (lambda b, c, d: c ^ d & (b ^ c), 5, 1, (5, 9, 14, 20)),
    (lambda b, c, d: b ^ c ^ d, 3, 5, (4, 11, 16, 23)),
    (lambda b, c, d: c ^ (b | ~d), 7, 0, (6, 10, 15, 21)),
)


def md5_prefixes(texts: pa.StringArray) -> np.ndarray:
    """Return the first eight hex digits of each string's MD5 digest as a uint32."""
    lengths = pc.binary_length(texts).to_numpy()
    prefixes = np.empty(len(texts), np.uint32)
    for length in np.flatnonzero(np.bincount(lengths)).tolist():
        indices = np.flatnonzero(lengths == length)
        content = np.frombuffer(
            texts.take(indices).buffers()[2], np.uint8, len(indices) * length
        )
        padded = np.zeros((len(indices), (length + 8) // 64 * 64 + 64), np.uint8)
        padded[:, :length], padded[:, length] = (
            content.reshape(len(indices), length),
            0x80,
        )
        padded.view("<u8")[:, -1] = 8 * length
        state = [np.full(len(indices), word, np.uint32) for word in _INITIAL_STATE]
        for block in padded.view("<u4").T.copy().reshape(-1, 16, len(indices)):
            state = _process_block(state, block)
        prefixes[indices] = state[0].byteswap()
    return prefixes


def _process_block(state: list[np.ndarray], block: np.ndarray) -> list[np.ndarray]:
    a, b, c, d = state
    for step, sine in enumerate(_SINES):
        round_function, stride, offset, rotations = _ROUNDS[step // 16]
        total = round_function(b, c, d)
        rotation = rotations[step % 4]
        for term in (a, block[(stride * step + offset) % 16], np.uint32(sine)):
            total += term
        a, b, c, d = d, b + (total << rotation | total >> 32 - rotation), b, c
    return [word + delta for word, delta in zip(state, (a, b, c, d))]
