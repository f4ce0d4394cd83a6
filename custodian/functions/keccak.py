"""Keccak-256 (the original padding, as Ethereum uses it), vectorized with NumPy.

Keccak-256 differs from the standardized SHA3-256 only in the padding byte
(``0x01`` here, ``0x06`` there), and no installed library offers it.  The
permutation below runs on a whole Arrow batch at once: messages with the same
number of 136-byte blocks share one ``(n, 25)`` array of 64-bit lanes.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None

RATE = 136  # bytes absorbed per block by Keccak-256 (1600-bit state, 512-bit capacity)

# Round constants of Keccak-f[1600], rounds 0 to 23.
ROUND_CONSTANTS = np.array(
    [
        0x0000000000000001, 0x0000000000008082, 0x800000000000808A, 0x8000000080008000,
        0x000000000000808B, 0x0000000080000001, 0x8000000080008081, 0x8000000000008009,
        0x000000000000008A, 0x0000000000000088, 0x0000000080008009, 0x000000008000000A,
        0x000000008000808B, 0x800000000000008B, 0x8000000000008089, 0x8000000000008003,
        0x8000000000008002, 0x8000000000000080, 0x000000000000800A, 0x800000008000000A,
        0x8000000080008081, 0x8000000000008080, 0x0000000080000001, 0x8000000080008008,
    ],
    dtype=np.uint64,
)

# Rotation offsets r[x][y] of the rho step.
ROTATIONS = (
    (0, 36, 3, 41, 18),
    (1, 44, 10, 45, 2),
    (62, 6, 43, 15, 61),
    (28, 55, 25, 21, 56),
    (27, 20, 39, 8, 14),
)

# rho and pi together: lane x + 5y moves to lane y + 5((2x + 3y) mod 5), rotated by r[x][y].
_MOVES = [(x + 5 * y, y + 5 * ((2 * x + 3 * y) % 5), ROTATIONS[x][y]) for x in range(5) for y in range(5)]


def _rotl(v: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return v
    return (v << np.uint64(n)) | (v >> np.uint64(64 - n))


def _permute(a: np.ndarray) -> None:
    """Keccak-f[1600] in place on an ``(n, 25)`` uint64 array; lane x + 5y is A[x, y]."""
    b = np.empty_like(a)
    for rc in ROUND_CONSTANTS:
        c = a[:, 0:5] ^ a[:, 5:10] ^ a[:, 10:15] ^ a[:, 15:20] ^ a[:, 20:25]
        d = c[:, [4, 0, 1, 2, 3]] ^ _rotl(c[:, [1, 2, 3, 4, 0]], 1)
        a ^= np.tile(d, 5)
        for src, dst, rot in _MOVES:
            b[:, dst] = _rotl(a[:, src], rot)
        for y in range(0, 25, 5):
            row = b[:, y : y + 5]
            a[:, y : y + 5] = row ^ (~row[:, [1, 2, 3, 4, 0]] & row[:, [2, 3, 4, 0, 1]])
        a[:, 0] ^= rc


def keccak256_many(messages: list[bytes], pad_byte: int = 0x01) -> list[bytes]:
    """Digests of many messages; ``pad_byte=0x06`` gives SHA3-256 instead."""
    out: list[bytes | None] = [None] * len(messages)
    by_blocks: dict[int, list[int]] = {}
    for i, m in enumerate(messages):
        by_blocks.setdefault(len(m) // RATE + 1, []).append(i)
    for blocks, idx in by_blocks.items():
        size = blocks * RATE
        buf = np.zeros((len(idx), size), dtype=np.uint8)
        for row, i in enumerate(idx):
            m = messages[i]
            buf[row, : len(m)] = np.frombuffer(m, dtype=np.uint8)
            buf[row, len(m)] ^= pad_byte
        buf[:, size - 1] ^= 0x80
        lanes = buf.view("<u8").reshape(len(idx), blocks, RATE // 8)
        state = np.zeros((len(idx), 25), dtype=np.uint64)
        for k in range(blocks):
            state[:, : RATE // 8] ^= lanes[:, k, :]
            _permute(state)
        digest = state[:, :4].astype("<u8").view(np.uint8).reshape(len(idx), 32)
        for row, i in enumerate(idx):
            out[i] = digest[row].tobytes()
    return out


def keccak256_hex(texts: pd.Series) -> pd.Series:
    """``0x`` + lower-case hex Keccak-256 of each text's UTF-8 bytes; null stays null."""
    mask = texts.notna().to_numpy()
    result = pd.Series([None] * len(texts), index=texts.index, dtype=object)
    if mask.any():
        msgs = [t.encode("utf-8") for t in texts[mask]]
        result[mask] = ["0x" + d.hex() for d in keccak256_many(msgs)]
    return result


if cloudpickle is not None:
    # Ship this module's code with the UDF so Python workers need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

_keccak_udf = F.pandas_udf(keccak256_hex, T.StringType())


def keccak256(text: Column) -> Column:
    """Column expression: Keccak-256 of the UTF-8 text, as ``0x`` + 64 hex digits."""
    return _keccak_udf(text)
