"""Vectorised access to the words of many texts at once.

A batch of texts is one UTF-8 byte buffer with offsets.  Word classes whose
separators are ASCII can be found on bytes, because every byte of a multi-byte
character is 0x80 or more.  ``word_blocks`` cuts a batch into blocks of whole
texts of a few megabytes, so memory is bounded by the block size or by the
longest single text (about 60 bytes of work space per byte of text).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_ODD = 0x9E3779B97F4A7C15
_M64 = (1 << 64) - 1

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

SPACE_SEPARATED = np.ones(256, bool)  # every byte but space and \t \n \v \f \r
SPACE_SEPARATED[[32, 9, 10, 11, 12, 13]] = False
LETTERS_DIGITS = np.zeros(256, bool)  # ASCII letters and digits, and all of non-ASCII
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[65:91] = LETTERS_DIGITS[97:123] = LETTERS_DIGITS[128:] = True
LINES = np.ones(256, bool)
LINES[10] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (xor-shift-multiply)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
                p = np.full(size, base, np.uint64)
                p[0] = 1
                setattr(cls, name, np.multiply.accumulate(p))
        return cls.up[:n], cls.down[:n]


@dataclass
class Block:
    """Texts ``first`` to ``first + n`` of a batch, as bytes."""

    first: int
    offsets: np.ndarray  # n + 1 byte offsets into data
    data: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        total = np.zeros(len(mask) + 1, np.int32)
        np.cumsum(mask, dtype=np.int32, out=total[1:])
        return (total[self.offsets[1:]] - total[self.offsets[:-1]]).astype(np.int64)

    def words(self, inside: np.ndarray, lower: bool = False) -> "Words":
        """Maximal runs of bytes of a class, never across texts, with 64-bit content keys."""
        data = ASCII_LOWER[self.data] if lower else self.data
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        w = inside[data]
        first = w & edge[:-1]
        first[1:] |= w[1:] & ~w[:-1]
        last = w & edge[1:]
        last[:-1] |= w[:-1] & ~w[1:]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _Powers.upto(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[:-1], out=total[1:])
        key = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
        text = np.searchsorted(self.offsets, start, side="right") - 1
        return Words(text, start, end, key, np.searchsorted(text, np.arange(self.n + 1)))


@dataclass
class Words:
    text: np.ndarray  # index of the word's text in its block
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    bounds: np.ndarray  # n + 1 word offsets of the texts

    def ngrams(self, n: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Keys of n words taken ``step`` apart within one text, and the index of each one's first word."""
        reach = (n - 1) * step
        count = len(self.key) - reach
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.text[:count] == self.text[reach:])
        key = self.key[at]
        for i in range(1, n):
            key = mix(key * np.uint64(_ODD) + self.key[at + i * step])
        return key, at


def word_blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole texts of up to ``size`` bytes; a longer text is a block of its own.  NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, side="right")) - 1)
        hi = min(hi, len(texts))
        yield Block(lo, at[lo : hi + 1] - at[lo], data[at[lo] : at[hi]])
        lo = hi
