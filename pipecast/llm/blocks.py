"""Vectorised access to the texts of an Arrow batch: bytes, words and rolling hashes.

Texts stay in Arrow's own buffers. A block is a run of texts of bounded total size,
so the arrays built for it are bounded as well, whatever the length of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer single text is a block of its own.
BLOCK_BYTES = 512 << 10

_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(7)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A word is a run of digits, lower-case a-z and bytes of non-ASCII characters.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[48:58] = WORD_BYTE[97:123] = WORD_BYTE[128:] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base modulo 2**64, and their inverses."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any run of codes."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=out[1:])
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs [start, end): equal runs have equal hashes wherever they stand."""
    return mix((running[end] - running[start]) * powers(len(running))[1][start])


@dataclass
class Block:
    """Texts lying one after another; text i has the bytes [bounds[i], bounds[i + 1])."""

    batch: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def words(self, fold: np.ndarray = LOWER, word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of every word, the text it stands in, and the first word of each text.

        A word is a run of bytes that ``word_byte`` marks once ``fold`` has replaced each byte.
        """
        low = fold[self.data]
        inside = np.zeros(len(low) + 2, bool)
        inside[1:-1] = word_byte[low]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(low))]
        opens[edges] = inside[1:-1][edges]
        closes[edges - 1] = inside[1:-1][edges - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        first = np.searchsorted(start, self.bounds)
        owner = np.repeat(np.arange(len(self.bounds) - 1), np.diff(first))
        return span_hash(running_hash(_BYTE_CODES[low]), start, end), owner, first

    def byte_hashes(self) -> np.ndarray:
        return running_hash(_BYTE_CODES[self.data])


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about ``size`` bytes of text; a null text is an empty one."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(texts):
            continue
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield Block(batch.slice(at, to - at), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
            at = to


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each run [first[i], first[i + 1])."""
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return running[first[1:]] - running[first[:-1]]
