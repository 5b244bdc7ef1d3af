"""Vectorised word splitting and hashing of whole Arrow text columns.

A word is a run of characters other than the space and the control characters
tab to carriage return (``[^\\x20\\x09-\\x0D]+``). Those separators are ASCII, so
words are found on the UTF-8 bytes of a column without building a Python
string for any of them: each word gets a 64-bit polynomial hash, computed for
all words at once from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the working arrays, also inside one long text.
SEGMENT = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs, from the hashes of their members."""
    return mix(first * np.uint64(3) + (second ^ (second >> np.uint64(29))) * _BASE)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x51ED270B))


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n, SEGMENT) + 1
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of the byte spans [starts, ends) of data, which are in order and apart.

    Works through data in parts of about SEGMENT bytes, so the working arrays
    stay small however long a text is; only a single span is never divided.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    values = _byte_values(fold_case)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(int(np.searchsorted(starts, low + SEGMENT)), i + 1)
        part = data[low : int(ends[j - 1])]
        up, down = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        out[i:j] = mix((sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low])
        i = j
    return out


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    size = int(at[-1] - at[0])
    raw = np.frombuffer(data, np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """The words of a run of texts, in order."""

    hashes: np.ndarray  # uint64, a hash per word
    starts: np.ndarray  # int64, first byte of each word
    ends: np.ndarray  # int64, byte after each word
    first: np.ndarray  # int64, per text the number of words before it, then the total

    def owners(self) -> np.ndarray:
        """The row number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    """All words of the texts that text_buffers() gave, A-Z read as a-z."""
    space = SPACE[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = space[1:] | space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    hashes = span_hashes(data, starts, ends, fold_case)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def row_blocks(batch: pa.RecordBatch, text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about max_bytes together (one text at least)."""
    _, offsets = text_buffers(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end
