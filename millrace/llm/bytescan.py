"""Words, shingles and rolling hashes of many texts at once, as numpy arrays.

The helpers work on the UTF-8 buffer that Arrow hands to a task, so a batch of
documents is scanned with a few array passes instead of a Python loop over
words. Hashes are 64 bits wide: for one document's set of a million shingles the
chance of any clash is below one in ten million.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``. These bytes
never occur inside a multi-byte character, so byte words are character words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SCAN_BYTES = 1 << 19

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


BYTE_CODE = mixed(np.arange(1, 257, dtype=U64))
LOWER_CODE = BYTE_CODE.copy()
LOWER_CODE[65:91] = BYTE_CODE[97:123]


class Powers:
    """Powers of the rolling-hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=U64)
        self.down = np.ones(1, dtype=U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SCAN_BYTES * 2)
            steps = np.full(size, BASE, dtype=U64)
            back = np.full(size, BASE_INVERSE, dtype=U64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps, dtype=U64), np.cumprod(back, dtype=U64)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def running_hash(data: np.ndarray, code: np.ndarray = BYTE_CODE) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any byte range."""
    up, _ = POWERS.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(code[data] * up[:-1], out=out[1:])
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair; equal bytes give equal hashes anywhere."""
    _, down = POWERS.upto(len(running))
    return mixed((running[end] - running[start]) * down[start] + (end - start).astype(U64))


def turns(*columns: np.ndarray) -> np.ndarray:
    """Marks each row that differs from the one before it; the first row counts as different."""
    out = np.zeros(len(columns[0]), dtype=bool)
    out[:1] = True
    for column in columns:
        out[1:] |= column[1:] != column[:-1]
    return out


@dataclass
class Texts:
    """Neighbouring texts of a batch: their bytes and the bounds of each text."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def scans(column: pa.Array | pa.ChunkedArray, size: int = SCAN_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``size`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and ``bounds`` by word: text i has words[bounds[i]:bounds[i + 1]]."""
    n = len(texts.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~IS_SPACE[texts.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, texts.bounds)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring words, by the first word's place."""
    n = max(0, len(words) - width + 1)
    out = words[:n].copy()
    for k in range(1, width):
        out = mixed(out * U64(BASE) + words[k : k + n])
    return out


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct word shingles, A-Z lower-cased.

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle; without words the set is empty.
    """
    starts, ends, bounds = word_spans(texts)
    words = span_hash(running_hash(texts.data, LOWER_CODE), starts, ends)
    windows = window_hashes(words, width)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= width:
            found = np.sort(windows[lo : hi - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif hi > lo:
            yield window_hashes(words[lo:hi], int(hi - lo))
        else:
            yield words[:0]
