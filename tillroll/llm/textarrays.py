"""Texts of Arrow batches as numpy arrays: bytes, word fingerprints and rolling fingerprints.

Fingerprints are 64-bit values that depend on content alone, so tasks on different
machines agree. White space between words is ASCII white space (space and 0x09-0x0D).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD1 = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xBF58476D1CE4E5B9)
_S29, _S31 = np.uint64(29), np.uint64(31)

#: A random-looking value for each byte, so that sums of products don't favour any letters.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: An odd random-looking factor for each place in a word; grows with the longest word seen.
_places = np.ones(1, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> _S31)
    x *= _ODD2
    x ^= x >> _S29
    return x


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of each pair (a, b): the rank of two neighbouring runs taken as one."""
    x = a * _ODD1
    x += b
    x ^= x >> _S31
    x *= _ODD2
    return x


def run_ranks(values: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of each run of ``length`` values, by doubling: runs of 1, 2, 4, ... are paired."""
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, block, size = None, 0, values, 1
    while True:
        if length & size:
            part = block[done : done + n]
            out = part if out is None else pair(out, part)
            done += size
        if size * 2 > length:
            return out
        block = pair(block[:-size], block[size:])
        size *= 2


def sliding_all(flags: np.ndarray, width: int) -> np.ndarray:
    """Whether all of each ``width`` neighbouring flags are set."""
    size = 1
    while size < width:
        step = min(size, width - size)
        flags = flags[:-step] & flags[step:]
        size += step
    return flags


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest of each ``width`` neighbouring values."""
    at, size = np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        later = values[step:] < values[:-step]
        values = np.where(later, values[step:], values[:-step])
        at = np.where(later, at[step:], at[:-step])
        size += step
    return at


def byte_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; null gives an empty array."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[offsets[i] : offsets[i + 1]] if valid[i] else data[:0]


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word."""
    edge = np.flatnonzero(np.diff(np.concatenate(([True], IS_SPACE[text], [True])).view(np.int8)))
    return edge[::2], edge[1::2]


def word_ranks(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each word."""
    global _places
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    if len(_places) <= sizes.max():
        _places = mixed(mixed(np.arange(1, 2 * int(sizes.max()) + 2, dtype=np.uint64) * _ODD1)) | np.uint64(1)
    before = np.cumsum(sizes) - sizes
    within = np.arange(int(sizes.sum())) - np.repeat(before, sizes)
    values = BYTE_VALUES[text[within + np.repeat(starts, sizes)]] * _places[within]
    return mixed(np.add.reduceat(values, before) + sizes.astype(np.uint64))


def lowered(text: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes unchanged."""
    return np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)
