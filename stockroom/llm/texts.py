"""Array views of text columns: words and their hashes for whole batches at once.

Python workers receive texts as Arrow columns. The helpers here work on the column's
UTF-8 bytes as one numpy array, so that no step runs once per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)
_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Text handled at once; a longer single text is still handled whole.
SLICE_BYTES = 2 << 20
#: The same for steps that gain nothing from more text at a time. Words' hashes take many times the text's memory.
SMALL_SLICE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U64(33))
    x = x * U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U64(33))


def lower_table() -> np.ndarray:
    """Byte translation that lower-cases A-Z and leaves all other bytes alone."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def byte_class(is_word) -> np.ndarray:
    """Boolean table of the 256 byte values for which ``is_word`` holds."""
    return np.array([bool(is_word(b)) for b in range(256)])


#: Bytes of words that white space (space, tab to carriage return) separates.
NOT_SPACE = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=U64) * _BASE)[lower_table()]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, ``size`` of each at least."""
    for most in (SMALL_SLICE_BYTES, SLICE_BYTES):
        if size <= most + 1:
            return _powers(most + 1)
    return _powers(1 << int(size).bit_length())


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows with about ``limit`` bytes of text.

    Yields first row, row after the last, the run's UTF-8 bytes and each row's byte offsets in
    them. A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the index of each row's first word.

    The third array has one entry more than there are rows. Words never cross rows.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    start = inside[1:-1] & ~inside[:-2]
    start[edges] = inside[1:-1][edges]
    stop = inside[1:-1] & ~inside[2:]
    stop[edges - 1] = inside[1:-1][edges - 1]
    starts, stops = np.flatnonzero(start), np.flatnonzero(stop) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of lower-cased bytes; :func:`span_hashes` cuts spans out of it."""
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_byte_values()[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal lower-cased spans have equal hashes."""
    _, down = powers(len(sums))
    return mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(U64))


def hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of words found by :func:`find_words`, A-Z lower-cased."""
    return span_hashes(prefix_hashes(data), starts, stops)


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as a signed Arrow column, which Spark can hold."""
    return pa.array(values.view(np.int64))


def exact_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Like :func:`span_hashes`, but letters of different case count as different."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * _BASE * up[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(U64))


class SpanMemory:
    """Remembers what was computed for text spans, by their hash, up to a number of spans.

    Natural text repeats most of its words, so each worker computes a span once and looks it up
    afterwards. A full memory is emptied, which costs time only.
    """

    def __init__(self, most: int = 700_000) -> None:
        self.most = most
        self.place: dict[int, int] = {}

    def unseen(self, hashes: np.ndarray) -> list[int]:
        """Indexes of the (distinct) hashes that are new; they are given the next places."""
        if len(self.place) > self.most:
            self.place.clear()
        known = len(self.place)
        place = self.place
        new = []
        for i, h in enumerate(hashes.tolist()):
            if h not in place:
                place[h] = known + len(new)
                new.append(i)
        return new

    def places(self, hashes: np.ndarray) -> np.ndarray:
        return np.fromiter(map(self.place.__getitem__, hashes.tolist()), np.int64, len(hashes))


def take_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[start : start + length]``."""
    total = int(lengths.sum())
    begin = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - begin, lengths) + np.arange(total)]
