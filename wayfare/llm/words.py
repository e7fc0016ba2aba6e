"""Words of whole columns of text, hashed without a Python loop.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A-Z`` is lower-cased.  The functions work on the
UTF-8 buffer of an Arrow string column, so a batch of any number of texts, or
one very long text, costs a few passes of NumPy over its bytes.

Words are known by 64-bit hashes: different words get equal hashes with a
chance of about 2**-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_RUN = np.uint64(0x9FB21C651E98DF25)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[0] = 255  # a byte that UTF-8 never uses; 0 parts words
_FOLD[list(_SPACES)] = 0


#: Keeps the first 0 to 8 bytes of a number whose lowest byte comes first.
_HEAD = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hashes(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, taken eight at a time."""
    padded = np.concatenate((folded, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(folded) + 1, np.dtype("<u8"), padded.data, strides=(1,))
    left = ends - starts
    out = (eights[starts] & _HEAD[np.minimum(left, 8)]) + left.astype(np.uint64) * _RUN
    some = np.flatnonzero(left > 8)
    at = 8
    while len(some):
        out[some] = mix(out[some]) + (eights[starts[some] + at] & _HEAD[np.minimum(left[some] - at, 8)])
        at += 8
        some = some[left[some] > at]
    return mix(out)


@dataclass
class Words:
    """The words of a batch of texts in order."""

    hashes: np.ndarray
    #: Byte spans in the batch's buffer.
    starts: np.ndarray
    ends: np.ndarray
    #: ``hashes[first[i]:first[i + 1]]`` are the words of text ``i``.
    first: np.ndarray


def words_of(buffer: np.ndarray, offsets: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """Words of the texts (or lines, or sentences) that ``offsets`` cut out of ``buffer``.

    ``fold`` maps each byte to the one that is hashed, or to 0 if it parts words.
    """
    folded = np.frombuffer(buffer.tobytes().translate((_FOLD if fold is None else fold).tobytes()), np.uint8)
    inside = np.zeros(len(buffer) + 1, np.bool_)
    np.not_equal(folded, 0, out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = offsets[:-1][offsets[:-1] < len(buffer)]
    begins[cuts] = inside[cuts]
    stops = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(span_hashes(folded, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of each text's runs.

    A text with fewer words has one run of all its words; a text without words has none.
    """
    counts, hashes = np.diff(words.first), words.hashes
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(runs)))
    low = words.first[:-1]
    out = np.empty(first[-1], np.uint64)
    for length in range(1, size + 1):
        some = np.flatnonzero(counts == length if length < size else counts >= size)
        if not len(some):
            continue
        if length < size:
            sums = hashes[low[some]]
            for k in range(1, length):
                sums = sums * _RUN + hashes[low[some] + k]
            out[first[some]] = mix(sums + np.uint64(length))
            continue
        n = len(hashes) - size + 1
        sums = hashes[:n].copy()
        for k in range(1, size):
            sums *= _RUN
            sums += hashes[k : n + k]
        inside = np.repeat(counts >= size, runs)
        at = np.repeat(low - first[:-1], runs) + np.arange(first[-1])
        out[inside] = mix(sums[at[inside]] + np.uint64(size))
    return out, first


#: Bits of a set element: the hash of a word or run of words inside one text's set.
ELEMENT_BITS = 48
_GROUP = 256


def sets_of(values: np.ndarray, first: np.ndarray, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct elements in ascending order, and their offsets.

    An element is the leading 48 bits of a hash.  ``rank`` maps an element's
    leading bits to a rank below 256; with it, elements are ordered by rank
    first and carry it in bits 48 to 55.
    """
    keys = values >> np.uint64(64 - ELEMENT_BITS)
    if rank is not None:
        bits = int(len(rank)).bit_length() - 1
        keys |= rank[(values >> np.uint64(64 - bits)).astype(np.int64)].astype(np.uint64) << np.uint64(ELEMENT_BITS)
    parts, counts = [], [np.zeros(1, np.int64)]
    for low in range(0, len(first) - 1, _GROUP):
        ends = first[low : low + _GROUP + 1]
        n = len(ends) - 1
        owner = np.repeat(np.arange(n, dtype=np.uint64) << np.uint64(56), np.diff(ends))
        part = np.sort(keys[ends[0] : ends[-1]] | owner)
        part = part[np.concatenate((np.ones(min(len(part), 1), np.bool_), part[1:] != part[:-1]))]
        counts.append(np.bincount((part >> np.uint64(56)).astype(np.int64), minlength=n))
        parts.append(part & np.uint64((1 << 56) - 1))
    return np.concatenate(parts) if parts else keys, np.cumsum(np.concatenate(counts))


def slices(column: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts of about ``size`` bytes: (low, high, bytes, offsets)."""
    buffer, offsets = text_buffer(column)
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield low, high, buffer[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high
