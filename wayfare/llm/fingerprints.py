"""Document fingerprints: Merkle trees over sections, paragraphs and pieces of text.

A paragraph is a line.  A section ends before a blank line and after about one paragraph in
eight, where the paragraph's own hash says so; paragraphs are cut into pieces of
about four words in the same way.  An edit therefore changes the pieces it
touches, their paragraph, their section and the root, and leaves all others alone.

A fingerprint is the root's hash in 16 hexadecimal digits, then the pieces in
order, each as a letter and 8 digits: ``s`` opens a section, ``p`` a paragraph and ``w`` goes on
with one.  Hashes of paragraphs and sections follow from those of their pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from wayfare.llm.words import mix, slices, span_hashes, words_of

_PLAIN = np.arange(256, dtype=np.uint8)
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _parents(children: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each run of children that depends on their order."""
    place = np.arange(len(children)) - np.repeat(first[:-1], np.diff(first))
    sums = np.zeros(len(children) + 1, np.uint64)
    np.cumsum(mix(children + mix(place.astype(np.uint64) + np.uint64(1))), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def fingerprints_of(buffer: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprints of the texts that ``offsets`` cut out of ``buffer``."""
    words = words_of(buffer, offsets)
    ends = np.flatnonzero(words.hashes[:-1] % np.uint64(4) == 0) + 1 if len(words.hashes) else np.empty(0, np.int64)
    ends = ends[~np.isin(ends, words.first)]  # the last word of a text says nothing about the next text
    lines = np.flatnonzero(buffer == 10) + 1
    texts = offsets[:-1][np.diff(offsets) > 0]
    paragraphs = np.union1d(texts, lines[lines < len(buffer)])
    starts = np.union1d(paragraphs, words.starts[ends])
    pieces = span_hashes(_PLAIN[buffer], starts, np.append(starts[1:], len(buffer))[: len(starts)])
    of = np.searchsorted(starts, paragraphs)
    hashes = _parents(pieces, np.append(of, len(pieces)))
    opens = np.isin(paragraphs, texts) | (buffer[paragraphs] == 10)
    opens[1:] |= hashes[:-1] % np.uint64(8) == 0
    sections = np.flatnonzero(opens)
    first = np.searchsorted(paragraphs[sections], offsets)
    roots = _parents(_parents(hashes, np.append(sections, len(hashes))), first)
    written = np.empty((len(pieces), 9), np.uint8)
    written[:, 0] = ord("w")
    written[of, 0] = ord("p")
    written[of[sections], 0] = ord("s")
    for i in range(8):
        written[:, i + 1] = _DIGITS[(pieces >> np.uint64(60 - 4 * i) & np.uint64(15)).astype(np.int64)]
    at = np.searchsorted(starts, offsets)
    return [f"{int(root):016x}{written[a:b].tobytes().decode()}" for root, a, b in zip(roots, at[:-1], at[1:])]


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text of a string column; null counts as an empty text."""
    return [x for *_, buffer, offsets in slices(texts) for x in fingerprints_of(buffer, offsets)]


def likeness(left: str, right: str) -> float:
    """The share of pieces that two fingerprints have in common, from 0 to 1; 1 for equal roots."""
    if left[:16] == right[:16]:
        return 1.0
    a, b = (Counter(x[i + 1 : i + 9] for i in range(16, len(x), 9)) for x in (left, right))
    return 2.0 * sum((a & b).values()) / max(1, a.total() + b.total())


def changed_paragraphs(old: str, new: str) -> list[tuple[int, int, int, int]]:
    """Where two texts differ: runs of paragraphs ``(from, to)`` in the old one and ``(from, to)`` in the new one.

    Equal roots end the search at once, and equal sections are passed over whole.
    """
    if old[:16] == new[:16]:
        return []
    a, b = ([section.split("p") for section in x[16:].split("s")[1:]] for x in (old, new))
    begins = [np.concatenate(([0], np.cumsum([len(s) for s in x]))).astype(int) for x in (a, b)]
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, ["p".join(s) for s in a], ["p".join(s) for s in b], False).get_opcodes():
        if kind != "equal":
            left, right = sum(a[i:j], []), sum(b[k:m], [])
            for inner, p, q, r, t in SequenceMatcher(None, left, right, False).get_opcodes():
                if inner != "equal":
                    out.append((int(begins[0][i]) + p, int(begins[0][i]) + q, int(begins[1][k]) + r, int(begins[1][k]) + t))
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str], drop: Sequence[str] = ()) -> DataFrame:
    """Add the fingerprint of each text column that ``columns`` maps to a new name.

    Equal texts have equal fingerprints; null counts as an empty text.  A column that has a new name already is
    replaced; columns in ``drop`` are left out of the result.  Rows are independent, so any number of repeated rows is fine.
    """
    kept = [f for f in docs.schema if f.name not in drop and f.name not in columns.values()]
    places = {name: docs.columns.index(text) for text, name in columns.items()}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(fingerprints(batch.column(i)), pa.string()) for i in places.values()]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + found, names=[f.name for f in kept] + list(places))

    return docs.mapInArrow(task, StructType(kept + [StructField(name, StringType()) for name in places]))
