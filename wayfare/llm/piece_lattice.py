"""Encoding into subword pieces by the best path through a lattice, and exact decoding.

For the words of a batch that are new: all substrings up to the longest piece are
joined to the piece table by hash, the matches become the edges of each word's
lattice, and a fold over the end positions keeps the best path (Viterbi).  Each step handles
all words at once.

A word is a run of spaces and the other characters up to the next space.  Characters without a
piece are written as the bytes of their UTF-8 form, so every text decodes to itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.words import mix

_WORDS = re.compile(" *[^ ]+| +")
_SPACE = "▁"
_KEPT = 1 << 19


@dataclass(frozen=True)
class Pieces:
    """A piece table: texts by id, the plain pieces' scores, and the ids of the 256 byte pieces."""

    texts: list[str]
    scores: np.ndarray
    plain: np.ndarray
    bytes: np.ndarray


def read_pieces(model_file: str) -> Pieces:
    """The pieces of a SentencePiece model that has byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = np.array([i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))])
    texts = [model.id_to_piece(i) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():  # ranks of merges, which Zipf's law turns into log-probabilities
        scores = -np.log(2 - scores)
    return Pieces(texts, scores, plain, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]))


class Lattice:
    """Best paths of words through the pieces of one table."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.worst = float(pieces.scores[pieces.plain].min()) * 2 - 10  # for a character in bytes
        by_length: dict[int, list[int]] = {}
        for i in pieces.plain.tolist():
            by_length.setdefault(len(pieces.texts[i]), []).append(i)
        self.tables = {}
        for length, ids in sorted(by_length.items()):
            chars = np.array([[ord(c) for c in pieces.texts[i]] for i in ids], np.uint64)
            hashes = np.zeros(len(ids), np.uint64)
            for k in range(length):
                hashes = self._longer(hashes, chars[:, k])
            order = np.argsort(hashes)
            seen = np.zeros(1 << 20, np.bool_)
            seen[(mix(hashes) >> np.uint64(44)).astype(np.int64)] = True
            self.tables[length] = hashes[order], np.array(ids)[order], seen

    @staticmethod
    def _longer(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        return hashes * np.uint64(0x9E3779B97F4A7C15) + chars + np.uint64(1)

    def encode(self, words: list[str]) -> list[bytes]:
        """The piece ids of each word as 4-byte numbers."""
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        ends = np.cumsum([len(w) for w in words])
        starts = np.concatenate(([0], ends[:-1]))
        taken = chars == ord(_SPACE)  # the character that stands for a space is written in bytes itself
        chars = np.where(chars == 32, np.uint64(ord(_SPACE)), np.where(taken, np.uint64(0), chars))
        left = np.repeat(ends, ends - starts) - np.arange(len(chars))  # to the end of the word
        # Explode substrings and join them to the pieces: edge[length][start] is a piece or -1.
        edges, hashes = {}, np.zeros(len(chars), np.uint64)
        for length in range(1, max(self.tables) + 1):
            n = len(chars) - length + 1
            if n <= 0:
                break
            hashes = self._longer(hashes[:n], chars[length - 1 :])
            if length not in self.tables:
                continue
            known, ids, seen = self.tables[length]
            at = np.flatnonzero(seen[(mix(hashes) >> np.uint64(44)).astype(np.int64)] & (left[:n] >= length))
            place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            same = known[place] == hashes[at]
            edges[length] = np.full(len(chars), -1, np.int32)
            edges[length][at[same]] = ids[place[same]]
        # Fold over the end positions of all words at once; ties go to the longer last piece.
        order = np.argsort(starts - ends, kind="stable")
        first, size = starts[order], (ends - starts)[order]
        best, back = np.zeros(len(chars) + len(words)), np.zeros(len(chars) + len(words), np.int32)
        base = first + order  # a word of n characters has n + 1 positions
        for end in range(1, int(size[0]) + 1):
            some = np.searchsorted(-size, -end, side="right")
            here, origin = base[:some] + end, first[:some] + end
            top, step = best[here - 1] + self.worst, np.full(some, -1, np.int32)
            for length, piece in edges.items():
                if length > end:
                    break
                found = piece[origin - length]
                score = np.where(found >= 0, best[here - length] + self.pieces.scores[found], -np.inf)
                better = score >= top
                top, step = np.where(better, score, top), np.where(better, length, step)
            best[here], back[here] = top, step
        # Walk back along all best paths at once; words with a character in bytes are walked one by one.
        word, at, found = np.arange(len(words)), ends.copy(), []
        odd = np.zeros(len(words), np.bool_)
        while len(word):
            length = back[at + word]
            odd[word[length < 0]] = True
            word, at, length = word[length > 0], at[length > 0], length[length > 0]
            at = at - length
            for some in np.unique(length):
                here = length == some
                found.append(np.stack((word[here], at[here], edges[int(some)][at[here]])))
            word, at = word[at > starts[word]], at[at > starts[word]]
        steps = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
        steps = steps[:, np.argsort(steps[1])]  # places in the joined text keep words in order
        ids, cuts = steps[2].astype(np.int32).tobytes(), 4 * np.searchsorted(steps[0], np.arange(len(words) + 1))
        out = [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        for i in np.flatnonzero(odd).tolist():
            out[i] = self._path(edges, back, int(starts[i]), int(ends[i]), i, text)
        return out

    def _path(self, edges: dict, back: np.ndarray, start: int, end: int, word: int, text: str) -> bytes:
        out, at = [], end
        while at > start:
            length = int(back[at + word])
            if length < 0:
                out.extend(self.pieces.bytes[b] for b in reversed(text[at - 1].encode()))
                at -= 1
            else:
                out.append(edges[length][at - length])
                at -= length
        return np.array(out[::-1], np.int32).tobytes()


def encode_pieces(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``(doc_id, pieces)``: the piece ids of every row's whole text; none for a null or empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(pieces)  # one vocabulary

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, known = Lattice(sent.value), {}
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                words = [_WORDS.findall(t.as_py() or "") for t in rows.column(1)]
                if len(known) > _KEPT:
                    known = {}
                new = list(set().union(*words).difference(known))
                known.update(zip(new, lattice.encode(new)) if new else ())
                ids = [np.frombuffer(b"".join(map(known.__getitem__, w)), np.int32) for w in words]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.record_batch([rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], names=["doc_id", "pieces"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``text``, which ``encoded`` (``doc_id``, ``pieces``) stands for; null pieces give a null text."""
    sent = encoded.sparkSession.sparkContext.broadcast(pieces)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [t.replace(_SPACE, " ").encode() for t in sent.value.texts]
        for value, i in enumerate(sent.value.bytes):
            table[i] = bytes([value])
        for batch in batches:
            texts = [None if ids is None else b"".join(map(table.__getitem__, ids)).decode() for ids in (x.as_py() for x in batch.column(1))]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(task, "doc_id long, pieces array<int>, text string")


def documents_in_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """All documents as piece ids, and the texts that those decode to.

    The model defaults to ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return decode_pieces(encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), pieces), pieces)
