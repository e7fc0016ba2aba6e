"""Toxicity of documents, learned from document labels alone, with the sentences that cause it.

Multiple-instance learning: a document is toxic if at least one of its sentences is, so
its score is the noisy-or of its sentences' scores.  A sentence's score is a
logistic function of the words in it and of their beginnings, which carry
over to forms of a word that no labelled document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.judged import documents_that_pass
from wayfare.llm.words import slices, span_hashes, words_of

FEATURE_BITS = 20
#: Lengths in bytes of the beginnings of words that count as features.
_BEGINNINGS = (4, 5, 6, 7)

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0
_STOPS = np.zeros(256, np.bool_)
_STOPS[[ord(c) for c in "\n.!?"]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of hashed features; ``weights`` has one for each of 2**FEATURE_BITS buckets."""

    weights: np.ndarray
    bias: float


def _lowered(buffer: np.ndarray) -> np.ndarray:
    """Lower-case letters such as the capitals of É and Ü without changing the length."""
    out = buffer.copy()
    after = np.flatnonzero(buffer[:-1] == 0xC3) + 1
    capital = after[(buffer[after] >= 0x80) & (buffer[after] <= 0x9E) & (buffer[after] != 0x97)]
    out[capital] += 0x20
    return out


def _sentences(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentence offsets, the text of each sentence, and each word's sentence and hashed features."""
    cuts = np.unique(np.concatenate((offsets[:-1], np.flatnonzero(_STOPS[buffer]) + 1, offsets[-1:])))
    text = np.searchsorted(offsets, cuts[:-1], side="right") - 1
    low = _lowered(buffer)
    words = words_of(low, cuts, _LETTERS)
    kinds = [words.hashes]
    for k in _BEGINNINGS:
        kinds.append(span_hashes(_LETTERS[low], words.starts, np.minimum(words.starts + k, words.ends)) + np.uint64(k))
    features = np.stack(kinds) >> np.uint64(64 - FEATURE_BITS)
    return cuts, text, np.repeat(np.arange(len(text)), np.diff(words.first)), features.astype(np.int32)


def labelled_sample(docs: DataFrame, labels: DataFrame, held_out, most: int) -> DataFrame:
    """``(text, toxic)`` of up to ``most`` labelled documents outside ``held_out``, picked by a hash of their id."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out)
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", F.col("toxic").alias("_toxic"))
    return docs.join(F.broadcast(picked), "doc_id").select("text", F.col("_toxic").alias("toxic"))  # at most ``most`` ids


def fit_toxicity(sample: DataFrame, features: int = 4096, steps: int = 1500) -> ToxicityModel:
    """Fit sentence scores to the document labels of a bounded ``sample`` (``text``, ``toxic``).

    Counts of documents by feature choose up to ``features`` features that mark
    toxic documents.  Gradient steps on the likelihood of the noisy-or then
    find their weights.  A sample without toxic documents gives a model that scores 0 nearly everywhere.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << FEATURE_BITS), np.int32)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for low, _, buffer, offsets in slices(batch.column(0)):
                _, text, sentence, found = _sentences(buffer, offsets)
                for kind in found:
                    pairs = np.unique(text[sentence].astype(np.int64) << FEATURE_BITS | kind)
                    which = toxic[low + (pairs >> FEATURE_BITS)].astype(np.int64)
                    np.add.at(seen, (which, pairs & ((1 << FEATURE_BITS) - 1)), 1)
        held = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_pydict({"feature": pa.array(held.astype(np.int32)), "clean": pa.array(seen[0][held]), "toxic": pa.array(seen[1][held])})

    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if not toxic:
        return ToxicityModel(weights, -20.0)
    rate = F.col("t") / toxic
    other = (F.col("c") + 0.5) / (clean + 1)
    spread = F.sqrt(other / toxic + other / (clean + 1))
    counts = sample.mapInArrow(count, "feature int, clean int, toxic int").groupBy("feature").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    strong = counts.where((F.col("t") >= 3) & (rate > 4 * other) & (rate - other > 3 * spread)).orderBy(F.desc((rate - other) / spread), "feature").limit(features)
    chosen = np.array([r.feature for r in strong.select("feature").collect()], np.int32)  # at most ``features``
    column = np.full(1 << FEATURE_BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, buffer, offsets in slices(batch.column(0)):
                _, text, sentence, found = _sentences(buffer, offsets)
                kind, word = np.nonzero(column[found] >= 0)
                pairs = np.unique(sentence[word].astype(np.int64) << 32 | column[found[kind, word]])
                of = text[pairs >> 32]
                ends = np.searchsorted(of, np.arange(high - low + 1)).astype(np.int32)
                count = np.bincount(text, minlength=high - low).astype(np.int32)
                yield pa.record_batch([batch.column(1)[low:high].cast(pa.int32()), pa.array(count), pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs))], names=["toxic", "sentences", "pairs"])

    rows = sample.mapInArrow(bags, "toxic int, sentences int, pairs array<long>").toPandas()  # of the bounded sample
    y, plain = rows["toxic"].to_numpy(np.float64), rows["sentences"].to_numpy(np.float64)
    pairs = np.concatenate([np.empty(0, np.int64), *rows["pairs"]]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(p) for p in rows["pairs"]])
    sentences, at = np.unique(np.stack((owner, pairs >> 32)), axis=1, return_inverse=True)
    at, feature, document = at.ravel(), pairs & 0xFFFFFFFF, sentences[0]
    plain = plain - np.bincount(document, minlength=len(y))
    w, state = np.concatenate((np.zeros(len(chosen)), [-8.0])), np.zeros((2, len(chosen) + 1))
    for step in range(1, steps + 1):
        score = w[-1] + np.bincount(at, w[:-1][feature], minlength=len(document))
        p, p0 = 1 / (1 + np.exp(-score)), 1 / (1 + np.exp(-w[-1]))
        none = np.bincount(document, -np.logaddexp(0, score), minlength=len(y)) - plain * np.logaddexp(0, w[-1])
        # The gradient by a sentence's score: towards toxic as far as the document is not explained yet, or away from it.
        unexplained = np.where(y > 0, np.exp(none) / np.maximum(1e-9, -np.expm1(none)), -1)
        by_sentence, rest = unexplained[document] * p, unexplained * p0 * plain
        gradient = np.concatenate((np.bincount(feature, by_sentence[at], minlength=len(chosen)), [by_sentence.sum() + rest.sum()]))
        gradient[:-1] -= 0.005 * w[:-1]
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        w += 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-6)
    weights[chosen] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def _judged(buffer: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentence offsets, the text and the score (as log-odds) of each sentence, and the noisy-or of each text."""
    cuts, text, sentence, found = _sentences(buffer, offsets)
    marked = np.flatnonzero((model.weights[found] != 0).any(axis=0))
    kind, word = np.nonzero(model.weights[found[:, marked]])
    pairs = np.unique(sentence[marked[word]].astype(np.int64) << 32 | found[kind, marked[word]])
    score = model.bias + np.bincount(pairs >> 32, model.weights[pairs & 0xFFFFFFFF], minlength=len(text))
    none = np.bincount(text, -np.logaddexp(0, score), minlength=len(offsets) - 1)
    return cuts, text, score, -np.expm1(none)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``offending``, the sentences that score at least half, to ``doc_id``.

    Every row of ``docs`` (``doc_id``, ``text``) gives one row; null and empty
    texts, which have no sentence, score 0 and repeated rows score alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a weight for each of 2**FEATURE_BITS buckets

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, buffer, offsets in slices(batch.column(1)):
                cuts, text, score, toxicity = _judged(buffer, offsets, sent.value)
                bad = np.flatnonzero(score >= 0)
                held = pa.array([buffer[cuts[i] : cuts[i + 1]].tobytes().decode("utf-8", "replace").strip() for i in bad], pa.string())
                ends = pa.array(np.searchsorted(text[bad], np.arange(high - low + 1)).astype(np.int32))
                yield pa.record_batch([batch.column(0)[low:high], pa.array(toxicity), pa.ListArray.from_arrays(ends, held)], names=["doc_id", "score", "offending"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(task, "doc_id long, score double, offending array<string>")


def held_out_fifth(doc_id):
    """Whether a document is kept out of the fit to measure it: a fifth of them, by the CRC-32 of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_from_labels(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> ToxicityModel:
    """Fit on up to ``most`` labelled documents that are not held out."""
    sample = labelled_sample(docs, labels, held_out_fifth(F.col("doc_id")), most)
    return fit_toxicity(sample)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores at least ``threshold``; rows without a ``doc_id`` stay."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def harmless(texts: pa.Array) -> np.ndarray:
        scores = [_judged(buffer, offsets, sent.value)[3] for _, _, buffer, offsets in slices(texts)]
        return np.concatenate([np.empty(0), *scores]) < threshold

    return documents_that_pass(docs, harmless)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs, fit_from_labels(docs, labels))
    return scored.select("doc_id", held_out_fifth(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
