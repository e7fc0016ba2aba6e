"""Text quality without labels: heuristics vote, their accuracies are estimated, and a scorer learns from them.

Each labeller looks at one trait of a text and calls the text poor or says nothing.
Expectation-maximisation estimates how often each finds a poor text and how
often it raises a false alarm, from how they agree over the whole corpus (only counts
of vote patterns are needed).  The
resulting posterior labels of a bounded sample train a linear scorer over hashed word
shapes, which also judges texts on which the labellers are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.judged import documents_that_pass
from wayfare.llm.words import slices, words_of

FEATURE_BITS = 14

#: Traits of a text and the share from which a labeller calls it poor.
LABELLERS = (
    ("symbols", 0.05),  # of bytes, marks that prose rarely has
    ("capitals", 0.25),  # of letters
    ("bars", 0.08),  # of words, cell separators and bullets
    ("repeats", 0.12),  # of words, equal to the one before
    ("stutters", 0.05),  # of words, equal to the two before
    ("echoes", 0.15),  # of words, equal to the one three places before
    ("marked words", 0.15),  # of words, with a mark after another mark
    ("long words", 0.10),  # of words, over 30 bytes
)

_WHOLE = np.arange(256, dtype=np.uint8)
_WHOLE[0] = 255
_WHOLE[[0x20, 9, 10, 11, 12, 13]] = 0
_SHAPE = np.where(_WHOLE > 0, ord("a"), ord(" ")).astype(np.uint8)
_SHAPE[48:58] = ord("0")
_SHAPE[65:91] = ord("A")
_MARKS = np.zeros(256, np.bool_)
_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_SHAPE[_MARKS] = np.flatnonzero(_MARKS)
_ODD = _MARKS.copy()
_ODD[[ord(c) for c in ".,;:'\"-()?/"]] = False


def traits(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The labellers' shares for each text (nan without words), and each word's text and hashed shape."""
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    sums = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])
    capital = (buffer >= 65) & (buffer <= 90)
    letters = np.maximum(1, sums(capital | (buffer >= 97) & (buffer <= 122)))
    words = words_of(buffer, offsets, _WHOLE)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(n), count)
    odd = np.concatenate(([0], np.cumsum(_ODD[buffer][1:] & _MARKS[buffer][:-1]), [0])) if len(buffer) else np.zeros(2, np.int64)
    doubled = odd[words.ends - 1] > odd[words.starts]
    bar = (words.ends - words.starts == 1) & _ODD[buffer[words.starts]]

    def equals(back: int) -> np.ndarray:
        out = np.zeros(len(owner), np.bool_)
        out[back:] = (words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])
        return out

    same, echo = equals(1), equals(3)
    long = words.ends - words.starts > 30
    share = lambda mask: np.bincount(owner, mask, minlength=n) / np.maximum(count, 1)
    shares = np.stack((sums(_ODD[buffer]) / size, sums(capital) / letters, share(bar), share(same), share(same & equals(2)), share(echo), share(doubled), share(long)))
    shares[:, count == 0] = np.nan
    # The shape of a word: runs of small letters, capitals, digits and marks, each written once.
    shape = _SHAPE[buffer]
    kept = np.ones(len(shape), np.bool_)
    kept[1:] = shape[1:] != shape[:-1]
    kept[offsets[:-1][offsets[:-1] < len(buffer)]] = True
    shapes = words_of(shape[kept], np.concatenate(([0], np.cumsum(kept)))[offsets], _WHOLE)
    return shares, owner, ((shapes.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) ^ same.astype(np.int64))


def votes_of(shares: np.ndarray) -> np.ndarray:
    """A number with one bit for each labeller that calls the text poor; a text without words is poor to all."""
    return sum((np.isnan(x) | (x >= poor)).astype(np.int64) << i for i, (x, (_, poor)) in enumerate(zip(shares, LABELLERS)))


def estimate_labels(patterns: dict[int, int], rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The chance of good for every vote pattern, and how often each labeller votes on poor and on good texts.

    ``patterns`` counts the texts by pattern.  Votes are taken as independent given the true
    label.  Which of the two groups is the good one, the counts cannot tell; a belief
    worth a fifth of the texts, that a labeller votes on one good text in a hundred
    and on three poor ones in ten, does.
    """
    keys = np.arange(1 << len(LABELLERS))
    counts = np.array([patterns.get(int(k), 0) for k in keys], float)
    votes = (keys[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float)
    belief, trust = np.array([[0.3], [0.01]]), 0.2 * np.array([[0.1], [0.9]]) * (counts.sum() + 1)
    rate, prior = np.repeat(belief, len(LABELLERS), axis=1), np.array([0.1, 0.9])
    for _ in range(rounds):
        joint = prior * np.stack([np.prod(np.where(votes > 0, rate[k], 1 - rate[k]), axis=1) for k in (0, 1)], axis=1)
        good = joint / joint.sum(axis=1, keepdims=True)
        weight = good * counts[:, None]
        prior = (weight.sum(axis=0) + [0.1, 0.9]) / (counts.sum() + 1)
        rate = (weight.T @ votes + belief * trust) / (weight.sum(axis=0)[:, None] + trust)
    return good[:, 1], rate


def fit_quality(docs: DataFrame, most: int = 20_000, steps: int = 300) -> np.ndarray:
    """Weights of the linear scorer: one for each hashed word shape, and the bias last.

    Votes are counted over all of ``docs``; the scorer learns from up to ``most`` texts picked by a hash of the text.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << len(LABELLERS), np.int64)
        for batch in batches:
            for _, _, buffer, offsets in slices(batch.column(0)):
                seen += np.bincount(votes_of(traits(buffer, offsets)[0]), minlength=len(seen))
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"pattern": pa.array(held), "texts": pa.array(seen[held])})

    texts = docs.select(F.col("text").cast("string"))
    counts = texts.mapInArrow(vote, "pattern long, texts long").groupBy("pattern").agg(F.sum("texts").alias("texts"))
    good, _ = estimate_labels({r.pattern: r.texts for r in counts.collect()})  # at most 2**8 patterns

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, buffer, offsets in slices(batch.column(0)):
                shares, owner, feature = traits(buffer, offsets)
                pairs, times = np.unique(owner << FEATURE_BITS | feature, return_counts=True)
                ends = pa.array(np.searchsorted(pairs >> FEATURE_BITS, np.arange(high - low + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (pairs & ((1 << FEATURE_BITS) - 1), times)]
                yield pa.record_batch([pa.array(good[votes_of(shares)]), *lists], names=["good", "feature", "times"])

    rate = min(1.0, 1.2 * most / max(1, texts.count()))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    picked = texts.where(place < int(rate * (1 << 30))).orderBy(place, F.xxhash64("text")).limit(most)  # the same texts in every run
    rows = picked.mapInArrow(shapes, "good double, feature array<long>, times array<long>").toPandas()  # of the bounded sample
    y, sizes = rows["good"].to_numpy(float), np.array([len(x) for x in rows["feature"]], int)
    owner, feature = np.repeat(np.arange(len(rows)), sizes), np.concatenate([np.empty(0, int), *rows["feature"]]).astype(int)
    times = np.concatenate([np.empty(0), *rows["times"]]).astype(float)
    value = times / np.maximum(1, np.bincount(owner, times, minlength=len(y)))[owner]
    w, state = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((2, (1 << FEATURE_BITS) + 1))
    for step in range(1, steps + 1):
        gap = y - 1 / (1 + np.exp(-w[-1] - np.bincount(owner, w[feature] * value, minlength=len(y))))
        gradient = np.append(np.bincount(feature, gap[owner] * value, minlength=len(w) - 1), gap.sum()) - 1e-3 * w
        state = np.array([0.9, 0.99])[:, None] * state + np.array([0.1, 0.01])[:, None] * np.stack((gradient, gradient**2))
        w += 0.3 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-6)
    return w


def qualities(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The quality (0 to 1) of each text; 0 without words."""
    out = np.zeros(len(texts))
    for low, high, buffer, offsets in slices(texts):
        _, owner, feature = traits(buffer, offsets)
        count = np.bincount(owner, minlength=high - low)
        score = weights[-1] + np.bincount(owner, weights[feature], minlength=high - low) / np.maximum(count, 1)
        out[low:high] = np.where(count > 0, 1 / (1 + np.exp(-score)), 0.0)
    return out


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``quality`` (0 to 1) of every row; a text without words, or a null one, has quality 0."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)  # a weight for each of 2**FEATURE_BITS buckets

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(qualities(batch.column(1), sent.value))], names=["doc_id", "quality"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, "doc_id long, quality double")


def drop_poor(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores below ``threshold``; rows without a ``doc_id`` stay.

    Repeated rows go or stay together.  An empty table stays empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit_quality(docs))
    return documents_that_pass(docs, lambda texts: qualities(texts, sent.value) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a scorer that no hand-made label has trained."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_quality(docs, fit_quality(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
