"""Text quality by rules that vote or abstain, weighed by how accurate each of them proves to be.

A filter that asks a text to pass every rule loses good texts to its worst rule.  Here each rule
calls a text good or poor, or abstains where its measure says little.  Expectation-maximisation estimates from the
agreement of the rules over the whole corpus how often each is right, and the votes then give the chance that a
text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.scratch import keep
from wayfare.llm.words import mix, slices, span_hashes, words_of

#: Each rule's measure, the value up to which a text is good to it, and the value from which it is poor.
RULES = (
    ("symbols", 0.02, 0.10),  # a word
    ("repeated words", 0.20, 0.40),  # share of words in runs of three that come again
    ("repeated lines", 0.15, 0.30),  # share of lines
    ("capitals", 0.15, 0.40),  # share of letters A-Z, a-z
    ("digits", 0.10, 0.25),  # share of characters
    ("odd word length", 1.5, 2.25),  # distance of the mean from 5.5 characters
    ("wordless marks", 0.03, 0.10),  # share of words without a letter or digit
    ("echoed words", 0.03, 0.08),  # share of words equal to the one before
    ("marks in a row", 0.05, 0.20),  # a word
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHOLE = np.arange(256, dtype=np.uint8)
_WHOLE[0] = 255  # a byte that UTF-8 never uses; 0 parts words
_WHOLE[[0x20, 9, 10, 11, 12, 13]] = 0
_PLAIN = np.arange(256, dtype=np.uint8)


def _bytes(chars: bytes) -> np.ndarray:
    out = np.zeros(256, np.bool_)
    out[list(chars)] = True
    return out


_SYMBOLS = _bytes(b"#*$%&|<>")
_CAPITALS, _DIGITS = _bytes(bytes(range(65, 91))), _bytes(b"0123456789")
_LETTERS = _CAPITALS | _bytes(bytes(range(97, 123)))
_MARKS = _bytes(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
_TELLING = _LETTERS | _DIGITS | _bytes(bytes(range(128, 256)))
_BEGINS = ~_bytes(bytes(range(128, 192)))  # bytes that begin a character


def measure(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` of each text and the measures of ``RULES`` (nan where a text has nothing to measure)."""
    n = len(offsets) - 1
    upto = lambda mask: np.concatenate(([0], np.cumsum(mask)))
    of_texts = lambda table: np.diff(upto(table[buffer])[offsets])
    words = words_of(buffer, offsets, _WHOLE)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(n), count)
    per_text = lambda mask: np.bincount(owner, mask, minlength=n).astype(np.int64)
    begun, telling = upto(_BEGINS[buffer]), upto(_TELLING[buffer])
    chars = per_text(begun[words.ends] - begun[words.starts])

    # Runs of three words within a text, and the words that repeated runs cover.
    covered = np.zeros(len(owner), np.bool_)
    whole = np.flatnonzero(owner[2:] == owner[:-2])
    h = words.hashes
    if len(whole):
        runs = mix(mix(mix(h[whole]) + h[whole + 1]) + h[whole + 2] + mix(owner[whole].astype(np.uint64)))
        again = whole[_repeated(runs)]
        for k in range(3):
            covered[again + k] = True

    # Lines with a word that equal an earlier one of their text.
    cuts = np.union1d(offsets[:-1], np.flatnonzero(buffer == 10) + 1)
    cuts = cuts[cuts < len(buffer)]
    ends = np.append(cuts[1:], len(buffer))[: len(cuts)]
    ends = ends - (buffer[ends - 1] == 10)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, cuts)
    cuts, ends = cuts[worded], ends[worded]
    of = np.searchsorted(offsets, cuts, side="right") - 1
    lines = mix(span_hashes(_PLAIN[buffer], cuts, ends) + mix(of.astype(np.uint64)))
    _, first = np.unique(lines, return_index=True)
    later = np.ones(len(lines), np.bool_)
    later[first] = False
    repeated_lines, all_lines = (np.bincount(x, minlength=n) for x in (of[later], of))

    same = np.zeros(len(owner), np.bool_)
    same[1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
    in_row = np.zeros(len(buffer), np.bool_)
    in_row[1:] = _MARKS[buffer[1:]] & _MARKS[buffer[:-1]]
    symbols, covered = of_texts(_SYMBOLS), per_text(covered)
    with np.errstate(divide="ignore", invalid="ignore"):
        measures = np.stack((
            symbols / count, covered / count, repeated_lines / all_lines, of_texts(_CAPITALS) / of_texts(_LETTERS),
            of_texts(_DIGITS) / of_texts(_BEGINS), np.abs(chars / count - 5.5),
            per_text(telling[words.ends] == telling[words.starts]) / count, per_text(same) / count, np.diff(upto(in_row)[offsets]) / count,
        ))
    measures[:, count == 0] = np.nan
    return np.stack((count, chars, symbols, repeated_lines, covered)), measures


def _repeated(values: np.ndarray) -> np.ndarray:
    """Where a value stands that occurs more than once."""
    order = np.argsort(values)
    equal = values[order][1:] == values[order][:-1]
    return order[np.append(equal, False) | np.append(False, equal)]


def votes_of(measures: np.ndarray) -> np.ndarray:
    """Each text's votes as one number whose base-3 digits are 0 (abstains), 1 (good) or 2 (poor), the first rule's lowest."""
    votes = [np.where(x <= good, 1, np.where(x >= poor, 2, 0)) * 3**i for i, (x, (_, good, poor)) in enumerate(zip(measures, RULES))]
    return np.sum(votes, axis=0)


def weigh_rules(patterns: dict[int, int], rounds: int = 200) -> tuple[dict[int, float], np.ndarray]:
    """The chance of good for each vote pattern, and each rule's accuracy on poor texts and on good ones.

    ``patterns`` counts the texts by their votes.  Given what a text truly is, rules vote independently; whether
    a rule abstains says nothing.  A starting belief worth a tenth of the texts tells the good
    group from the poor one: a rule is right about 995 good texts in a thousand, and finds three poor ones in ten.
    """
    keys, texts = np.array(list(patterns), int), np.array(list(patterns.values()), float)
    votes = keys[:, None] // 3 ** np.arange(len(RULES)) % 3
    said_good, said_poor = (votes == 1).astype(float), (votes == 2).astype(float)
    belief = np.repeat([[0.3], [0.995]], len(RULES), axis=1)
    trust = (0.1 * texts.sum() + 1) * np.array([[0.1], [0.9]])
    accuracy, prior = belief, np.array([0.1, 0.9])
    good = np.zeros(0)
    for _ in range(rounds):
        poor_odds = said_poor @ np.log(accuracy[0]) + said_good @ np.log(1 - accuracy[0]) + np.log(prior[0])
        good_odds = said_poor @ np.log(1 - accuracy[1]) + said_good @ np.log(accuracy[1]) + np.log(prior[1])
        good = 1 / (1 + np.exp(np.clip(poor_odds - good_odds, -500, 500)))
        weight = np.stack(((1 - good) * texts, good * texts))
        right = np.stack((weight[0] @ said_poor, weight[1] @ said_good))
        accuracy = (right + belief * trust) / (weight @ (said_good + said_poor) + trust)
        prior = (weight.sum(axis=1) + [0.1, 0.9]) / (texts.sum() + 1)
    return dict(zip(keys.tolist(), good.tolist())), accuracy


def judge_by_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``COUNTS`` and ``quality`` (the chance of good, 0 to 1) for every row of ``docs`` (``doc_id``, ``text``).

    A word is a run of characters other than ASCII white space.  ``word_chars`` counts their characters,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier one of the
    text, and ``n_repeat_words`` the words inside runs of three words that the text holds more than once.

    Whole texts are measured and all rows count in the estimate.  On a text without words, or a null one, all rules
    abstain, so its quality is the share of good texts.  Repeated rows are returned as often as they
    come, rows without a ``doc_id`` with a null one.  Other columns are ignored, and an empty table gives an empty result.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, buffer, offsets in slices(batch.column(1)):
                counts, measures = measure(buffer, offsets)
                columns = [batch.column(0).slice(low, high - low), *map(pa.array, counts), pa.array(votes_of(measures))]
                yield pa.record_batch(columns, names=["doc_id", *COUNTS, "votes"])

    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNTS, "votes"))
    measured = keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, schema), "measured")
    patterns = {r["votes"]: r["count"] for r in measured.groupBy("votes").count().collect()}  # at most 3 ** len(RULES)
    chances, _ = weigh_rules(patterns)
    table = docs.sparkSession.createDataFrame(list(chances.items()), "votes long, quality double")
    return measured.join(F.broadcast(table), "votes").select("doc_id", *COUNTS, "quality")


def documents_judged_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their counts; kept are those that are long enough, repeat little and are probably good."""
    judged = judge_by_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
