"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from wayfare.llm.collocations import collocations, frequent_starts, sort_pointers, suffixes

SCHEMA = "doc_id long, text string, lang string, rank string"


def plain(rows: list[tuple], least: int, inside: int, most: int) -> list[tuple]:
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in phrases.items():
            longer = (b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * b >= inside * a for b in longer):
                continue
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), " ".join(p), a, f[p[:k]], f[p[k:]], n[lang], score))
        out += [(lang, i + 1, *row[3:]) for i, row in enumerate(sorted(ranked)[:most])]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    pick = random.Random(3)
    words = ["The", "the", "cat", "sat", "é", "on it", "mat,", "end.", "x\x00y", "Où", "a;b", "\t", "\n"]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(0, 40))), pick.choice(["en", "fr", None, "und"]), "r") for i in range(300)]
    rows += [(i, "one passage that many texts share, word by word", "en", "r") for i in range(60)]
    return rows + [(None, "the cat", "en", "r"), (1, None, "en", "r"), (2, "", None, "r"), (3, "the cat sat " * 3000, "de", "r"), (4, "alone", "it", "r")]


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, inside, most in ((20, 100, 2000), (5, 60, 40)):
        got = sorted(tuple(r) for r in collocations(docs, least=least, inside=inside, most=most).collect())
        assert got == plain(rows, least, inside, most)
    assert {r[0] for r in got} >= {"en", "de", "und"}


def test_without_frequent_phrases(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "")], SCHEMA)
    assert collocations(docs).collect() == [] and collocations(docs.limit(0)).collect() == []


def test_pointers_are_counted_to_the_last_word():
    suffixes = [(1, 2, 3, 4), (1, 2, 3, 5), (1, 2, 0, 0), (1, 3, 3, 0), (2, 2, 2, 2)]
    words = [np.array(c) for c in zip(*suffixes)]
    found = {(suffixes[at][:length], count) for at, length, count in sort_pointers(words, np.array([3, 4, 7, 1, 2]), 3)}
    assert found == {((1, 2), 7), ((1, 2, 3), 7), ((1, 2, 3, 4), 3), ((1, 2, 3, 5), 4)}


def test_rare_phrases_of_frequent_words_stay_behind(spark):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    rows = [("en", " ".join(pick.choices(words, k=200)) + ". one phrase of five words") for _ in range(100)]
    texts = spark.createDataFrame(rows, "lang string, text string").coalesce(2)
    sent = suffixes(texts, frequent_starts(texts, 5, 10, 60), 5).collect()
    assert len(sent) < 100  # of 20,000 words
    assert sum(r.times for r in sent if r.w4) >= 100
