"""Set joins against comparisons of all pairs, on small texts with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from wayfare.llm import set_join
from wayfare.llm.components import connected_components
from wayfare.llm.ngram_join import keep_one_of_each, near_copies

SCHEMA = "doc_id long, text string, n int, counts string"


def runs(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def linked(a: frozenset, b: frozenset, percent: int) -> bool:
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def corpus(seed: int) -> list[tuple]:
    """Random texts, their edited copies, copies of copies, and texts that share a long passage."""
    rng = random.Random(seed)
    word = lambda: rng.choice("The cat sat on a Mat while rain fell over grey hills".split()) + str(rng.randrange(40))
    texts = [" ".join(word() for _ in range(rng.choice([1, 2, 3, 8, 30, 90]))) for _ in range(40)]
    shared = " ".join(word() for _ in range(60))
    texts += [shared + " " + t for t in texts[:12]]
    for _ in range(90):
        words = rng.choice(texts[-60:]).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = word()
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += ["", None, " \n ", "x" * 70_000, "x" * 70_000 + "y", "nul\x00byte", "nul byte"]
    rng.shuffle(texts)
    return [(i * 3 % 1000, t, 1, "own column") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("words", "percent", "limits"), [(3, 90, None), (5, 80, (2, 7)), (3, 60, (3, 5))])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, words, percent, limits):
    if limits:  # long lists and blocks already for a few rows
        monkeypatch.setattr(set_join, "LIST", limits[0])
        monkeypatch.setattr(set_join, "BLOCK_MEMBERS", limits[1])
    rows = corpus(words)
    sets = {i: runs(t, words) for i, t, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] < root[a] and linked(sets[a], sets[b], percent):
                    root[a], changed = root[b], True
        if not changed:
            break
    got = near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert len(got) == len(rows)


def test_one_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(4, text, 1, "a"), (2, text + " more", 2, "b"), (2, text + " more", 2, "b"), (9, "other", 3, "c"), (None, text, 4, "d")]
    got = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "n", "counts"]
    assert sorted(r.counts for r in got.collect()) == ["b", "b", "c", "d"]


def test_components_of_long_chains(spark):
    ids = np.random.default_rng(1).permutation(300).tolist()
    links = [(a, b) for a, b in zip(ids[:199], ids[1:200])] + [(ids[250], ids[251]), (ids[7], ids[7])]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: min(ids[:200]) for i in ids[:200]} | dict.fromkeys(ids[250:252], min(ids[250:252]))
    assert got == want
