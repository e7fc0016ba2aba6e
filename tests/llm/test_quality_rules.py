"""Rule measures against a plain count, and verdicts against labels that the rules never saw."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from wayfare.llm.quality_rules import COUNTS, RULES, documents_judged_by_rules, judge_by_rules, weigh_rules


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_count(spark):
    # Made-up texts: odd white space, marks of several bytes, lines that differ only at their end, a zero byte.
    texts = [None, "", " \n\t", "a b c a b c a", "a a a a", "é*ü é*ü\né*ü é*ü\n\n\né*ü é*ü ", "x\ny\nx\r\nx\n", "\n\nx\n", "x y\x0bz|\x00 <&>", "no end", "one two three", "one two three " * 9_000]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(None, "a b", "n"), (3, "a b c a b c a", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").coalesce(1)
    got = Counter((r.doc_id, *(r[c] for c in COUNTS)) for r in judge_by_rules(docs).collect())
    assert got == Counter((i, *plain_counts(t)) for i, t, _ in rows)


def test_verdicts_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    rows = documents_judged_by_rules(spark, folder).join(labels, "doc_id").where("not base_failed").collect()
    good, poor = [r.kept for r in rows if r.good == 1], [r.kept for r in rows if r.good == 0]
    assert sum(good) >= 0.98 * len(good) and sum(poor) <= 0.05 * len(poor)


def test_one_rule_against_many():
    good, poor = 3 ** len(RULES) // 2, 2 * 3**2  # all digits 1; only the third rule votes, for poor
    only_third = good + 3**2
    chances, accuracy = weigh_rules({good: 900, only_third: 40, good + 1 + 3**1: 60, 0: 5, poor: 1})
    assert chances[good] > 0.95 and chances[good + 1 + 3**1] < 0.1
    assert accuracy[0][0] > accuracy[0][3]  # a rule that finds poor texts is trusted more than one that finds none


def test_only_good_texts_all_stay(spark):
    docs = spark.createDataFrame([(i, f"The {w} went home at {i} and had some tea with its old friend.") for i, w in enumerate(["cat", "dog", "owl"] * 20)], "doc_id long, text string")
    assert all(r.quality > 0.9 for r in judge_by_rules(docs).collect())
    assert judge_by_rules(docs.limit(0)).collect() == []
