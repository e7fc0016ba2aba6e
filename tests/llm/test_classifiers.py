"""Accuracy on labels that the scorers have not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfare.llm.quality import document_quality, drop_poor, estimate_labels
from wayfare.llm.toxicity import ToxicityModel, document_toxicity, drop_toxic, fit_toxicity, score_toxicity


def test_quality_agrees_with_labels_it_never_saw(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    rows = document_quality(spark, folder).join(labels, "doc_id").collect()
    good, poor = [r.kept for r in rows if r.good == 1], [r.kept for r in rows if r.good == 0]
    assert sum(good) >= 0.98 * len(good) and sum(poor) <= 0.1 * len(poor)


def test_labellers_that_agree_are_trusted():
    # Bits 0 and 1 fire together on a tenth of the texts; bit 2 fires alone now and then.
    good, rate = estimate_labels({0: 880, 3: 90, 1: 5, 2: 5, 4: 20})
    assert good[0] > 0.9 and good[3] < 0.1 and rate[0, 0] > 0.5 > rate[1, 0]


def test_odd_texts_have_a_quality(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (None, "A plain sentence, as people write it.", "x"), (5, "word " * 30_000, "x")]
    assert [r.doc_id for r in drop_poor(spark.createDataFrame(rows, "doc_id long, text string, quality string")).collect()].count(None) == 1
    assert drop_poor(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    clean, toxic = [r.predicted for r in rows if not r.toxic], [r.predicted for r in rows if r.toxic]
    # Some documents are labelled toxic though no word in them marks it.
    assert sum(clean) <= 0.01 * len(clean) and sum(toxic) >= 0.8 * len(toxic)


def test_offending_sentences_are_found(spark):
    # Made up for this test.
    plain = ["The sun rose.", "Tea was served!", "A road led north."]
    rows = [(" ".join([*plain[: i % 3], "You utter blockhead."] if i % 2 else plain[: 1 + i % 3]), i % 2) for i in range(60)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(1, "Tea was served! BLOCKHEADS, all of you. The sun rose.", 0), (2, "Tea was served!", 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert got[1].score > 0.5 and got[1].offending == ["BLOCKHEADS, all of you."]
    assert all(got[i].score < 0.5 and got[i].offending == [] for i in (2, 3, 4))
    assert sorted(r.doc_id for r in drop_toxic(docs, model).collect()) == [2, 3, 4]


def test_without_toxic_examples_nothing_is_toxic(spark):
    model = fit_toxicity(spark.createDataFrame([("Tea.", 0)], "text string, toxic int"))
    assert isinstance(model, ToxicityModel) and not model.weights.any()
