"""Held-out accuracy of the quality and toxicity classifiers, on invented texts and on the labelled tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kirana.llm.quality import fit_quality, fit_trees, quality_score
from kirana.llm.queries import quality_scores, toxicity_scores
from kirana.llm.toxicity import fit_toxicity, toxicity_score
from kirana.llm.training import labelled_sample


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 5)).astype(np.float32)
    y = ((x[:, 1] > 0.4) ^ (x[:, 3] > 0.7)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert np.allclose(fit_trees(x[:0], y[:0]).probability(x[:3]), 0.5)


@pytest.mark.parametrize("fit,score", [(fit_quality, lambda s, m, c: quality_score(m, c)), (fit_toxicity, lambda s, m, c: toxicity_score(s.sparkContext.broadcast(m), c))])
def test_odd_rows_and_empty_tables(spark, fit, score):
    # Invented insults, so that a misspelling can be tried.
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["calm", "river", "stone", "walks"]) for _ in range(20)) + (" blockhead ###" * 4 if i % 3 == 0 else "")) for i in range(300)]
    documents = spark.createDataFrame(rows + [(300, None), (301, ""), (None, "stone"), (5, "river")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows] + [(None, 1), (7, None)], "doc_id long, quality int").withColumn("toxic", F.col("quality"))
    model = fit(documents, labels)
    scores = {r.doc_id: r.s for r in documents.select("doc_id", score(spark, model, F.col("text")).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[300] == scores[301]
    assert sum((scores[i] > 0.5) == (i % 3 == 0) for i in range(300) if i != 5) >= 297
    if fit is fit_toxicity:
        other = spark.createDataFrame([("stone river blockhaed blokhead",), ("stone river calm walks",)], "t string")
        bad, good = (r[0] for r in other.select(score(spark, model, F.col("t"))).collect())
        assert bad > 0.5 > good
    unlearned = fit(documents, labels.limit(0))
    assert {r[0] for r in documents.select(score(spark, unlearned, F.col("text"))).collect()} == {0.5}


def test_long_texts_and_repeated_ids_leave_room_for_others(spark):
    rows = [(i, f"text {i} " + "long " * (40_000 if i % 20 == 0 else 5)) for i in range(200)] + [(7, f"again {k} " + "word " * 40) for k in range(1000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    sample = labelled_sample(spark.createDataFrame(rows, "doc_id long, text string"), labels, "quality", 200).toArrow()
    assert len(sample) == 200 and sum(sample["label"].to_pylist()) == 100
    assert sum(len(t) > 200_000 for t in sample["text"].to_pylist()) == 10


@pytest.mark.parametrize("fit,score", [(fit_quality, lambda s, m, c: quality_score(m, c)), (fit_toxicity, lambda s, m, c: toxicity_score(s.sparkContext.broadcast(m), c))])
def test_learns_from_the_end_of_very_long_texts(spark, fit, score):
    rng = random.Random(8)
    calm = " ".join(rng.choice(["calm", "river", "stone", "walks"]) for _ in range(40_000))
    rows = [(i, calm + (" blockhead ###" * 2000 if i % 2 else " placid water" * 2000)) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i, _ in rows], "doc_id long, quality int, toxic int")
    model = fit(documents, labels)
    assert {(r.doc_id % 2, r.s > 0.5) for r in documents.select("doc_id", score(spark, model, F.col("text")).alias("s")).collect()} == {(0, False), (1, True)}


@pytest.mark.parametrize("query,label,least", [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.7)])
def test_held_out_ranking(spark, data_root, query, label, least):
    folder = f"{data_root}/sf0.01"
    rows = query(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", label).collect()
    good, bad = [r[0] for r in rows if r[1]], [r[0] for r in rows if not r[1]]
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > least
