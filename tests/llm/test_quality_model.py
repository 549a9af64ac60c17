"""The quality model on made-up texts and against held-out labels."""

import random

from pyspark.sql import functions as F

from sensorlake.llm.quality_model import fit_quality_model, keep_good_documents, quality_score


def test_held_out_labels(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = fit_quality_model(documents)
    assert all(good > 0.9 for good, _ in model.accuracies.values())
    rows = documents.withColumn("score", quality_score(model, "text")).join(labels, "doc_id").select("score", "quality").collect()
    caught = [row.score < 0.5 for row in rows if row.quality == 0]
    kept = [row.score >= 0.5 for row in rows if row.quality == 1]
    assert sum(caught) / len(caught) > 0.93
    assert sum(kept) / len(kept) > 0.98


def test_junk_goes_and_columns_stay(spark):
    rng = random.Random(1)
    prose = ["the", "cat", "sat", "on", "a", "mat", "while", "rain", "fell", "outside"]
    rows = []
    for k in range(300):
        words = rng.choices(prose, k=60)
        text = " ".join(w + rng.choice("#$%&") * 3 for w in words) if k % 5 == 0 else " ".join(words) + "."
        rows.append((k, text, k % 5 == 0))
    frame = spark.createDataFrame(rows + [(900, None, None), (901, " \n", None)], "doc_id long, text string, votes boolean")
    left = keep_good_documents(frame)
    assert left.columns == frame.columns
    assert {row.doc_id for row in left.collect()} == {k for k in range(300) if k % 5}


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert keep_good_documents(frame).count() == 0
    model = fit_quality_model(frame)
    assert spark.range(1).select(quality_score(model, F.lit("fine")).alias("s")).first().s > 0.5
