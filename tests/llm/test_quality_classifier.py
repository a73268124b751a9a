"""Held-out accuracy of the quality classifier, and odd rows."""

import random

from pyspark.sql import functions as F

from remitlake.llm.quality_classifier import document_scores, score_quality


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    rows = document_scores(spark, sf01).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert rows.n > 50 and rows.right > 0.95


def test_odd_rows_and_unseen_noise(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["rain", "fell", "on", "the", "hill"]) for _ in range(80)) for _ in range(300)]
    # made-up noise
    bad = [" ".join(rng.choice(["$$$", "|", "##1", "=0="]) for _ in range(80)) for _ in range(100)]
    texts = [*good, *bad, None, "", "one two " * 50000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, good[0], 0)],
                                 "doc_id bigint, text string, quality int")
    labels = spark.createDataFrame([(i, 1) for i in range(150)] + [(3, 1), (None, 0), (350, None), (351, 0), (352, 0)],
                                   "doc_id bigint, quality int")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == len(texts) + 1 and all(0 <= r.score <= 1 for r in rows)
    score = {r.doc_id: r.score for r in rows}
    assert score[None] == score[0]
    assert min(score[i] for i in range(300)) > max(score[i] for i in range(300, 400))
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
