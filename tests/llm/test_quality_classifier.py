"""Held-out accuracy on made-up prose and junk, and the isotonic fit."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.quality_classifier import isotonic, score_documents


def test_isotonic_is_the_best_monotone_fit():
    weights, means = np.array([1.0, 2, 1, 1, 3]), np.array([0.1, 0.5, 0.2, 0.9, 0.8])
    got = isotonic(weights, weights * means)
    assert np.allclose(got, [0.1, 0.4, 0.4, 0.825, 0.825])


def test_held_out_accuracy(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda: " ".join(rng.choices(words, k=rng.randint(20, 300))) + "."
    junk = lambda: " | ".join(w.upper() + "!!" for w in rng.choices(words, k=rng.randint(20, 300)))
    rows = [(i, junk() if i % 4 == 0 else prose(), "other") for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None, "x"), (700, "", "x"), (1, rows[1][1], "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), None) for i in range(600)] + [(None, 1, 0), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    scored = score_documents(docs, labels)
    got = scored.filter("held_out AND doc_id < 600").select("doc_id", "predicted").distinct().collect()
    assert len(got) > 80
    assert sum(r.predicted == int(r.doc_id % 4 != 0) for r in got) >= 0.97 * len(got)
    assert scored.count() == 603 and scored.filter(~F.col("score").between(0, 1) | F.isnan("score")).count() == 0
    assert score_documents(docs, labels.limit(0)).filter("predicted = 0").count() == 0
    assert score_documents(docs.limit(0), labels).count() == 0
