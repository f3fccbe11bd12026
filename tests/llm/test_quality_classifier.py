import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import quality_classifier as classifier


def made_text(draw, good):
    """Text made up for the test: new words in each, written plainly or shouted."""
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(draw.randrange(5, 120))]
    return " ".join(words if good else [w.upper() + "!!" for w in words])


def test_learns_shapes_of_unseen_words(spark):
    draw = random.Random(3)
    labelled = [(made_text(draw, i % 4 > 0), int(i % 4 > 0), 0) for i in range(1200)]
    model = classifier.train(spark.createDataFrame(labelled, "text string, quality int, draw int"))
    tests = [(i, made_text(draw, i % 2), i % 2) for i in range(400)]
    rows = spark.createDataFrame(tests, "doc_id long, text string, label int")
    found = rows.select("label", classifier.quality_score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.label for r in found) >= 0.98 * len(tests)


def test_score_is_a_sparse_dot_product_of_each_text_alone(spark):
    draw = random.Random(4)
    texts = [None, "", " \n\t", "one", "one one", "ä", "long text " * 300_000, *(made_text(draw, True) for _ in range(20))]
    weights = np.random.default_rng(5).normal(size=1 << classifier.BITS).astype(np.float32)
    model = classifier.QualityModel(weights, 0.25)
    found = [r.s for r in spark.createDataFrame([(t,) for t in texts], "text string").select(classifier.quality_score(F.col("text"), model).alias("s")).collect()]
    for text, score in zip(texts, found, strict=True):
        at = classifier.features([(text or "").encode()])[0].ravel()
        counts = np.bincount(at, minlength=len(weights)) / max(1, len(at))
        assert abs(score - 1 / (1 + np.exp(-0.25 - classifier.SCALE * (counts @ weights.astype(np.float64))))) < 1e-9


def test_bounded_labels_and_no_labels(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(5000)] + [(None, 1), (7, None), (8, 0)], "doc_id long, quality int")
    assert 800 < classifier.bounded_labels(labels, 1000).count() < 1200
    assert classifier.bounded_labels(labels, 10_000).count() == 5000
    model = classifier.train(labels.limit(0).selectExpr("'' text", "quality"))
    assert (model.scores([b"", b"a b"]) == 0.5).all()
