import random

import numpy as np

from cornerman.llm import quality
from cornerman.llm.tables import in_fold


def made(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
    if not good:
        words = rng.choice([[w.upper() + "!!" for w in words], [words[0]] * len(words), [w + " |" for w in words]])
    return " ".join(words)


def test_held_out_labels(spark):
    rng = random.Random(2)
    rows = [(i, made(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (3, None)], "a long, b int"))
    model = quality.learned_quality(docs, labels)
    assert 0 < len(model.rules) < 60
    found = quality.with_quality(docs.filter(in_fold("doc_id", 3, 1)), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in found]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("x" * 3_000_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in quality.with_quality(odd, model).collect())


def test_statistics(spark):
    docs = spark.createDataFrame([("The the CAT|\n42",), ("",), (None,)], "text string")
    first, *rest = [r.s for r in docs.select(quality.text_statistics("text").alias("s")).collect()]
    assert (first.n_words, first.repeated, first.distinct) == (4, 0.25, 0.75)
    assert np.allclose([first.upper, first.digit, first.symbol, first.newline], np.array([4, 2, 1, 1]) / 15)
    assert all(set(r) == {0.0} for r in rest)


def test_labels_of_one_class_or_none(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "more text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.with_quality(docs, quality.fit(docs, none)).collect()] == [0.5, 0.5]
    good = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert all(r.score > 0.5 for r in quality.with_quality(docs, quality.fit(docs, good)).collect())
