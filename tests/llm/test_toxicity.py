"""The abuse in these texts is made-up words."""

import random

import numpy as np

from cornerman.llm import toxicity
from cornerman.llm.tables import in_fold


def best_segments(scores):
    """Takes the best stretch, then the best on each side, as the definition says."""
    if not scores or max(scores) <= 0:
        return []
    best = max(
        ((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
    )
    a, b = -best[2], -best[2] - best[1]
    right = [(x + b, y + b) for x, y in best_segments(scores[b:])]
    return [*best_segments(scores[:a]), (a, b - 1), *right]


def test_segments_match_the_definition():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randrange(1, 25)
        # Scores that no sum of others can equal leave no ties.
        scores = [rng.random() * 4 if rng.random() < 0.4 else -0.7 for _ in range(n)]
        at = np.array([i for i, s in enumerate(scores) if s > 0], int)
        found = toxicity.segments(at, np.array(scores)[at], gap=0.7)
        assert [(a, b) for a, b, _ in found] == best_segments(scores)
        assert all(abs(s - sum(scores[a : b + 1])) < 1e-9 for a, b, s in found)


def test_held_out_labels(spark):
    rng = random.Random(1)
    vocabulary, abuse = [f"w{n}" for n in range(4000)], ["grumblo", "snarfik", "blortz"]
    rows = []
    for i in range(900):
        words = rng.choices(vocabulary, k=rng.randrange(5, 300))
        if i % 5 == 0:
            for _ in range(rng.randrange(1, 4)):
                words.insert(rng.randrange(len(words)), rng.choice(abuse).title() + "!")
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity.fit(docs, docs.select("doc_id", "toxic").filter(~held_out))
    found = toxicity.with_toxicity(docs.filter(held_out), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in found]) > 0.98
    for r in found:
        for p in r.passages:
            passage = " ".join(r.text.split()[p.first_word : p.first_word + p.n_words]).lower()
            assert any(a in passage for a in abuse)
    odd = spark.createDataFrame([(None,), ("",), ("--",), ("w1 " * 500_000,)], "text string")
    assert all(r.score < 0.5 and r.passages == [] for r in toxicity.with_toxicity(odd, model).collect())


def test_rare_forms_are_known_by_their_stem(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(500)]
    rows = []
    for i in range(600):
        words = rng.choices(vocabulary, k=40)
        if i % 4 == 0:
            # No two documents hold the same form.
            words.insert(rng.randrange(40), f"grumblor{i}en")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    unseen = spark.createDataFrame([("w1 w2 grumblorisch w3",), ("w1 w2 grumpy w3",)], "text string")
    first, second = toxicity.with_toxicity(unseen, model).collect()
    assert first.score >= 0.5 and [(p.first_word, p.n_words) for p in first.passages] == [(2, 1)]
    assert second.score < 0.5


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.with_toxicity(docs, model).collect()] == [0.0]
