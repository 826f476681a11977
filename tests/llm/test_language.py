import random

import numpy as np
import pytest

from cornerman.llm import language
from cornerman.llm.tables import in_fold

SYLLABLES = {"aa": "ba na ko mi ta".split(), "bb": "sch ung ein ich er".split(), "cc": "eau que oi tre ment".split()}


def speech(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    rows = [(i, speech(rng, lang, rng.randrange(4, 80)), lang) for i in range(600) for lang in [rng.choice("abc") * 2]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_texts(texts):
    model = language.fit(texts.filter(~in_fold("doc_id", 4, 2)))
    found = language.with_language(texts.filter(in_fold("doc_id", 4, 2)), model).collect()
    assert len(found) > 100
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, texts):
    model = language.fit(texts)
    rows = [(1, None), (2, ""), (3, "123 -- !?"), (4, "a"), (5, speech(random.Random(1), "bb", 400_000)), (None, "que")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.with_language(docs, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[1].score == 0
    assert found[4].lang_pred in model.languages
    assert found[5].lang_pred == "bb" and not found[5].ambiguous
    assert found[None].lang_pred == "cc"


def test_too_few_languages(spark, texts):
    empty = language.fit(texts.limit(0))
    assert {r.lang_pred for r in language.with_language(texts.limit(3), empty).collect()} == {"und"}
    one = language.fit(texts.filter("lang = 'aa'"))
    assert {r.lang_pred for r in language.with_language(texts.limit(3), one).collect()} == {"aa"}


def test_a_wrong_bit_is_corrected():
    for n in (4, 5, 40):
        book = language.codebook(n)
        assert len({tuple(w) for w in book}) == n and np.abs(book.sum(0)).max() < n
        plain = language.Model([str(k) for k in range(n)], book, None, np.ones(book.shape[1]), np.full(book.shape, 1.0))
        heard = book.astype(float)
        heard[:, 0] *= -1
        assert language.decode(plain, heard)[0].tolist() == list(range(n))
