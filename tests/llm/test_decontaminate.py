import random
from collections import Counter

from cornerman.llm import decontaminate as dc


def prose(rng, n):
    return [f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(500)}" for _ in range(n)]


def test_finds_planted_passages_only(spark, corpus):
    rng = random.Random(7)
    items = {i: prose(rng, rng.choice([5, 7, 30, 60, 120])) for i in range(60)}
    texts, expected = {}, {}
    for d in range(200):
        words, i = prose(rng, rng.choice([3, 40, 700])), d % 60
        if d % 4 == 0:  # the passage as it is, in other case and punctuation
            at = rng.randrange(len(words))
            words[at:at] = [w.upper() + "," for w in items[i]]
            expected[d] = i
        elif d % 4 == 1 and len(items[i]) >= 60:  # one word changed
            passage = items[i].copy()
            passage[20] = "other"
            words[3:3] = passage
            expected[d] = i
        elif d % 4 == 2 and len(items[i]) > 20:  # half a passage is none
            words[3:3] = items[i][: len(items[i]) // 2]
        texts[d] = " ".join(words)
    docs = corpus(*texts.items(), (500, None), (501, ""), (502, texts[0]), (502, texts[0]))
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in items.items()] + [(97, None), (98, ""), (99, "too short"), (None, "a b c d e f")],
        "item_id long, text string",
    )
    found = [(r.doc_id, r.item_id) for r in dc.contaminated(docs, benchmark).collect()]
    assert sorted(found) == sorted([*expected.items(), (502, 0), (502, 0)])


def test_span_and_similarity(spark, corpus):
    item = " ".join(prose(random.Random(1), 60))
    docs = corpus((1, "one two three " + item + " and more"))
    benchmark = spark.createDataFrame([(4, item)], "item_id long, text string")
    (row,) = dc.contaminated(docs, benchmark).collect()
    assert (row.item_id, row.similarity, row.first_word, row.n_words) == (4, 1.0, 3, 60)


def test_more_items_than_one_pass(spark, corpus, monkeypatch):
    monkeypatch.setattr(dc, "ITEMS_PER_PASS", 2)
    rng = random.Random(3)
    items = [(i, " ".join(prose(rng, 12))) for i in range(5)]
    docs = corpus(*[(i, f"before {t} after") for i, t in items])
    found = dc.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(5)]


def test_empty_tables(spark, corpus):
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.contaminated(corpus((1, "some words in a document here")), none).collect() == []
    some = spark.createDataFrame([(1, "some words in a document here")], "item_id long, text string")
    assert dc.contaminated(corpus(), some).collect() == []


def test_documents_shorter_than_the_item(spark, corpus):
    item = prose(random.Random(2), 60)
    docs = corpus(
        (1, " ".join(item[1:])),
        (2, " ".join(item[:-2])),
        (3, " ".join(item[5:-5])),
        (4, " ".join(item[:40])),  # too little of it
    )
    benchmark = spark.createDataFrame([(4, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (round(r.similarity, 3), r.first_word, r.n_words) for r in dc.contaminated(docs, benchmark).collect()}
    assert found == {1: (0.982, 0, 59), 2: (0.964, 0, 58), 3: (0.821, 0, 50)}


def test_other_scripts_quotes_and_short_items(corpus, spark):
    """Random characters and words, made up for the test."""
    rng = random.Random(4)
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(60))
    quoted = " ".join(f'"{a}" {b}' for a, b in zip(prose(rng, 20), prose(rng, 20)))
    items = [(1, chinese), (2, quoted), (3, "four words, no more"), (4, "?!")]
    curly = "".join(chr(0x201C) if c == '"' and k % 2 else chr(0x201D) if c == '"' else c for k, c in enumerate(quoted))
    docs = corpus(
        (1, f"before {chinese}{chr(0x3002)}{chr(0x4E00)} after"), (2, f"so {curly} it is"), (3, "has Four words no more of it"),
        (4, "four words, no less"), (5, "no more four words"), (6, chinese[:20]), (7, "four words"), (8, "no more"),
    )
    found = dc.contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(1, 1, 1), (2, 2, 1), (3, 3, 1)]


def test_same_as_all_windows_against_all_items(corpus, spark):
    """Edited copies of all degrees, against every window of every document."""
    rng = random.Random(6)
    items = [prose(rng, n) for n in (12, 30, 30, 80)]
    texts = []
    for k in range(60):
        copy = [w if rng.random() > (k % 6) / 60 else "changed" for w in items[k % 4]]
        texts.append([*prose(rng, rng.randrange(90)), *copy, *prose(rng, rng.randrange(20))])
    grams = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))

    def best(text, item):
        own, n = grams(item), len(item)
        windows = [grams(text[i : i + n]) for i in range(max(1, len(text) - n + 1))]
        return max((w & own).total() / (w | own).total() for w in windows)

    want = {(k, i) for k, t in enumerate(texts) for i, item in enumerate(items) if best(t, item) >= 0.8}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.contaminated(corpus(*enumerate(map(" ".join, texts))), benchmark).collect()}
    assert found == want and len(want) > 15
