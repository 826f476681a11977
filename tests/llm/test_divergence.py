import random
import re
from collections import Counter

import pytest

from cornerman.llm import divergence


def brute(rows, least, most):
    """Every share of every term in every source, written out."""
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for text, lang, source in rows]
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    out = set()
    for lang in {d[0] for d in docs}:
        own = [(s, Counter(map(fold, t))) for x, s, t in docs if x == lang]
        spread = Counter(t for _, c in own for t in c)
        kept = [t for t in spread if spread[t] >= least]
        count = {s: Counter() for s, _ in own}
        for s, c in own:
            count[s] += c
        count[None] = sum((c for _, c in own), Counter())
        p = {}
        for s, c in count.items():
            whole = sum(c[t] for t in kept) + 5 * len(kept)
            p[s] = {t: 1 + 10**9 * (c[t] + 5) // whole for t in kept}
        for s in count.keys() - {None}:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in count.keys() - {None, s}]
            term = [(p[None][t] - p[s][t], t) for t in kept if count[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:most])):
                out |= {(lang, s, part, item, -v, k + 1) for k, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("cells", [1, 1 << 18])
def test_same_as_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ["wort", "Über", "été", "Same"] for b in "abcdefgh"]
    rows = [
        (" ".join(rng.choices(words[k % 7 :], k=rng.randrange(60))) + "\x00O'Neil", rng.choice(["de", "fr"]), f"s{k % 6}")
        for k in range(150)
    ]
    rows += [(None, "de", "quiet"), ("", "xx", "s1"), ("lone words", None, None), ("", "xx", "s2"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    docs = docs.selectExpr("*", "1 as term", "2 as n", "3 as value", "4 as rank")
    found = divergence.source_divergence(docs, least=5, own_terms=7).collect()
    assert {tuple(r) for r in found} == brute(rows, 5, 7)
    assert len(found) == len(set(found))


def test_long_text_and_empty_table(spark, corpus, tmp_path):
    corpus().write.parquet(str(tmp_path / "none/documents.parquet"))
    assert divergence.document_source_divergence(spark, str(tmp_path / "none")).collect() == []
    rows = [("ab cd " * 300_000, "en", "long"), *[("ab cd cd", "en", "short")] * 40]
    found = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"))
    assert {tuple(r) for r in found.collect()} == brute(rows, 30, 50)
