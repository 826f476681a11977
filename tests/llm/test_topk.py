import math
import random

import pytest

from cornerman.llm import topk


def brute(rows, k=20):
    """Best matches by plain whole-number arithmetic."""
    good = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            good.setdefault(i, []).append([math.floor(64 * x) for x in v])
    out = {}
    for q in good:
        if q % 20 == 0:
            score = lambda c: max(sum(map(int.__mul__, a, b)) for a in good[q] for b in good[c])
            out[q] = sorted(((-score(c), c) for c in good if c != q))[:k]
    return {(q, r + 1): (c, -s) for q, best in out.items() for r, (s, c) in enumerate(best)}


@pytest.mark.parametrize("case", ["plain", "ties", "few", "huge"])
def test_same_as_brute_force(spark, tmp_path, monkeypatch, case):
    monkeypatch.setattr(topk, "QUERIES", 4)
    monkeypatch.setattr(topk, "CANDIDATES", 60)
    rng = random.Random(case)
    step = {"plain": 0.001, "ties": 1.0, "few": 0.1, "huge": 2.0**21 + 1}[case]
    n = 9 if case == "few" else 400
    rows = [(i, [rng.randrange(-3, 4) * step + (rng.random() * 1e-3 if case == "plain" else 0) for _ in range(40)]) for i in range(n)]
    rows += [(1000, None), (1001, [1.0, None]), (1020, [float("nan")] * 40), (1040, [float("inf")]), (None, [1.0])]
    rows += [rows[0], rows[1], (3, [0.5] * 40), (1060, [-1e-20, 0.25]), (1080, [])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = topk.nearest_embeddings(spark, str(tmp_path)).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == brute(rows)
    assert len(found) == len(brute(rows))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert topk.nearest_embeddings(spark, str(tmp_path)).collect() == []
