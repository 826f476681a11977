"""Ratings against a direct solver, and the laws they keep."""

import random

import numpy as np
import pytest

from cornerman.plans.ratings import fighter_ratings

from helpers import bout, history_rows


def solved(rows):
    """Newton's method on the full matrix."""
    names = sorted({n for a, b, _ in rows for n in (a, b)})
    at = {n: k for k, n in enumerate(names)}
    x = np.zeros(len(names))
    for _ in range(50):
        slope, curve = -x, np.eye(len(x))
        for a, b, s in rows:
            i, j = at[a], at[b]
            p = 1 / (1 + np.exp(x[j] - x[i]))
            slope[[i, j]] += s - p, p - s
            curve[[i, j], [i, j]] += p * (1 - p)
            curve[[i, j], [j, i]] -= p * (1 - p)
        x += np.linalg.solve(curve, slope)
    return dict(zip(names, 1500 + 400 / np.log(10) * x))


def rated(spark, rows):
    result = {1: "W", 0: "L", 0.5: "D"}
    table = history_rows(spark, [bout(f"f{k}", "May 01, 2020", a, b, res=result[s]) for k, (a, b, s) in enumerate(rows)])
    return {r.fighter: r for r in fighter_ratings(table).collect()}


def test_one_bout(spark):
    found = rated(spark, [("A", "B", 1)])
    assert [round(found[n].rating, 1) for n in "AB"] == [1558.6, 1441.4]


def test_same_as_direct_solver(spark):
    """Also where one name has most of the bouts and wins nearly all."""
    rng = random.Random(7)
    rows = [(*(f"n{k}" for k in rng.sample(range(60), 2)), rng.choice([0, 0.5, 1, 1])) for _ in range(150)]
    rows += [("hot", f"n{rng.randrange(60)}", int(rng.random() < 0.97)) for _ in range(300)] + [("alone", "pair", 0)] * 9
    found, want = rated(spark, rows), solved(rows)
    assert {n: r.rating for n, r in found.items()} == pytest.approx(want, abs=1e-5)
    assert sum(r.rating for r in found.values()) / len(found) == pytest.approx(1500)
    assert sum(r.n_bouts for r in found.values()) == 2 * len(rows)
    turned = rated(spark, [(b, a, 1 - s) for a, b, s in reversed(rows)])
    assert {n: r.rating for n, r in turned.items()} == pytest.approx(want, abs=1e-5)


def test_bouts_that_do_not_count(spark):
    rows = [bout("f1", None, "A", "A"), bout("f2", None, "A", "B", res="N"), bout("f3", None, "A", "B", res=None)]
    assert fighter_ratings(history_rows(spark, rows)).collect() == []
