"""Fuzzy matching: distances, signature completeness and the blocked join
against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cornerman.functions.distance import osa
from cornerman.functions.signatures import (
    crowd_hashes,
    letter_bits,
    piece_hashes,
    rest_hashes,
    signature_batches,
    variant_hashes,
)
from cornerman.operators import fuzzy
from cornerman.operators.fuzzy import fuzzy_left_join, matching_key_pairs
from cornerman.plans import odds

from helpers import bag, levenshtein_py


def test_osa_worked_examples():
    base = "Ana Reyes Bo Lind"
    assert osa(base, "Anna Reyes Bo Lynd") == 2
    assert osa(base, "Ana Ryees Bo Lnid") == 2
    assert levenshtein_py(base, "Ana Ryees Bo Lnid") == 4
    assert osa(base, "Aná Reyes Bo Lind") == 1
    assert osa(base, "ana reyes bo lind") == 4
    assert osa(base, "Bo Lind Ana Reyes") == 16
    assert osa("ca", "abc") == 3


@settings(max_examples=300, deadline=None)
@given(st.text("abé ", max_size=8), st.text("abé ", max_size=8))
def test_close_strings_share_a_signature(a, b):
    if osa(a, b) <= 2:
        sa = set(np.hstack(list(variant_hashes([a], len(a), 2)))[0].tolist())
        sb = set(np.hstack(list(variant_hashes([b], len(b), 2)))[0].tolist())
        assert sa & sb


def _edited(s, edits):
    """``s`` after edits that each take a place and a kind."""
    for at, kind in edits:
        i = at % (len(s) + 1)
        if kind == 0:
            s = s[:i] + "x" + s[i:]
        elif kind == 1:
            s = s[:i] + s[i + 1 :]
        elif kind == 2:
            s = s[:i] + "y" + s[i + 1 :]
        else:
            s = s[:i] + s[i : i + 2][::-1] + s[i + 2 :]
    return s


@settings(max_examples=3000, deadline=None)
@given(st.text("abcdeé ", max_size=40), st.lists(st.tuples(st.integers(0, 40), st.integers(0, 3)), max_size=2))
def test_close_strings_share_two_pieces(a, edits):
    b = _edited(a, edits)
    if osa(a, b) <= 2:
        (x, own), (y, _) = piece_hashes([a], len(a)), piece_hashes([b], len(b))
        assert set(x[0, own].tolist()) & set(y[0].tolist())
        assert int(letter_bits([a], len(a))[0] ^ letter_bits([b], len(b))[0]).bit_count() <= 4


def _rests(s, shared, own):
    found = rest_hashes([s], len(s), [np.array(shared, np.int64)], own)
    return [h for _, hashes in found for h in hashes[0].tolist()]


@settings(max_examples=3000, deadline=None)
@given(st.text("abcdeé ", max_size=40), st.lists(st.tuples(st.integers(0, 40), st.integers(0, 3)), max_size=2))
def test_close_strings_share_a_rest_beside_their_pieces(a, edits):
    b = _edited(a, edits)
    if osa(a, b) <= 2:
        (x, own), (y, _) = piece_hashes([a], len(a)), piece_hashes([b], len(b))
        shared = sorted(set(x[0, own].view(np.int64).tolist()) & set(y[0].view(np.int64).tolist()))
        assert set(_rests(a, shared, True)) & set(_rests(b, shared, False))


def test_few_rests_for_strings_that_share_a_name():
    """All bouts of one fighter share the pieces of the name; the whole
    string's deletions would be 379 rows for each."""
    s = "Teodor Vashkin Bo Nussaste."
    sigs, own = piece_hashes([s], len(s))
    assert len(_rests(s, sigs[0, own].view(np.int64)[:1], True)) <= 130


def _met_by(s, crowded, own):
    codes = np.array([[ord(c) + 1 for c in s]], np.uint64).reshape(1, len(s))
    found = crowd_hashes(codes, np.array(sorted(crowded), np.int32), own)
    return [int(h[0]) for _, h, _ in found]


def _signed(s, crowded, own):
    """The signatures by which the join finds ``s``."""
    batch = pa.RecordBatch.from_pydict({"kid": [1], "s": [s]})
    found = signature_batches([batch], 2, own, np.array(sorted(crowded), np.int32))
    return [sig for b in found for sig in b.column("sig").to_pylist()]


@settings(max_examples=1000, deadline=None)
@given(
    st.text("abcdeé ", max_size=40), st.lists(st.tuples(st.integers(0, 40), st.integers(0, 3)), max_size=2), st.integers(1, 4)
)
def test_close_strings_meet_in_the_join(a, edits, rounds):
    b = _edited(a, edits)
    if osa(a, b) <= 2:
        crowded = set()
        for _ in range(rounds):
            shared = set(_signed(a, crowded, True)) & set(_signed(b, crowded, False))
            assert shared
            crowded |= shared


def test_the_join_shuffles_few_rows_for_each_string():
    """Also for a fighter with very many bouts, whose name is crowded however it is cut."""
    s = "Teodor Vashkin Bo Nussaste."
    assert len(_signed(s, set(), True)) == 3 and len(_signed(s, set(), False)) <= 15
    first, rest = _signed(s, set(), True)[0], _signed(s, {_signed(s, set(), True)[0]}, True)[0]
    assert len(_signed(s, {first, rest}, True)) == 7 and len(_signed(s, {first, rest}, False)) <= 30


@settings(max_examples=1000, deadline=None)
@given(
    st.text("abcdeé ", max_size=40), st.lists(st.tuples(st.integers(0, 40), st.integers(0, 3)), max_size=2), st.integers(1, 3)
)
def test_close_strings_meet_however_crowded_their_pieces(a, edits, rounds):
    b = _edited(a, edits)
    if osa(a, b) <= 2:
        crowded = set()
        for _ in range(rounds):
            shared = set(_met_by(a, crowded, True)) & set(_met_by(b, crowded, False))
            assert shared
            crowded |= shared


def test_crowded_names_take_few_rows():
    """A matchup of a fighter with very many bouts is found by pieces of the
    opponent's name; deleting characters from it would take 120 rows."""
    s = "Teodor Vashkin Bo Nussaste."
    first = _met_by(s, set(), True)[0]
    assert len(_met_by(s, {first}, True)) == 11 and len(_met_by(s, {first}, False)) <= 50


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_capped_osa(a, b, cap):
    d = osa(a, b)
    assert osa(a, b, cap) == (d if d <= cap else cap + 1)


def _names(n, seed):
    rnd = random.Random(seed)
    base = ["Ana Reyes", "Bo Lind", "Teodor Vashkin", "Zoë Persa", "Ivo Sasul", "Kian Nolvor"]
    out = []
    for _ in range(n):
        s = list(rnd.choice(base) + " " + rnd.choice(base))
        for _ in range(rnd.randint(0, 3)):
            op = rnd.randint(0, 3)
            i = rnd.randrange(len(s))
            if op == 0:
                s[i] = rnd.choice("aeioué ")
            elif op == 1 and len(s) > 1:
                del s[i]
            elif op == 2:
                s.insert(i, rnd.choice("xyz"))
            elif i + 1 < len(s):
                s[i], s[i + 1] = s[i + 1], s[i]
        out.append("".join(s))
    return out


def test_blocked_join_equals_all_pairs(spark):
    # Made-up matchup strings: shared names, typos, swaps, repeats.
    left = _names(120, 1) + ["Ana Reyes Bo Lind"] * 3
    right = _names(90, 2) + ["Ana Ryees Bo Lnid", "Bo Lind Ana Reyes"]
    ldf = spark.createDataFrame([(s,) for s in left], "l string")
    rdf = spark.createDataFrame([(s,) for s in right], "r string")
    for method, dist in (("osa", osa), ("lv", levenshtein_py)):
        got = matching_key_pairs(ldf, rdf, 2, method).collect()
        want = {(a, b, dist(a, b)) for a in set(left) for b in set(right) if dist(a, b) <= 2}
        assert {(r["l"], r["r"], r["distance"]) for r in got} == want


def test_crowds_are_matched_too(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "SHARE", 1)
    monkeypatch.setattr(fuzzy, "CROWD", 3)
    left, right = _names(120, 5), _names(90, 6)
    ldf, rdf = (spark.createDataFrame([(s,) for s in x], f"{c} string") for x, c in ((left, "l"), (right, "r")))
    got = {tuple(r) for r in matching_key_pairs(ldf, rdf, 2).select("l", "r", "distance").collect()}
    assert got == {(a, b, osa(a, b)) for a in left for b in right if osa(a, b) <= 2}


def test_few_signatures_for_each_string():
    """What is shuffled for a matchup of 27 characters, whose deletions are 379."""
    sigs, own = piece_hashes(["Teodor Vashkin Bo Nussaste."], 27)
    assert sigs.shape[1] <= 30 and own.sum() == 6


def test_cheaper_join_never_wrong(spark):
    left = _names(150, 3)
    right = _names(150, 4)
    ldf = spark.createDataFrame([(s,) for s in left], "l string")
    rdf = spark.createDataFrame([(s,) for s in right], "r string")
    exact = {(r["l"], r["r"], r["distance"]) for r in matching_key_pairs(ldf, rdf, 2).collect()}
    cheap = {(r["l"], r["r"], r["distance"]) for r in matching_key_pairs(ldf, rdf, 2, exact=False).collect()}
    # Every returned pair is exact, and every pair within Levenshtein
    # distance 2 is returned; only pairs needing a swap plus another edit
    # (OSA 2, Levenshtein 3 or 4) may be missed.
    assert cheap <= exact
    assert {p for p in exact if levenshtein_py(p[0], p[1]) <= 2} <= cheap


def _pairs_and_odds(spark):
    pairs = spark.createDataFrame(
        [
            (1, "2020-01-01", "Ana Reyes", "Bo Lind"),  # no match at all
            (2, "2020-02-01", "Cy Moss", "Di Vale"),  # one match on the date
            (3, "2020-03-01", "Ed Fox", "Fa Hill"),  # on the date and on another
            (4, "2020-04-01", "Gu Ray", "Ha Sims"),  # only on other dates
            (5, "2020-05-01", "Io Tan", "Ju Wex"),  # a dateless match
            (6, "2021-05-01", "Io Tan", "Ju Wex"),  # rematch: dateless match again
            (7, "2020-07-01", "Ka Lo", "Le Mu"),  # on the date plus a dateless one
        ],
        "fight_pk long, date string, fighter_a string, fighter_b string",
    ).withColumn("date", F.to_date("date")).withColumn("fight", F.concat_ws(" ", "fighter_a", "fighter_b"))
    lines = spark.createDataFrame(
        [
            ("C", "Cy Moss", 100, "Di Vale", -120, "2020-02-01"),
            ("C", "Ed Fox", 110, "Fa Hill", -130, "2020-03-01"),
            ("C", "Ed Fox", 111, "Fa Hill", -131, "2019-03-01"),
            ("C", "Gu Ray", 120, "Ha Sims", -140, "2019-04-01"),
            ("C", "Io Tan", 130, "Ju Wex", -150, None),
            ("C", "Ka Lo", 140, "Le Mu", -160, "2020-07-01"),
            ("C", "Ka Lo", 141, "Le Mu", -161, None),
        ],
        "card string, fighter_a string, fighter_a_odds int, fighter_b string, fighter_b_odds int, date string",
    ).withColumn("date", F.to_date("date"))
    return pairs, lines


def test_bout_odds_filters_dates_after_the_join(spark):
    pairs, lines = _pairs_and_odds(spark)
    matched = odds.fuzzy_matchup_pairs(pairs, lines)
    got = bag(odds.bout_odds(pairs, matched).collect(), ["fight_pk", "fighter_a_ml"])
    assert got == bag(
        [
            {"fight_pk": 1, "fighter_a_ml": None},
            {"fight_pk": 2, "fighter_a_ml": 100},
            {"fight_pk": 3, "fighter_a_ml": 110},
            {"fight_pk": 5, "fighter_a_ml": 130},
            {"fight_pk": 6, "fighter_a_ml": 130},
            {"fight_pk": 7, "fighter_a_ml": 140},
            {"fight_pk": 7, "fighter_a_ml": 141},
        ],
        ["fight_pk", "fighter_a_ml"],
    )
    closest = {r["fight_pk"]: r["fighter_a_ml"] for r in odds.bout_odds_closest(pairs, matched).collect()}
    assert closest == {1: None, 2: 100, 3: 110, 4: None, 5: None, 6: None, 7: 140}


def test_no_all_pairs_plan(spark):
    pairs, lines = _pairs_and_odds(spark)
    plan = odds.fuzzy_matchup_pairs(pairs, lines)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_long_strings_match(spark):
    """Strings of any length are compared, not only copies."""
    rng = random.Random(1)
    long = "".join(rng.choice("abcdefgh ") for _ in range(4100))
    other = long[:2000] + "x" + long[2001:]
    left = spark.createDataFrame([(long,)], "l string")
    right = spark.createDataFrame([(other,), (other[::-1],)], "r string")
    found = matching_key_pairs(left, right, max_dist=1, method="lv").collect()
    assert [(r.r == other, r.distance) for r in found] == [(True, 1)]


def test_left_join_keeps_rows_without_a_match(spark):
    left = spark.createDataFrame([(1, "Ana Reyes"), (2, "Nobody"), (3, None)], "i int, a string")
    right = spark.createDataFrame([("Ana Reyse", 10)], "b string, j int")
    found = {(r.i, r.j) for r in fuzzy_left_join(left, right, "a", "b").collect()}
    assert found == {(1, 10), (2, None), (3, None)}


def test_names_matched_with_themselves_come_once(spark):
    names = sorted(set(_names(80, 7)))
    l, r = (spark.createDataFrame([(s,) for s in names], f"{c} string") for c in "lr")
    for dist in (1, 2):
        got = [frozenset((x.l, x.r)) for x in matching_key_pairs(l, r, dist, once=True).filter("l != r").collect()]
        want = {frozenset((a, b)) for a in names for b in names if a != b and osa(a, b) <= dist}
        assert set(got) == want and len(got) == len(want)
