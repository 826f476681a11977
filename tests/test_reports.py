"""Worked examples for the odds reports, link lists and the odds refresh.

All bouts, odds and pages are made up for the tests.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

import pages as P
from helpers import bout, history_rows
from test_odds_pages_and_reports import ODDS, _odds_fetches

from cornerman.functions import columns as C
from cornerman.plans import extract, history, odds, refresh

D1, D2, D3 = dt.date(2021, 5, 1), dt.date(2021, 5, 2), dt.date(2022, 5, 7)


def _pairs(spark):
    rows = [(1, D1, "Ana", "Bo"), (2, D1, "Cy", "Di"), (3, D3, "Ed", "Flo"), (4, None, "Gus", "Hal"), (5, D3, "Ida", "Jo")]
    return spark.createDataFrame(rows, "fight_pk long, date date, fighter_a string, fighter_b string")


def _matched(spark):
    """Bout 1 has a line on its date and one a day later, 2 only a later
    one, 3 one on its date; 4 has no date and 5 no line."""
    rows = [(1, D1, -200, 150, 0), (1, D2, -210, 160, 1), (2, D2, 100, -120, 0), (3, D3, 300, -400, 2), (4, D3, 110, -130, 0)]
    return spark.createDataFrame(rows, "fight_pk long, ml_date date, fighter_a_ml int, fighter_b_ml int, distance int")


def _bouts(spark):
    rows = [(1, D1, "W"), (2, D1, "L"), (3, D3, "W"), (4, None, "W"), (5, D3, "D")]
    return spark.createDataFrame(rows, "fight_pk long, date date, fighter_1_res string")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_date_mismatches_and_coverage(spark):
    pairs, matched = _pairs(spark), _matched(spark)
    assert _rows(odds.odds_date_mismatches(pairs, matched)) == [(1, D1, D2, 1, 1, True), (2, D1, D2, 1, 0, False)]
    assert _rows(odds.odds_coverage(pairs, odds.bout_odds(pairs, matched))) == [(2021, 2, 1, 0, 1), (2022, 2, 1, 1, 0)]


def test_calibration_and_upsets(spark):
    priced = odds.bout_odds(_pairs(spark), _matched(spark))
    # -200 and +150 imply 2/3 and 2/5; +300 and -400 imply 1/4 and 4/5.
    got = {r["bucket"]: (r["n"], round(r["mean_p"], 6), r["win_rate"]) for r in odds.odds_calibration(priced, _bouts(spark)).collect()}
    assert got == {0.6: (1, 0.625, 1.0), 0.2: (1, round(0.25 / 1.05, 6), 1.0)}
    assert _rows(odds.upset_rate_by_year(priced, _bouts(spark))) == [(2021, 1, 0, 0.0), (2022, 1, 1, 1.0)]


def test_unmatched_odds_keep_repeats(spark):
    lines = [("Card", "Ana Reyes", -200, "Bo Lind", 150, D1), ("Card", "Ana Reyez", -200, "Bo Lind", 150, D1)]
    lines += [("Card", "Nobody Here", 100, "Bo Lind", -110, D1)] * 2
    table = spark.createDataFrame(lines, "card string, fighter_a string, fighter_a_odds int, fighter_b string, fighter_b_odds int, date date")
    bouts = spark.createDataFrame([("Ana Reyes", "Bo Lind")], "a string, b string").select(C.matchup_key("a", "b").alias("fight"))
    assert [tuple(r) for r in odds.unmatched_odds(table, bouts).collect()] == [lines[2]] * 2


def test_strike_quantiles(spark):
    rows = [("Lightweight", k) for k in range(1, 101)] + [("Flyweight", 7), ("Flyweight", None)]
    table = spark.createDataFrame(rows, "weight_class string, sig_strike_landed int")
    assert _rows(history.strike_quantiles_approx(table)) == [("Flyweight", 1, 7, 7, 7, 7), ("Lightweight", 100, 25, 50, 75, 90)]


def test_links_still_to_fetch(spark):
    crawl = P.crawl_table(spark, [*P.refresh_fetches()[:5], (7, P.BOUT_Y, 50, 500, "error")])
    links = extract.bout_links(extract.parsed_cards(crawl))
    got = _rows(extract.unresolved_links(crawl, extract.card_links(crawl), links))
    assert got == [(P.CARD_OLD, "card"), (P.CARD_LATER, "card"), (P.BOUT_Y, "bout")]


def test_page_links_in_document_order(spark):
    page = '<p><a href="/b"> Two\n  words </a><a name="x">none</a><a href="/a"></a></p>'
    got = _rows(extract.page_links(P.crawl_table(spark, [(1, "u", 0, 200, page)])))
    assert got == [(1, "u", 0, "/b", "Two words"), (1, "u", 1, "/a", "")]


def test_odds_refresh_records_failures_and_adds_nothing_twice(spark, scratch):
    # Search pages are stored under the address that the refresh asks for.
    fetches = [(i, url.replace("%C3%AB", "ë"), *rest) for i, url, *rest in _odds_fetches()]
    crawl = P.crawl_table(spark, fetches)
    stored = history_rows(spark, [
        bout("f1", "November 12, 2022", "Zoë Persa", "Ivo Sasul"), bout("f0", "January 02, 2020", "Old One", "Old Two"),
    ])
    root, failed = os.path.join(scratch, "odds"), os.path.join(scratch, "failures")
    refresh.write_odds_history_version(
        spark.createDataFrame([], "card string, fighter_a string, fighter_a_odds string, fighter_b string, fighter_b_odds string"), root
    )
    want = [
        ("Ivo Sasul", f"{ODDS}/search?query=Ivo+Sasul", "no_profile"),
        ("Zoë Persa", f"{ODDS}/fighters/Zoe-Persa-2", "row_count"),
    ]
    for run in ("first", "second"):
        got = refresh.run_odds_refresh(spark, crawl, stored, root, failed, run)
        assert _rows(got.select("fighter", "url", "reason")) == want
        assert refresh.read_odds_history(spark, root).count() == 2
    assert _rows(spark.read.parquet(failed).groupBy("run").agg(F.count("url"))) == [("first", 2), ("second", 2)]


def test_only_repeated_bouts_are_compared_whole(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x"), (None, 1, None), (None, None, None)]
    found = history.history_duplicates(spark.createDataFrame(rows, "fights string, batch_id long, method string"))
    assert set(map(tuple, found.collect())) == {("a", 3, 2, 2), (None, 2, 2, 1)}
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
