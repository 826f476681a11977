"""Odds pages, name clusters, CSV round trip and the win model."""

import math
import os

from cornerman.functions.distance import osa
from cornerman.plans import clusters, history, refresh
from cornerman.sources import tables
from cornerman.sources.tables import read_table

import pages as P

ODDS = "https://oddsarchive.test"


def _profile(rows):
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return (
        '<html><body><div class="flex-section"><div id="team-stats-container">'
        "<table><thead><tr><th>Matchup</th><th>Open</th><th>Closing range</th><th>Movement</th></tr></thead>"
        f"<tbody>{body}</tbody></table></div></div></body></html>"
    )


def _odds_fetches():
    # Made-up fighters and odds.
    search = (
        '<html><body><div id="page-content"><table>'
        '<tr><td><a href="/fighters/Zoe-Persa-1">Zoë Persa</a></td></tr>'
        '<tr><td><a href="/fighters/Zoe-Persa-2"> Zoë Persa </a></td></tr>'
        '<tr><td><a href="/fighters/Zoe-Pers-3">Zoë Pers</a></td></tr>'
        '</table><a href="/help">Help</a></div></body></html>'
    )
    good = _profile([
        ["Card 9 Nov 12th 2022", "", "", ""], ["Zoë Persa", "+140", " +150 ", "▲"], ["Ivo Sasul", "-160", "-170", "▼"],
        ["Future Events", "", "", ""], ["Zoë Persa", "-110", "-120", ""], ["Kian Nolvor", "+100", "+105", ""],
    ])
    short = _profile([["Card 1 Jan 2nd 2020", "", "", ""], ["A", "+1", "+2", ""], ["B", "-1", "-2", ""], ["C", "", "", ""]])
    return [
        (1, f"{ODDS}/search?query=Zo%C3%AB+Persa", 0, 200, search),
        (2, f"{ODDS}/fighters/Zoe-Persa-1", 1, 200, good),
        (3, f"{ODDS}/fighters/Zoe-Persa-2", 2, 200, short),
        (4, f"{ODDS}/search?query=Ivo+Sasul", 3, 500, "error"),
        (5, f"{ODDS}/fighters/Zoe-Pers-3", 4, 200, "<html><body>gone</body></html>"),
    ]


def test_profile_links_and_odds_history(spark):
    crawl = P.crawl_table(spark, _odds_fetches())
    links = sorted(tuple(r) for r in refresh.profile_links(crawl).collect())
    assert links == [("Zoë Persa", f"{ODDS}/fighters/Zoe-Persa-1"), ("Zoë Persa", f"{ODDS}/fighters/Zoe-Persa-2")]
    lines = refresh.odds_history(refresh._parsed_profiles(crawl)).collect()
    got = sorted((r["card"], r["fighter_a"], r["fighter_a_odds"], r["fighter_b"], r["fighter_b_odds"]) for r in lines)
    assert got == [
        ("Card 9 Nov 12th 2022", "Zoë Persa", "+150", "Ivo Sasul", "-170"),
        ("Future Events", "Zoë Persa", "-120", "Kian Nolvor", "+105"),
    ]
    rejects = {r["url"]: r["reason"] for r in refresh.odds_page_rejects(crawl).collect()}
    assert rejects == {
        f"{ODDS}/fighters/Zoe-Persa-2": "row_count",
        f"{ODDS}/search?query=Ivo+Sasul": "http_error",
        f"{ODDS}/fighters/Zoe-Pers-3": "no_table",
    }


def test_merge_keeps_every_line_and_is_idempotent(spark):
    crawl = P.crawl_table(spark, _odds_fetches())
    stored = spark.createDataFrame(
        [("Card 9 Nov 12th 2022", "Zoë Persa", "+150", "Ivo Sasul", "-170"), (None, "X", None, "Y", None), (None, "X", None, "Y", None)],
        "card string, fighter_a string, fighter_a_odds string, fighter_b string, fighter_b_odds string",
    )
    lines = refresh.odds_history(refresh._parsed_profiles(crawl))
    once = refresh.merge_odds_history(stored, lines)
    twice = refresh.merge_odds_history(once, lines)
    assert once.count() == 3
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_name_clusters_match_brute_force(spark):
    # Made-up spellings: chains of single edits, case and accent variants.
    names = ["Ana Reyes", "Ana Reyez", "Ana Reyzz", "Bo Lind", "bo Lind", "Bo Lnid", "Zoë Persa",
             "Zoe Persa", "Kian Nolvor", "Kian  Nolvor", "Ivo", "Iva", "Eva"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: (r["cluster"], r["size"]) for r in clusters.name_clusters(df).collect()}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in names:
        for b in names:
            if a < b and osa(a, b) <= 1:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in names:
        comps.setdefault(find(n), []).append(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    assert got == want


def test_csv_round_trip_loses_nothing(spark, data_root, scratch):
    hist = read_table(spark, os.path.join(data_root, "odd"), "bout_history")
    back = history.history_csv_roundtrip(spark, hist, os.path.join(scratch, "csv"))
    assert back.schema == hist.schema
    assert back.exceptAll(hist).count() == 0 and hist.exceptAll(back).count() == 0
    again = history.history_csv_roundtrip(spark, back, os.path.join(scratch, "csv2"))
    assert again.exceptAll(back).count() == 0


def test_csv_export_is_cut_into_files(spark, scratch, monkeypatch):
    """A file is read by one task, so none may grow with the table."""
    monkeypatch.setattr(tables, "CSV_ROWS", 2)
    path = os.path.join(scratch, "cut-csv")
    tables.write_csv_table(spark.range(5).coalesce(1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    assert sorted(r.id for r in tables.read_csv_table(spark, path, "id long").collect()) == list(range(5))


def test_odds_history_versions(spark, scratch):
    crawl = P.crawl_table(spark, _odds_fetches())
    lines = refresh.odds_history(refresh._parsed_profiles(crawl))
    root = os.path.join(scratch, "odds_history")
    empty = spark.createDataFrame([], "card string, fighter_a string, fighter_a_odds string, fighter_b string, fighter_b_odds string")
    refresh.write_odds_history_version(empty, root)
    assert refresh.read_odds_history(spark, root).count() == 0
    merged = refresh.merge_odds_history(refresh.read_odds_history(spark, root), lines)
    refresh.write_odds_history_version(merged, root)
    assert refresh.read_odds_history(spark, root).count() == 2
    again = refresh.merge_odds_history(refresh.read_odds_history(spark, root), lines)
    assert again.count() == 2
