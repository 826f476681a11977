"""Page extraction and the incremental refresh on made-up pages."""

import os
import tracemalloc

import pandas as pd
from pyspark.sql import functions as F

from cornerman.plans import extract, refresh
from cornerman.sources import html
from cornerman.sources.html import _page_record, parse_html, pick, select, table_rows
from cornerman.sources.schemas import BOUT_HISTORY_COLUMNS
from cornerman.plans import extract as X

import pages as P
from helpers import bout, history_rows


def test_few_parsed_pages_are_held_at_once(monkeypatch):
    parsed = []
    real = html._page_record
    monkeypatch.setattr(html, "_page_record", lambda *a: parsed.append(1) or real(*a))
    batch = pd.DataFrame({"page_id": range(300), "html": ["<ul><li>a<li>b</ul>"] * 300})
    parts = html._parse_batches([batch], ["page_id"], {"items": "li:first-child"}, {})
    first = next(parts)
    assert len(parsed) == len(first) == html.PAGES < 300
    rest = pd.concat([first, *parts])
    assert list(rest["page_id"]) == list(range(300))
    assert all([n["text"] for n in items] == ["a"] for items in rest["items"])


def test_parser_reads_like_a_browser():
    html = (
        "<div id='page-content'><p>one<p>two &amp; <b>three</b>"
        "<ul><li>a<li class='x y'>b</ul>"
        "<table><tr><th>h1<th>h2<tr><td> 1 <td>2<td>3</table>"
        "<a href='/p?a=1&amp;b=2'>link</a></div>"
    )
    root = parse_html(html)
    assert [n.text() for n in select(root, "p")] == ["one", "two & three"]
    assert [n.text() for n in select(root, "li.y")] == ["b"]
    assert [n.text() for n in select(root, "li:first-child")] == ["a"]
    assert [n.attrs["href"] for n in select(root, "#page-content a")] == ["/p?a=1&b=2"]
    rows, width = table_rows(select(root, "table")[0])
    assert width == 3 and rows == [["1", "2", "3"]]


def test_card_and_bout_extraction(spark):
    crawl = P.crawl_table(spark, P.refresh_fetches())
    cards = extract.card_links(crawl).orderBy("pos").collect()
    assert [r["card_url"] for r in cards] == [P.CARD_NEW, P.CARD_OLD, P.CARD_LATER]
    assert all(r["page_id"] == 3 for r in cards)
    parsed_cards = extract.parsed_cards(crawl)
    assert [tuple(r) for r in extract.card_dates(parsed_cards).collect()] == [(P.CARD_NEW, "April 08, 2023")]
    links = extract.bout_links(parsed_cards).orderBy("pos").collect()
    assert [r["bout_url"] for r in links] == [P.BOUT_X, P.BOUT_X, P.BOUT_Y]
    parsed = extract.parse_bout_pages(crawl)
    summary = {r["url"]: r for r in extract.bout_summary(parsed).collect()}
    assert list(summary) == [P.BOUT_X]
    x = summary[P.BOUT_X]
    assert (x["fighter_1_fighter"], x["fighter_2_fighter"]) == ("Ana Reyes", "Bo Lind")
    assert (x["fighter_1_sig_strike_landed"], x["fighter_1_sig_strike_attempts"]) == (12, 30)
    assert x["fighter_1_sig_strike_percent"] == 0.01 * 40
    assert x["fighter_2_td_landed"] is None and x["fighter_2_td_percent"] is None
    assert x["fighter_1_pass"] == 2 and x["fighter_1_rev"] is None
    assert (x["method"], x["round_finished"], x["time"]) == ("KO/TKO", 2, "4:20")
    assert (x["time_format"], x["referee"]) == ("3 Rnd (5-5-5)", "Pat Vale")
    assert (x["fighter_1_res"], x["fighter_2_res"], x["weight_class"]) == ("W", "L", "Lightweight Bout")
    details = {r["url"]: r for r in extract.bout_details(parsed).collect()}
    assert details[P.BOUT_Y]["referee"] == "Pat Vale"
    rejects = {r["bout_url"]: r["reason"] for r in extract.extraction_rejects(crawl, extract.bout_links(parsed_cards), extract.bout_summary(parsed)).collect()}
    assert rejects == {P.BOUT_Y: "no_table"}


def test_more_pages_are_parsed_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(extract, "PAGES_IN_TASK", 3)
    html = P.bout_page("Ana Reyes", "Bo Lind")
    crawl = P.crawl_table(spark, [(i, f"{P.BOUT_X}{i}", 0, 200, html) for i in range(60)])
    tasks = extract.parse_bout_pages(crawl).select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert sum(r["count"] for r in tasks) == 60
    # Twenty partitions, of which dealing by hash may leave a few empty.
    assert len(tasks) > 12 > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_no_contest_and_rounds(spark):
    rnd = [("A", "B"), ("0", "0"), ("5 of 9", "1 of 2"), ("55%", "50%"), ("7 of 12", "2 of 4"),
           ("0 of 0", "0 of 1"), ("---", "0%"), ("0", "0"), ("1", "0"), ("0:10", "0:00")]
    html = P.bout_page("A", "B", result="NC", rounds=[rnd, rnd])
    crawl = P.crawl_table(spark, [(1, P.BOUT_X, 0, 200, html)])
    parsed = extract.parse_bout_pages(crawl)
    out = extract.bout_outcome(parsed).collect()[0]
    assert (out["fighter_1_res"], out["fighter_2_res"]) == ("N", "D")
    rounds = extract.round_stats(parsed).orderBy("round").collect()
    assert [r["round"] for r in rounds] == [1, 2]
    assert rounds[0]["fighter_1_sig_strike_landed"] == 5 and rounds[0]["method"] == "KO/TKO"
    mism = extract.round_total_mismatches(extract.bout_totals(parsed), extract.round_stats(parsed))
    got = {r["stat_column"]: (r["total"], r["round_sum"]) for r in mism.collect()}
    assert got["fighter_1_sig_strike_landed"] == (12, 10)


def _stored_history(spark):
    return history_rows(spark, [bout(f"{P.SITE}/fight-details/old", "January 02, 2020", "P", "Q",
                                     batch=3) | {"cards": P.CARD_OLD}])


def test_refresh_stores_good_bouts_and_rejects_the_rest(spark):
    crawl = P.crawl_table(spark, P.refresh_fetches())
    result = refresh.refresh_bouts(crawl, _stored_history(spark))
    rows = result.rows.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["cards"], r["fights"], r["date"]) == (P.CARD_NEW, P.BOUT_X, "April 08, 2023")
    assert (r["batch_id"], r["card_pos"], r["bout_pos"]) == (4, 0, 0)
    assert result.rows.columns == BOUT_HISTORY_COLUMNS
    audit = refresh.audit_row(spark, result, result.rows).collect()[0]
    assert (audit["n_links"], audit["n_stored"], audit["n_rejected"]) == (3, 1, 1)


def test_refresh_rerun_adds_nothing(spark, scratch):
    crawl = P.crawl_table(spark, P.refresh_fetches())
    hist = os.path.join(scratch, "history")
    _stored_history(spark).write.partitionBy("batch_id").parquet(hist)
    a1 = refresh.run_bout_refresh(spark, crawl, hist, os.path.join(scratch, "rej"), os.path.join(scratch, "audit")).collect()[0]
    assert (a1["n_links"], a1["n_stored"], a1["n_rejected"]) == (3, 1, 1)
    a2 = refresh.run_bout_refresh(spark, crawl, hist, os.path.join(scratch, "rej"), os.path.join(scratch, "audit")).collect()[0]
    assert (a2["n_links"], a2["n_stored"], a2["n_rejected"]) == (0, 0, 0)
    assert spark.read.parquet(hist).count() == 2
    assert spark.read.parquet(os.path.join(scratch, "audit")).count() == 2


def test_rejects_and_audit_rows_of_every_run_stay(spark, scratch):
    crawl = P.crawl_table(spark, P.refresh_fetches())
    hist, rejects, audit = (os.path.join(scratch, x) for x in ("history", "rejects", "audit"))
    _stored_history(spark).write.partitionBy("batch_id").parquet(hist)
    unstored = os.path.join(scratch, "copy")
    _stored_history(spark).write.partitionBy("batch_id").parquet(unstored)
    # A run that stopped before it stored its batch is repeated under the same number.
    refresh.run_bout_refresh(spark, crawl, unstored, rejects, audit)
    refresh.run_bout_refresh(spark, crawl, hist, rejects, audit)
    refresh.run_bout_refresh(spark, crawl, hist, rejects, audit)
    assert [(r.bout_url, r.run) for r in spark.read.parquet(rejects).collect()] == [(P.BOUT_Y, "batch-4")]
    assert sorted(r.n_stored for r in spark.read.parquet(audit).collect()) == [0, 1]


def test_padding_is_no_cell_and_stray_end_tags_close_nothing(spark):
    header = "<tr>" + "<th>h</th>" * 10 + "</tr>"
    empty = f"<table>{header}<tr><td>No data yet</td></tr></table>"
    crawl = P.crawl_table(spark, [(1, P.BOUT_X, 0, 200, empty)])
    assert X.bout_totals(X.parse_bout_pages(crawl)).count() == 0
    stray = "<div><table><tr><td>a</div></td><td>b</span></td></tr><tr><td>c</td><td>d</td></tr></table></div>"
    crawl = P.crawl_table(spark, [(1, P.BOUT_X, 0, 200, stray)])
    rows = X.page_table_rows(X.latest_pages(crawl)).orderBy("row_no").collect()
    assert [r.cells for r in rows] == [["a", "b"], ["c", "d"]]


def test_picked_elements_are_those_of_the_whole_page():
    html = "<div id=x><p>a<a href=1>b<i>c</i></a><p><i>d</i><a class='k l'>e<table><tr><td><a>f</table></div><a>g"
    for selector in ("a", "a.k", "#x p i", "i:first-child", "p a:first-child", "table", "#x"):
        want = [(n.tag, n.attrs, n.text()) for n in select(parse_html(html), selector)]
        assert [(n.tag, n.attrs, n.text()) for n in pick(html, {selector, "a"})[selector]] == want


def test_long_pages_are_not_held_whole():
    """An index page lists every card in a row of its own."""
    row = "<tr><td><i><a href='/c'>Card</a> <span>June 1</span></i></td><td> Town </td><td><b>x</b> <b>y</b></td></tr>"
    html = "<table>" + row * 5000 + "</table>"
    tracemalloc.start()
    assert len(_page_record(html, {"links": "a"}, {})["links"]) == 5000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(html)
