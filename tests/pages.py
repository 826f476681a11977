"""Builders for small made-up site pages used by the tests.

All names, URLs and figures here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cornerman.sources.schemas import CRAWL_PAGES, INDEX_URL

SITE = "http://fightstats.test"


def index_page(cards: list[str]) -> str:
    rows = "".join(
        f'<tr><td><i><a href="{c}" class="b-link b-link_style_black">\n Card {i}\n</a></i></td></tr>'
        for i, c in enumerate(cards)
    )
    # An anchor inside a comment and one inside a script never count.
    return (
        "<html><body><!-- <a class='b-link_style_black' href='/commented'>x</a> -->"
        "<script>var s = '<a class=\"b-link_style_black\" href=\"/scripted\">';</script>"
        f"<table><tbody>{rows}</tbody></table></body></html>"
    )


def card_page(date: str, bouts: list[str]) -> str:
    rows = "".join(
        f'<tr><td><p><a href="{b}">view</a></p></td>'
        f'<td><p><a href="{SITE}/fighter-details/f{i}">Someone</a></p></td></tr>'
        for i, b in enumerate(bouts)
    )
    return (
        '<html><body><ul class="b-list__box-list">'
        f'<li class="b-list__box-list-item">\n  <i>Date:</i>\n   {date}\n </li>'
        '<li class="b-list__box-list-item"><i>Location:</i> Nowhere</li></ul>'
        f"<table><tbody>{rows}</tbody></table></body></html>"
    )


def _cell(a, b):
    return f'<td class="c">\n  <p class="t">\n    {a}\n  </p>\n  <p class="t">\n    {b}\n  </p>\n</td>'


def bout_page(f1, f2, result="W", title="Lightweight Bout", rounds=None, totals=True) -> str:
    head = "".join(f"<th>{h}</th>" for h in ["Fighter", "KD", "Sig", "Sig %", "Tot", "Td", "Td %", "Sub", "Rev.", "Ctrl"])
    tot = [(f1, f2), ("1", "0"), ("12 of 30", "5 of 9"), ("40%", "55%"), ("20 of 41", "7 of 12"),
           ("1 of 2", "---"), ("50%", "---"), ("0", "1"), ("2", "0"), ("1:23", "0:04")]
    body = "".join(_cell(a, b) for a, b in tot)
    tables = ""
    if totals:
        tables = f"<table><thead><tr>{head}</tr></thead><tbody><tr>{body}</tr></tbody></table>"
        if rounds:
            rrows = ""
            for r in rounds:
                rrows += "<tr>" + "".join(_cell(a, b) for a, b in r) + "</tr>"
            tables += f"<table><thead><tr>{head}</tr></thead><tbody>{rrows}</tbody></table>"
    else:
        tables = "<p>Statistics are not yet available</p>"
    return (
        '<html><body><div class="b-fight-details__persons">'
        f'<i>{result}</i><h3>{f1}</h3><i>x</i><h3>{f2}</h3></div>'
        f'<i class="b-fight-details__fight-title">\n  {title}\n</i>'
        '<div><p class="b-fight-details__text">'
        '<i class="item"><i class="label">Method:</i>\n <i>KO/TKO</i></i>'
        '<i class="item"><i class="label">Round:</i>\n 2\n</i>'
        '<i class="item"><i class="label">Time:</i>\n 4:20\n</i>'
        '<i class="item"><i class="label">Time format:</i>\n 3 Rnd (5-5-5)\n</i>'
        '<i class="item"><i class="label">Referee:</i>\n <span>Pat Vale</span>\n</i>'
        "</p><p class=\"b-fight-details__text\"><i>Details:</i> stoppage</p></div>"
        f"{tables}</body></html>"
    )


def crawl_table(spark: SparkSession, fetches: list[tuple]) -> DataFrame:
    """fetches: (page_id, url, minutes after a fixed time, status, html)."""
    t0 = dt.datetime(2026, 1, 4, 12, 0, 0)
    rows = [(pid, url, t0 + dt.timedelta(minutes=m), st, html) for pid, url, m, st, html in fetches]
    return spark.createDataFrame(rows, CRAWL_PAGES)


CARD_NEW = f"{SITE}/event-details/aaaa000000000001"
CARD_OLD = f"{SITE}/event-details/aaaa000000000002"
CARD_LATER = f"{SITE}/event-details/aaaa000000000003"
BOUT_X = f"{SITE}/fight-details/bbbb000000000001"
BOUT_Y = f"{SITE}/fight-details/bbbb000000000002"


def refresh_fetches() -> list[tuple]:
    """A new card listing bouts x, x and y; y's page has no table."""
    return [
        (1, INDEX_URL, 0, 200, index_page([CARD_NEW, CARD_OLD])),  # older snapshot
        (2, INDEX_URL, 5, 503, "busy"),
        (3, INDEX_URL, 10, 200, index_page([CARD_NEW, CARD_OLD, CARD_LATER])),
        (4, CARD_NEW, 20, 200, card_page("April 08, 2023", [BOUT_X, BOUT_X, BOUT_Y])),
        (5, BOUT_X, 30, 200, bout_page("Ana Reyes", "Bo Lind", "W")),
        (6, BOUT_Y, 40, 200, bout_page("Cy Moss", "Di Vale", totals=False)),
    ]
