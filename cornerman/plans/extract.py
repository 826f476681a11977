"""Extraction jobs over the stored page fetches.

Each fetched URL is read once, at its latest successful fetch
(``latest_pages``), so a repeated fetch never doubles a result. Pages are
parsed on executors (``sources.html.parse_pages``); the parsed element texts
and table cells are then split, typed and paired with Spark expressions.
Filters on the URL run before parsing and reach the parquet scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.functions import columns as C
from cornerman.operators.ordinal import materialize, rank_within
from cornerman.operators.relational import unseen
from cornerman.operators.reshape import mirror_sides
from cornerman.session import shuffle_partitions
from cornerman.sources.html import parse_pages
from cornerman.sources.schemas import INDEX_URL, ODDS_SEARCH_PREFIX, SIDE_STAT_COLUMNS
from cornerman.sources.tables import read_table

#: Pages that one task parses, so that tasks stay short however many pages there are.
PAGES_IN_TASK = 500
KINDS = {
    "index": lambda u: u == INDEX_URL,
    "card": lambda u: u.contains("/event-details/"),
    "bout": lambda u: u.contains("/fight-details/"),
    "search": lambda u: u.startswith(ODDS_SEARCH_PREFIX),
    "profile": lambda u: u.contains("oddsarchive.test/fighters/"),
}


def latest_pages(crawl: DataFrame, kind: str | None = None, spread: bool = False) -> DataFrame:
    """Each URL's latest status-200 fetch (greatest fetched_at, then
    page_id), all columns. The winner is picked on narrow columns with a
    partially aggregated ``max``; only the winners' bodies are joined back
    by their unique page_id.

    With ``spread``, for parsing, the pages come evenly dealt over as many
    partitions as their number asks for, and at least the shuffle partitions (a
    stored table may be a few large splits). They are dealt by the join's own
    key, so that no body is shuffled twice."""
    ok = crawl.filter(F.col("status") == 200)
    if kind is not None:
        ok = ok.filter(KINDS[kind](F.col("url")))
    winners = ok.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("page_id")
    )
    if spread:
        parts = max(shuffle_partitions(crawl.sparkSession), math.ceil(winners.count() / PAGES_IN_TASK))
        ok = ok.repartition(parts, "page_id")
    return ok.join(winners.select("page_id"), "page_id", "left_semi").select(
        "page_id", "url", "fetched_at", "status", "html"
    )


def fetch_status(crawl: DataFrame) -> DataFrame:
    """Per URL: whether any fetch succeeded and the latest fetch's status."""
    return crawl.groupBy("url").agg(
        F.max((F.col("status") == 200).cast("int")).cast("boolean").alias("any_ok"),
        F.max(F.struct("fetched_at", "page_id", "status")).getField("status").alias("last_status"),
    )


def page_links(latest: DataFrame) -> DataFrame:
    """Every anchor with an href, in document order, with squished text."""
    parsed = parse_pages(latest, {"anchors": "a"})
    links = F.filter("anchors", lambda a: a["href"].isNotNull())
    return parsed.select("page_id", "url", F.posexplode(links).alias("pos", "a")).select(
        "page_id",
        "url",
        F.col("pos").cast("int").alias("pos"),
        F.col("a.href").alias("href"),
        C.squish(F.col("a.text")).alias("text"),
    )


def page_table_rows(latest: DataFrame) -> DataFrame:
    """Rows of every table (nested ones counted separately) as cell texts."""
    parsed = parse_pages(latest, tables={"tables": None})
    t = parsed.select("page_id", "url", F.explode("tables").alias("t"))
    return t.select(
        "page_id",
        "url",
        F.col("t.table_no").alias("table_no"),
        F.posexplode("t.rows").alias("row_no", "cells"),
    ).select("page_id", "url", "table_no", F.col("row_no").cast("int").alias("row_no"), "cells")


def card_links(crawl: DataFrame) -> DataFrame:
    """Card links (class b-link_style_black) on the index's latest page."""
    parsed = parse_pages(latest_pages(crawl, "index", spread=True), {"cards": "a.b-link_style_black"})
    return parsed.select("page_id", F.posexplode("cards").alias("pos", "a")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), F.col("a.href").alias("card_url")
    )


CARD_SELECTORS = {"date_items": "li.b-list__box-list-item:first-child", "anchors": "a"}


def parsed_cards(crawl: DataFrame) -> DataFrame:
    return parse_pages(latest_pages(crawl, "card", spread=True), CARD_SELECTORS)


def card_dates(parsed_cards: DataFrame) -> DataFrame:
    """The date text of each card page: the part after the first ':'."""
    items = parsed_cards.select(F.col("url").alias("card_url"), F.explode("date_items").alias("li"))
    piece = F.get(F.split(F.col("li.text"), ":"), 1)
    return items.select("card_url", C.clean_text(piece).alias("date_text"))


def bout_links(parsed_cards: DataFrame) -> DataFrame:
    """Links to bout pages on each card page, repeats kept."""
    links = F.filter("anchors", lambda a: a["href"].contains("fight-details"))
    return parsed_cards.select(
        F.col("url").alias("card_url"), F.posexplode(links).alias("pos", "a")
    ).select("card_url", F.col("pos").cast("int").alias("pos"), F.col("a.href").alias("bout_url"))


def ranked_bout_links(parsed_cards: DataFrame) -> DataFrame:
    """``(cards, fights, bout_pos)``: the distinct bout links of each card
    page in page order, numbered from 0 within the page itself."""
    urls = F.transform("anchors", lambda a: a["href"])
    urls = F.array_distinct(F.filter(urls, lambda u: u.contains("fight-details")))
    return parsed_cards.select(
        F.col("url").alias("cards"), F.posexplode(urls).alias("bout_pos", "fights")
    ).select("cards", "fights", F.col("bout_pos").cast("long"))


BOUT_SELECTORS = {
    "detail_items": ".b-fight-details__text:first-child i",
    "persons": ".b-fight-details__persons",
    "titles": ".b-fight-details__fight-title",
}

# Position of each statistic in a bout table row, as the site lays it out.
CELL_ORDER = [
    "fighter", "kd", "sig_strike", "sig_strike_percent", "strike", "td", "td_percent",
    "sub_attempts", "pass", "rev",
]


def parse_bout_pages(crawl: DataFrame) -> DataFrame:
    """One parse of every latest bout page: detail items, result line,
    title and all tables."""
    return parse_pages(latest_pages(crawl, "bout", spread=True), BOUT_SELECTORS, {"tables": None})


# A cell holds both sides, separated by the first stretch of white space
# that contains two spaces (the two values sit in separate paragraphs).
_TWO_SIDES = r"(?s)^(.*?)\s*? \s*? \s*(.*)$"


def _sides(cell: Column, newline: str) -> tuple[Column, Column]:
    split = cell.rlike(_TWO_SIDES)
    first = F.when(split, F.regexp_extract(cell, _TWO_SIDES, 1)).otherwise(cell)
    second = F.when(split, F.regexp_extract(cell, _TWO_SIDES, 2))

    def clean(x):
        return C.strip_ws(F.regexp_replace(x, "\n", newline))

    return clean(first), clean(second)


def stat_columns(cells: Column, newline: str = "", layout: Sequence[str] = CELL_ORDER) -> list[Column]:
    """The 26 typed per-side statistics from a row's cells. ``layout`` names
    the cells in order: those of ``CELL_ORDER`` in any order, and other names
    for cells to pass over. Statistics that it lacks are null."""
    side: dict[int, dict[str, Column]] = {1: {}, 2: {}}
    for i, name in enumerate(layout):
        s1, s2 = _sides(F.get(cells, i), newline)
        for s, v in ((1, s1), (2, s2)):
            if name == "fighter":
                side[s]["fighter"] = v
            elif name in ("sig_strike", "strike", "td"):
                landed, attempts = C.landed_attempts(v)
                side[s][f"{name}_landed"] = landed
                side[s][f"{name}_attempts"] = attempts
            elif name.endswith("percent"):
                side[s][name] = C.percent_fraction(v)
            else:
                side[s][name] = C.whole_number(v)
    return [
        side[s].get(c, F.lit(None).cast(t)).alias(f"fighter_{s}_{c}") for s in (1, 2) for c, t in SIDE_STAT_COLUMNS
    ]


def _table(n: int) -> Column:
    return F.get(F.filter("tables", lambda t: t["table_no"] == n), 0)


def _detail_pairs() -> Column:
    """The detail items as (label, value): newlines removed, split at the
    first ':', label snake-cased; items without a value are dropped."""
    texts = F.transform("detail_items", lambda i: C.strip_ws(F.regexp_replace(i["text"], "\n", "")))
    pairs = F.transform(
        F.filter(texts, lambda t: t.contains(":")),
        lambda t: F.struct(
            F.lower(
                F.regexp_replace(C.strip_ws(F.substring_index(t, ":", 1)), r"^(.*?)[\s/]", "$1_")
            ).alias("label"),
            C.strip_ws(F.regexp_extract(t, r"^[^:]*:(?s)(.*)$", 1)).alias("value"),
        ),
    )
    return F.filter(pairs, lambda p: p["value"] != "")


def _detail(label: str) -> Column:
    found = F.filter("_details", lambda p: p["label"] == label)
    return F.get(found, 0).getField("value")


def details_columns() -> list[Column]:
    """Needs ``_details`` (from ``_detail_pairs``) in the input."""
    return [
        _detail("method").alias("method"),
        C.whole_number(_detail("round")).alias("round_finished"),
        _detail("time").alias("time"),
        _detail("time_format").alias("time_format"),
        _detail("referee").alias("referee"),
    ]


def outcome_columns() -> list[Column]:
    """Needs ``_persons`` and ``_title`` in the input."""
    res1 = F.regexp_substr(F.col("_persons"), F.lit(r"\p{Lu}"))
    return [
        res1.alias("fighter_1_res"),
        C.opposite_result(res1).alias("fighter_2_res"),
        C.strip_ws(F.regexp_replace(F.col("_title"), "\n", "")).alias("weight_class"),
    ]


def _prepared(parsed: DataFrame, *more: Column) -> DataFrame:
    """Pull the pieces each bout job needs out of the parsed arrays once, so
    the many output columns do not repeat the array lookups."""
    # Rows are padded with nulls to the table's width; only real cells count.
    full = lambda r: F.size(F.array_compact(r)) >= 10
    totals = F.get(F.filter(_table(1).getField("rows"), full), 0)
    rounds = F.filter(_table(2).getField("rows"), full)
    return parsed.select(
        "url",
        totals.alias("_row"),
        _table(1).getField("header").alias("_header"),
        rounds.alias("_rounds"),
        _detail_pairs().alias("_details"),
        F.get("persons", 0).getField("text").alias("_persons"),
        F.get("titles", 0).getField("text").alias("_title"),
        *more,
    )


def bout_totals(parsed: DataFrame, layout: Sequence[str] = CELL_ORDER) -> DataFrame:
    """Both fighters' totals; ``layout`` as in ``stat_columns``."""
    prep = _prepared(parsed).filter(F.col("_row").isNotNull())
    return prep.select("url", *stat_columns(F.col("_row"), layout=layout))


def bout_control(parsed: DataFrame) -> DataFrame:
    """Each side's guard passes, reversals and seconds in control, found by
    the header of their column: the site has changed what its last columns
    hold. A column that the table lacks, or other text, gives null."""
    prep = _prepared(parsed).filter(F.col("_row").isNotNull())
    prep = prep.withColumn("_header", F.transform("_header", F.lower))

    def under(header: str) -> tuple[Column, Column]:
        place = F.array_position("_header", header)
        return _sides(F.when(place > 0, F.get("_row", (place - 1).cast("int"))), "")

    def seconds(clock: Column) -> Column:
        minutes, rest = F.split_part(clock, F.lit(":"), F.lit(1)), F.split_part(clock, F.lit(":"), F.lit(2))
        return F.when(
            clock.rlike("^[0-9]+:[0-5][0-9]$"), (minutes.try_cast("long") * 60 + rest.try_cast("long")).try_cast("int")
        )

    def typed(header: str, read) -> tuple[Column, Column]:
        first, second = under(header)
        return read(first), read(second)

    return mirror_sides(prep, ["url"], {
        "fighter": _sides(F.get("_row", 0), ""),
        "passes": typed("pass", C.whole_number),
        "reversals": typed("rev.", C.whole_number),
        "control_seconds": typed("ctrl", seconds),
    })


def bout_details(parsed: DataFrame) -> DataFrame:
    return _prepared(parsed).select("url", *details_columns())


def bout_outcome(parsed: DataFrame) -> DataFrame:
    return _prepared(parsed).select("url", *outcome_columns())


def bout_results(parsed: DataFrame, **more: Column) -> DataFrame:
    """Both sides' results of each bout page with a usable first table, with
    ``more`` columns taken from the parsed page."""
    prep = _prepared(parsed, *[c.alias(name) for name, c in more.items()]).filter(F.col("_row").isNotNull())
    return prep.select("url", *outcome_columns()[:2], *more)


def bout_summary(parsed: DataFrame, layout: Sequence[str] = CELL_ORDER) -> DataFrame:
    """Totals, details and outcome of each bout page with a usable first
    table, side by side (one parse, so no join)."""
    prep = _prepared(parsed).filter(F.col("_row").isNotNull())
    return prep.select("url", *stat_columns(F.col("_row"), layout=layout), *details_columns(), *outcome_columns())


def round_stats(parsed: DataFrame, layout: Sequence[str] = CELL_ORDER) -> DataFrame:
    """A row per round from each bout page's second table, with the bout's
    details and outcome repeated."""
    base = _prepared(parsed).select(
        "url", *details_columns(), *outcome_columns(),
        F.posexplode("_rounds").alias("_pos", "_row"),
    )
    detail_names = ["method", "round_finished", "time", "time_format", "referee",
                    "fighter_1_res", "fighter_2_res", "weight_class"]
    return base.select(
        "url",
        (F.col("_pos") + 1).cast("int").alias("round"),
        *stat_columns(F.col("_row"), newline=" ", layout=layout),
        *detail_names,
    )


def extraction_rejects(crawl: DataFrame, links: DataFrame, summary: DataFrame) -> DataFrame:
    """Distinct bout links that yield no bout record, with the reason."""
    distinct_links = links.select(F.col("bout_url")).distinct()
    status = fetch_status(crawl).withColumnRenamed("url", "bout_url")
    ok = summary.select(F.col("url").alias("bout_url")).withColumn("_ok", F.lit(True))
    j = distinct_links.join(ok, "bout_url", "left").filter(F.col("_ok").isNull())
    j = j.join(status, "bout_url", "left")
    reason = (
        F.when(F.col("any_ok").isNull(), "missing")
        .when(~F.col("any_ok"), "http_error")
        .otherwise("no_table")
    )
    return j.select("bout_url", reason.alias("reason"), F.col("last_status").cast("int"))


def unresolved_links(crawl: DataFrame, cards: DataFrame, links: DataFrame) -> DataFrame:
    """Card and bout links with no successful fetch of their exact URL."""
    wanted = cards.select(F.col("card_url").alias("url"), F.lit("card").alias("kind")).unionByName(
        links.select(F.col("bout_url").alias("url"), F.lit("bout").alias("kind"))
    )
    fetched = crawl.filter(F.col("status") == 200).select("url").distinct()
    return (
        wanted.filter(F.col("url").isNotNull())
        .distinct()
        .join(fetched, "url", "left_anti")
    )


def unseen_cards(crawl: DataFrame, history: DataFrame) -> DataFrame:
    """Index cards not yet in the history, ranked by first appearance."""
    cards = card_links(crawl)
    listed = (
        cards.filter(F.col("card_url").isNotNull())
        .groupBy("card_url")
        .agg(F.min("pos").alias("_first"))
    )
    firsts = unseen(listed, history.select(F.col("cards").alias("card_url")), "card_url")
    have = latest_pages(crawl, "card").select(F.col("url").alias("card_url")).withColumn(
        "has_page", F.lit(True)
    )
    ranked = rank_within(firsts, [], [F.col("_first"), F.col("card_url")], "card_pos")
    ranked = ranked.withColumn("card_pos", F.col("card_pos").cast("int"))
    return ranked.join(have, "card_url", "left").select(
        "card_url", "card_pos", F.coalesce(F.col("has_page"), F.lit(False)).alias("has_page")
    )


# (spark, tables_dir) forms.

def _crawl(spark, tables_dir):
    return read_table(spark, tables_dir, "crawl_pages")


def latest_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_pages(_crawl(spark, tables_dir))


def page_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_links(latest_pages(_crawl(spark, tables_dir), spread=True))


def page_table_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_table_rows(latest_pages(_crawl(spark, tables_dir), spread=True))


def card_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_links(_crawl(spark, tables_dir))


def card_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_dates(parsed_cards(_crawl(spark, tables_dir)))


def bout_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bout_links(parsed_cards(_crawl(spark, tables_dir)))


def bout_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bout_totals(parse_bout_pages(_crawl(spark, tables_dir)))


def bout_control_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bout_control(parse_bout_pages(_crawl(spark, tables_dir)))


def bout_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bout_details(parse_bout_pages(_crawl(spark, tables_dir)))


def bout_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bout_outcome(parse_bout_pages(_crawl(spark, tables_dir)))


def bout_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bout_summary(parse_bout_pages(_crawl(spark, tables_dir)))


def round_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_stats(parse_bout_pages(_crawl(spark, tables_dir)))


def extraction_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = _crawl(spark, tables_dir)
    links = bout_links(parsed_cards(crawl))
    return extraction_rejects(crawl, links, bout_summary(parse_bout_pages(crawl)))


def unresolved_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = _crawl(spark, tables_dir)
    return unresolved_links(crawl, card_links(crawl), bout_links(parsed_cards(crawl)))


def unseen_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unseen_cards(_crawl(spark, tables_dir), read_table(spark, tables_dir, "bout_history"))


INT_STATS = [
    "kd", "sig_strike_landed", "sig_strike_attempts", "strike_landed", "strike_attempts",
    "td_landed", "td_attempts", "sub_attempts", "pass", "rev",
]


def round_total_mismatches(totals: DataFrame, rounds: DataFrame) -> DataFrame:
    """(url, statistic) where the per-round sum differs from the total."""
    cols = [f"fighter_{s}_{c}" for s in (1, 2) for c in INT_STATS]
    sums = rounds.groupBy("url").agg(*[F.sum(c).alias(c) for c in cols])
    t = totals.select("url", *cols)
    pairs = t.join(sums, "url")
    long = pairs.select(
        "url",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("stat_column"),
                        t[c].alias("total"),
                        sums[c].cast("long").alias("round_sum"),
                    )
                    for c in cols
                ]
            )
        ).alias("x"),
    ).select("url", "x.*")
    return long.filter(
        F.col("total").isNotNull()
        & F.col("round_sum").isNotNull()
        & (F.col("total") != F.col("round_sum"))
    )


def round_total_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Stored, so that totals and rounds come from one parse.
    parsed = materialize(parse_bout_pages(_crawl(spark, tables_dir)), "bout-pages")
    return round_total_mismatches(bout_totals(parsed), round_stats(parsed))
