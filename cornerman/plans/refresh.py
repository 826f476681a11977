"""Incremental refresh of the bout history and the odds history.

``refresh_bouts`` finds index cards the history does not hold yet, extracts
their bouts from the stored pages and returns the new rows as one batch.
Failed bout pages are returned as rejects rather than stopping the run.
``run_bout_refresh`` is the job that writes: it appends the batch to the
history as its own ``batch_id`` partition (a replay replaces only its own
partition and never rewrites the table it reads), writes the rejects and
appends one audit row, also when nothing is new.

``refresh_odds`` gathers odds histories for the fighters of the latest bout
date from stored search and profile pages and merges them into the odds
history; ``merge_odds_history`` does the merge for all stored profiles.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.functions import columns as C
from cornerman.operators.ordinal import materialize
from cornerman.operators.relational import latest_rows
from cornerman.plans import extract as X
from cornerman.plans.bouts import participant_table, unkeyed_bouts
from cornerman.sources.html import parse_pages
from cornerman.sources.schemas import (
    BOUT_HISTORY_COLUMNS,
    BOUT_RECORD_COLUMNS,
    INDEX_URL,
    ODDS_LINE_COLUMNS,
    ODDS_SEARCH_PREFIX,
    ODDS_SITE,
)
from cornerman.sources.tables import read_table


@dataclass
class BoutRefresh:
    rows: DataFrame
    rejects: DataFrame
    n_links: DataFrame
    held: DataFrame | None = None


def refresh_bouts(
    crawl: DataFrame, history: DataFrame, hold_incomplete: bool = False
) -> BoutRefresh:
    """New history rows for the unseen cards that have a stored page.

    ``hold_incomplete`` (used by the stream form) leaves out cards with a
    bout that has no record yet, be its page missing, failed or without a
    table, instead of rejecting the link.
    """
    unseen = X.unseen_cards(crawl, history).filter(F.col("has_page"))
    # Only the unseen cards' pages are parsed (and then only their bout
    # pages), so a run costs what is new, not the size of the history.
    card_crawl = crawl.join(unseen.select(F.col("card_url").alias("url")), "url", "left_semi")
    # Parsed pages feed several branches (dates, links, rejects);
    # each is written once so no branch parses a page again.
    parsed_cards = materialize(X.parsed_cards(card_crawl), "refresh-cards")
    dates = X.card_dates(parsed_cards).groupBy("card_url").agg(
        F.first("date_text", ignorenulls=False).alias("date")
    )
    links = X.bout_links(parsed_cards)
    link_rank = X.ranked_bout_links(parsed_cards).withColumnsRenamed({"cards": "card_url", "fights": "bout_url"})
    wanted_bouts = links.select(F.col("bout_url").alias("url")).distinct()
    bout_crawl = crawl.join(wanted_bouts, "url", "left_semi")
    summary = materialize(X.bout_summary(X.parse_bout_pages(bout_crawl)), "refresh-bouts")
    rejects = X.extraction_rejects(bout_crawl, links, summary)
    waiting = None
    if hold_incomplete:
        waiting = (
            links.join(rejects, "bout_url")
            .select("card_url")
            .distinct()
        )
        unseen = unseen.join(waiting, "card_url", "left_anti")
        link_rank = link_rank.join(waiting, "card_url", "left_anti")
        rejects = rejects.join(
            links.join(waiting, "card_url", "left_semi").select("bout_url"), "bout_url", "left_anti"
        )
        links = links.join(waiting, "card_url", "left_anti")
    next_batch = history.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0)).alias("batch_id"))
    rows = (
        link_rank.join(summary.withColumnRenamed("url", "bout_url"), "bout_url")
        .join(unseen.select("card_url", "card_pos"), "card_url")
        .join(dates, "card_url", "left")
        .crossJoin(F.broadcast(next_batch))
        .select(
            F.lit(INDEX_URL).alias("index_page"),
            F.col("card_url").alias("cards"),
            "date",
            F.col("bout_url").alias("fights"),
            *BOUT_RECORD_COLUMNS,
            F.col("batch_id").cast("long"),
            F.col("card_pos").cast("long"),
            F.col("bout_pos").cast("long"),
        )
        .distinct()
    )
    n_links = links.agg(F.count(F.lit(1)).alias("n_links"))
    return BoutRefresh(rows.select(*BOUT_HISTORY_COLUMNS), rejects, n_links, waiting)


def audit_row(spark: SparkSession, refresh: BoutRefresh, stored: DataFrame, run_ts=None) -> DataFrame:
    """run_ts, links found (repeats included), rows stored, links rejected."""
    ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    counts = refresh.n_links.crossJoin(
        stored.agg(F.count(F.lit(1)).alias("n_stored"))
    ).crossJoin(refresh.rejects.agg(F.count(F.lit(1)).alias("n_rejected")))
    return counts.select(
        F.lit(ts).cast("timestamp").alias("run_ts"),
        F.col("n_links").cast("long"),
        F.col("n_stored").cast("long"),
        F.col("n_rejected").cast("long"),
    )


def run_bout_refresh(
    spark: SparkSession,
    crawl: DataFrame,
    history_path: str,
    rejects_path: str,
    audit_path: str,
    run_ts=None,
) -> DataFrame:
    """Refresh the stored history at ``history_path`` (parquet partitioned by
    batch_id) from stored pages; returns the audit row.

    Rejects and the audit row are kept for every run, in a partition ``run``
    named after the batch (or, when no card is unseen, after the time). The
    history comes last: a run that stops before it leaves the batch unseen,
    so the next run takes the same batch number and writes the same
    partitions again. A run after a complete one adds no bout.
    """
    ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    result = refresh_bouts(crawl, spark.read.parquet(history_path))
    rows = materialize(result.rows, "refresh-rows")
    batch = rows.agg(F.max("batch_id")).first()[0]
    run = f"empty-{ts:%Y%m%dT%H%M%S%f}" if batch is None else f"batch-{batch}"
    write_run(result.rejects, rejects_path, run)
    audit = materialize(audit_row(spark, result, rows, ts), "refresh-audit")
    write_run(audit, audit_path, run)
    if batch is not None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(history_path)
        )
    return audit


def write_run(rows: DataFrame, path: str, run: str) -> None:
    """Write the rows of one run to their partition of the table at ``path``;
    repeating a run replaces its own rows and no others."""
    (
        rows.withColumn("run", F.lit(run))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run")
        .parquet(path)
    )


# Odds pages.

def odds_search_urls(participants: DataFrame) -> DataFrame:
    """Search URLs for the distinct fighters on the latest bout date."""
    names = latest_rows(participants, "date").select("fighter").distinct()
    return names.select("fighter", C.search_url(F.col("fighter"), ODDS_SEARCH_PREFIX).alias("url"))


def profile_links(crawl: DataFrame) -> DataFrame:
    """Links on search pages whose trimmed text equals the searched name."""
    parsed = parse_pages(X.latest_pages(crawl, "search", spread=True), {"results": "#page-content a"})
    query = F.substring(F.col("url"), len(ODDS_SEARCH_PREFIX) + 1, 1 << 30)
    fighter = F.try_url_decode(F.regexp_replace(query, r"\+", "%20"))
    rows = parsed.select(fighter.alias("fighter"), F.explode("results").alias("a"))
    return rows.filter(C.strip_ws(F.col("a.text")) == F.col("fighter")).select(
        "fighter", F.concat(F.lit(ODDS_SITE), F.col("a.href")).alias("profile_url")
    )


def _parsed_profiles(crawl: DataFrame) -> DataFrame:
    return parse_pages(
        X.latest_pages(crawl, "profile", spread=True), tables={"tables": "#team-stats-container"}
    )


def odds_history(parsed_profiles: DataFrame) -> DataFrame:
    """One line per group of three body rows (card, fighter a, fighter b)."""
    rows = F.get("tables", 0).getField("rows")
    ok = parsed_profiles.filter(
        rows.isNotNull() & (F.size(rows) > 0) & (F.size(rows) % 3 == 0)
    )
    groups = ok.select(
        F.col("url").alias("profile_url"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), (F.size(rows) / 3).cast("int") - 1),
                lambda g: F.struct(
                    F.get(rows, g * 3).alias("c"),
                    F.get(rows, g * 3 + 1).alias("a"),
                    F.get(rows, g * 3 + 2).alias("b"),
                ),
            )
        ).alias("_g", "grp"),
    ).filter(F.col("grp").isNotNull())

    def cell(role: str, i: int):
        return C.strip_ws(F.get(F.col(f"grp.{role}"), i))

    return groups.select(
        "profile_url",
        cell("c", 0).alias("card"),
        cell("a", 0).alias("fighter_a"),
        cell("a", 2).alias("fighter_a_odds"),
        cell("b", 0).alias("fighter_b"),
        cell("b", 2).alias("fighter_b_odds"),
    )


def odds_page_rejects(crawl: DataFrame) -> DataFrame:
    """Odds-site URLs that give nothing, with the reason."""
    odds_urls = crawl.filter(F.col("url").contains("oddsarchive.test"))
    status = X.fetch_status(odds_urls)
    failed = status.filter(~F.col("any_ok")).select("url", F.lit("http_error").alias("reason"))
    parsed = _parsed_profiles(odds_urls)
    rows = F.get("tables", 0).getField("rows")
    bad = parsed.select(
        "url",
        F.when(rows.isNull(), "no_table").when(F.size(rows) % 3 != 0, "row_count").alias("reason"),
    ).filter(F.col("reason").isNotNull())
    return failed.unionByName(bad)


def merge_odds_history(odds_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Distinct union of the stored and new lines (nulls equal)."""
    return (
        odds_lines.select(*ODDS_LINE_COLUMNS)
        .unionByName(new_lines.select(*ODDS_LINE_COLUMNS))
        .distinct()
    )


def write_odds_history_version(merged: DataFrame, root: str) -> str:
    """Write the merged history as a new version folder under ``root`` and
    return its path. Readers (``read_odds_history``) only see a version once
    its write has completed, so the history is replaced atomically and the
    previous version stays readable until then; nothing is deleted."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/version={stamp}"
    merged.select(*ODDS_LINE_COLUMNS).write.mode("errorifexists").parquet(path)
    return path


def read_odds_history(spark: SparkSession, root: str) -> DataFrame:
    """The newest completed version written by ``write_odds_history_version``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [
        st.getPath().toString()
        for st in fs.listStatus(base)
        if st.isDirectory()
        and st.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    if not done:
        raise FileNotFoundError(f"no completed odds history under {root}")
    return spark.read.parquet(max(done)).select(*ODDS_LINE_COLUMNS)


def refresh_odds(
    crawl: DataFrame, history: DataFrame, odds_lines: DataFrame, new_rows: DataFrame | None = None
) -> DataFrame:
    """Odds histories for fighters on the latest bout date, merged in."""
    all_rows = history if new_rows is None else history.unionByName(new_rows)
    _, _, pages = _latest_fighters_pages(crawl, all_rows)
    return merge_odds_history(odds_lines, odds_history(_parsed_profiles(pages)))


def _latest_fighters_pages(
    crawl: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Search URLs of the latest bout date's fighters, the profile links
    found there, and the fetches of those profiles."""
    urls = odds_search_urls(participant_table(unkeyed_bouts(history)))
    links = profile_links(crawl.join(urls.select("url"), "url", "left_semi"))
    wanted = links.select(F.col("profile_url").alias("url")).distinct()
    return urls, links, crawl.join(wanted, "url", "left_semi")


def refreshed_odds(crawl: DataFrame, history: DataFrame, odds_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged odds history, and what failed: fighters without a profile
    link (``no_profile``), and profiles that gave nothing, with the reason."""
    urls, links, pages = _latest_fighters_pages(crawl, history)
    lines = odds_history(_parsed_profiles(pages))
    unlinked = urls.join(links.select("fighter"), "fighter", "left_anti")
    failures = unlinked.select("fighter", "url", F.lit("no_profile").alias("reason"))
    owners = links.select("fighter", F.col("profile_url").alias("url")).distinct()
    fetched = crawl.select("url").distinct()
    missing = owners.join(fetched, "url", "left_anti").withColumn("reason", F.lit("not_fetched"))
    bad = odds_page_rejects(pages).join(owners, "url")
    return merge_odds_history(odds_lines, lines), failures.unionByName(missing).unionByName(bad)


def run_odds_refresh(
    spark: SparkSession, crawl: DataFrame, history: DataFrame, odds_root: str, failures_path: str, run: str
) -> DataFrame:
    """Merge new odds into the versioned history under ``odds_root``, and
    record under ``run`` what failed.

    Returns the failures. A rerun writes a version with the same rows.
    """
    merged, failures = refreshed_odds(crawl, history, read_odds_history(spark, odds_root))
    failures = materialize(failures, "odds-failures")
    write_run(failures, failures_path, run)
    write_odds_history_version(merged, odds_root)
    return failures


# (spark, tables_dir) forms.

def refresh_bouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = read_table(spark, tables_dir, "crawl_pages")
    return refresh_bouts(crawl, read_table(spark, tables_dir, "bout_history")).rows


def refresh_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = read_table(spark, tables_dir, "crawl_pages")
    result = refresh_bouts(crawl, read_table(spark, tables_dir, "bout_history"))
    return audit_row(spark, result, result.rows)


def odds_search_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = read_table(spark, tables_dir, "bout_history")
    return odds_search_urls(participant_table(unkeyed_bouts(history)))


def profile_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_links(read_table(spark, tables_dir, "crawl_pages"))


def odds_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return odds_history(_parsed_profiles(read_table(spark, tables_dir, "crawl_pages")))


def odds_page_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return odds_page_rejects(read_table(spark, tables_dir, "crawl_pages"))


def merge_odds_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = read_table(spark, tables_dir, "crawl_pages")
    lines = odds_history(_parsed_profiles(crawl))
    return merge_odds_history(read_table(spark, tables_dir, "odds_lines"), lines)


def refresh_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawl = read_table(spark, tables_dir, "crawl_pages")
    history = read_table(spark, tables_dir, "bout_history")
    new_rows = refresh_bouts(crawl, history).rows
    return refresh_odds(crawl, history, read_table(spark, tables_dir, "odds_lines"), new_rows)
