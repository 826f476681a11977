"""Fighters by their profile link.

Several fighters share a name, and one fighter's name is spelled in several
ways, so a record by name mixes people up. Every bout page links to both
fighters' profiles; a record by link keeps them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.functions import columns as C
from cornerman.operators.ordinal import materialize
from cornerman.plans import extract as X
from cornerman.sources.html import parse_pages
from cornerman.sources.tables import read_table


def linked_records(crawl: DataFrame) -> DataFrame:
    """Per profile link: the names it is shown with, its bouts, wins and
    losses. A bout's sides are the first two different profile links on its
    page; a page with fewer is left out, as is one without totals."""
    pages = parse_pages(
        X.latest_pages(crawl, "bout", spread=True), X.BOUT_SELECTORS | {"anchors": "a"}, {"tables": None}
    )
    profiles = F.filter("anchors", lambda a: a["href"].contains("/fighter-details/"))
    links = F.transform(profiles, lambda a: F.struct(a["href"].alias("url"), C.squish(a["text"]).alias("name")))
    bouts = X.bout_results(pages, links=links).withColumn("sides", F.array_distinct("links.url"))
    bouts = bouts.filter(F.size("sides") >= 2)

    def side(n: int):
        return F.struct(
            F.get("sides", n - 1).alias("url"), F.lit(None).cast("string").alias("name"),
            F.lit(True).alias("fought"), F.col(f"fighter_{n}_res").alias("res"),
        )

    named = F.transform("links", lambda a: F.struct(
        a["url"].alias("url"), F.when(a["name"] != "", a["name"]).alias("name"),
        F.lit(False).alias("fought"), F.lit(None).cast("string").alias("res"),
    ))
    rows = bouts.select(F.inline(F.concat(F.array(side(1), side(2)), named)))
    return rows.groupBy(F.col("url").alias("fighter_url")).agg(
        F.sort_array(F.collect_set("name")).alias("names"),
        F.count_if("fought").alias("n_bouts"),
        F.count_if(F.col("res") == "W").alias("wins"),
        F.count_if(F.col("res") == "L").alias("losses"),
    ).filter("n_bouts > 0")


def with_namesakes(fighters: DataFrame) -> DataFrame:
    """Add ``n_namesakes``: how many other fighters share one of ``names``.

    Fighters with the same names count as one group, and only groups are
    paired, so a name that thousands share costs no more than a rare one."""
    groups = fighters.groupBy("names").agg(F.count(F.lit(1)).alias("size"))
    by_name = groups.select("names", "size", F.explode("names").alias("name"))
    other = by_name.select("name", F.col("names").alias("their_names"), F.col("size").alias("their_size"))
    met = by_name.join(other, "name").select("names", "their_names", "their_size").distinct()
    shared = met.groupBy("names").agg((F.sum("their_size") - 1).alias("n_namesakes"))
    return fighters.join(shared, "names", "left").fillna(0, ["n_namesakes"])


def fighter_directory(crawl: DataFrame) -> DataFrame:
    """One row per profile link with its names, record and namesakes."""
    fighters = materialize(linked_records(crawl), "linked-records")
    return with_namesakes(fighters).select("fighter_url", "names", "n_bouts", "wins", "losses", "n_namesakes")


def fighter_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fighter_directory(read_table(spark, tables_dir, "crawl_pages"))
