"""The bouts and odds lines as a published release, kept by year.

A release is a ``TableSet`` with one part for each table and year, and a list
of the parts with a fingerprint of their rows. A new release writes the years
whose fingerprint changed, takes over the files of the others, and appears
once it is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.functions import columns as C
from cornerman.plans.revision import compact_history
from cornerman.session import Scratch, kept_folder
from cornerman.sources.schemas import ODDS_LINE_COLUMNS
from cornerman.sources.table_set import TableSet
from cornerman.sources.tables import read_table

REPORT = "table_name string, year int, n_rows long, first_date date, last_date date"
YEARS = f"{REPORT}, fingerprint array<string>"


def row_hashes(columns: list[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row. A null is not hashed, so which
    columns are null is hashed as well."""
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *columns, *nulls) for seed in (1, 2)]


def by_year(rows: DataFrame, name: str) -> DataFrame:
    """A row of ``YEARS`` for each year; ``rows`` have a ``release_date``. The
    fingerprint, sums of row hashes, does not depend on the rows' order."""
    columns = [c for c in rows.columns if not c.startswith("release_")]
    sums = [F.sum(h.cast("decimal(20,0)")).cast("string") for h in row_hashes(columns)]
    return rows.groupBy(F.lit(name).alias("table_name"), F.col("release_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("release_date").alias("first_date"),
        F.max("release_date").alias("last_date"),
        F.array(*sums).alias("fingerprint"),
    )


def part(name: str, year: int | None) -> str:
    return f"{name}/{'undated' if year is None else year}"


def read_release(tables: TableSet, name: str) -> DataFrame:
    """All years of the published table ``name``."""
    return tables.spark.read.parquet(*[p for t, paths in tables.paths().items() if t.startswith(f"{name}/") for p in paths])


def dataset_release(history: DataFrame, odds_lines: DataFrame, tables: TableSet) -> DataFrame:
    """Publish ``bouts``, each bout once, and ``odds``, each distinct line
    once, in ``tables``. Rows without a valid date have the year null.

    Returns a row per table and year. Only years with a changed row are
    written, years without rows go, and without any change the last release
    stays as it is.
    """
    spark = tables.spark
    odds_date = C.ordinal_date(C.split_trailing_tokens("card", 3)[1], all_suffixes=True)
    sources = {
        "bouts": compact_history(history).withColumn("release_date", C.long_date("date")),
        "odds": odds_lines.select(*ODDS_LINE_COLUMNS).distinct().withColumn("release_date", odds_date),
    }
    with Scratch(spark, "release") as scratch:
        rows = {n: scratch.keep(df.withColumn("release_year", F.year("release_date"))) for n, df in sources.items()}
        # One row a table and calendar year.
        years = by_year(rows["bouts"], "bouts").unionByName(by_year(rows["odds"], "odds")).collect()
        now = {part(y.table_name, y.year): y for y in years}
        old = {}
        if "years" in tables.paths():
            old = {part(y.table_name, y.year): y for y in tables.read("years").collect()}
        # A year's dates follow from its rows.
        changed = {p for p, y in now.items() if p not in old or (old[p].n_rows, old[p].fingerprint) != (y.n_rows, y.fingerprint)}
        if changed or old.keys() - now.keys():
            with tables.update() as new:
                for gone in old.keys() - now.keys():
                    new.remove(gone)
                for name, df in rows.items():
                    wanted = {now[p].year: p for p in changed if now[p].table_name == name}
                    if wanted:
                        new.replace_parts(name, df.drop("release_date"), "release_year", wanted)
                new.replace("years", spark.createDataFrame(years, YEARS))
    return spark.createDataFrame([tuple(y)[:5] for y in years], REPORT)


def dataset_release_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Release the stored tables to ``root``; further runs go on from there."""
    tables = TableSet(spark, root or f"{kept_folder(spark, tables_dir)}/release")
    return dataset_release(
        read_table(spark, tables_dir, "bout_history"), read_table(spark, tables_dir, "odds_lines"), tables
    )
