"""One spelling per fighter across the bout history and the odds lines.

The sources write a name with or without its accents, in other case and with
stray spaces, which splits records and form. Spellings that differ in nothing
else are one fighter's, and the most frequent one replaces the others.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cornerman.functions import columns as C
from cornerman.operators.ordinal import materialize
from cornerman.session import scratch_path, ship_package
from cornerman.sources.table_set import TableSet
from cornerman.sources.tables import table_path

#: The columns that hold names, by table.
NAMED = {
    "bout_history": ["fighter_1_fighter", "fighter_2_fighter"],
    "odds_lines": ["fighter_a", "fighter_b"],
}


def without_marks(name: str) -> str:
    """``name`` in lower case, without accents and other combining marks."""
    kept = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(kept).lower().translate({ord("ł"): "l", ord("ø"): "o"})


@F.pandas_udf(StringType())
def _without_marks(names: pd.Series) -> pd.Series:
    return names.map(without_marks)


def unify_names(history: DataFrame, odds_lines: DataFrame) -> DataFrame:
    """``(name, unified_name, n_rows)`` for every spelling in either table.
    Of equally frequent spellings the first in code point order stands."""
    ship_package(history.sparkSession)
    columns = [df.select(F.col(c).alias("name")) for df, cs in ((history, NAMED["bout_history"]), (odds_lines, NAMED["odds_lines"])) for c in cs]
    names = columns[0]
    for more in columns[1:]:
        names = names.unionByName(more)
    counts = names.dropna().groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
    # Stored, so that both uses below see one count of the tables.
    counts = materialize(counts.withColumn("fighter", C.squish(_without_marks("name"))), "name-counts")
    best = counts.groupBy("fighter").agg(F.min(F.struct(-F.col("n_rows"), "name")).getField("name").alias("unified_name"))
    return counts.join(best, "fighter").select("name", "unified_name", "n_rows")


def with_unified_names(df: DataFrame, columns: list[str], names: DataFrame) -> DataFrame:
    """``df`` with the names in ``columns`` replaced, all else as it was."""
    altered = names.filter(F.col("name") != F.col("unified_name"))
    order = df.columns
    for c in columns:
        new = altered.select(F.col("name").alias(c), F.col("unified_name").alias("_unified"))
        df = df.join(new, c, "left").withColumn(c, F.coalesce("_unified", c)).drop("_unified")
    return df.select(*order)


def store_unified_names(tables: TableSet) -> DataFrame:
    """Write ``bout_history`` and ``odds_lines`` anew with unified names and
    return ``unify_names``. Readers see the old tables until both are complete;
    where every name is unified already, nothing is written."""
    old = {t: tables.read(t) for t in NAMED}
    names = materialize(unify_names(old["bout_history"], old["odds_lines"]), "unified-names")
    if names.filter(F.col("name") != F.col("unified_name")).limit(1).count():
        with tables.update() as new:
            for t, columns in NAMED.items():
                new.replace(t, with_unified_names(old[t], columns, names))
    return names


def unify_names_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Unify the names of the stored tables. These stay as they are: the
    repaired ones are written to ``root``."""
    tables = TableSet(spark, root or scratch_path(spark, "unified"))
    if not tables.version():
        with tables.update() as first:
            for t in NAMED:
                first.adopt(t, table_path(tables_dir, t))
    return store_unified_names(tables)
