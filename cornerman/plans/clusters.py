"""Clusters of near-identical fighter-name spellings.

Names from the bout history and the odds lines are linked when their OSA
distance is at most 1 (found with the signature join, never by comparing all
pairs) and grouped into connected components, labelled by their smallest
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.operators.fuzzy import matching_key_pairs
from cornerman.operators.graph import connected_components
from cornerman.operators.ordinal import materialize
from cornerman.sources.tables import read_table


def fighter_names(history: DataFrame, odds_lines: DataFrame) -> DataFrame:
    names = (
        history.select(F.col("fighter_1_fighter").alias("name"))
        .unionByName(history.select(F.col("fighter_2_fighter").alias("name")))
        .unionByName(odds_lines.select(F.col("fighter_a").alias("name")))
        .unionByName(odds_lines.select(F.col("fighter_b").alias("name")))
    )
    return names.filter(F.col("name").isNotNull()).distinct()


def name_clusters(names: DataFrame, max_dist: int = 1) -> DataFrame:
    # Both sides of the join and the components read them.
    names = materialize(names, "names")
    links = matching_key_pairs(
        names.select(F.col("name").alias("l")),
        names.select(F.col("name").alias("r")),
        max_dist,
        "osa",
        once=True,
    ).filter(F.col("l") != F.col("r"))
    comps = connected_components(
        names.select(F.col("name").alias("id")),
        links.select(F.col("l").alias("src"), F.col("r").alias("dst")),
    )
    sizes = comps.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "comp").select(
        F.col("id").alias("name"), F.col("comp").alias("cluster"), "size"
    )


def fighter_name_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = fighter_names(
        read_table(spark, tables_dir, "bout_history"), read_table(spark, tables_dir, "odds_lines")
    )
    return name_clusters(names)
