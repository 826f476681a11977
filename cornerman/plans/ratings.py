"""Fighter ratings from who beat whom.

Every fighter has a strength, and the difference of two strengths gives the
chance that one beats the other. ``strengths`` finds the values under which the
stored results are likeliest, held near zero by a normal prior, which makes the
solution unique. Newton's method needs one linear system a step, with an
unknown for every fighter; conjugate gradients solve it with one join of the
meetings a round. Fighters and meetings stay in tables throughout, and only
sums reach the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.operators.ordinal import materialize
from cornerman.plans.revision import compact_history
from cornerman.session import Scratch
from cornerman.sources.tables import read_table

#: Mean square of the slope, per fighter, at which the strengths count as found.
FOUND = 1e-18
#: How far each linear system is solved: the part of the squared slope that stays.
SOLVED = 1e-5


def meetings(bouts: DataFrame) -> DataFrame:
    """``(name, rival, n, score)`` for both sides of each two names that met:
    their bouts and what the name scored in them (a draw counts half)."""
    score = F.when(F.col("fighter_1_res") == "W", 1.0).when(F.col("fighter_1_res") == "L", 0.0).when(
        F.col("fighter_1_res") == "D", 0.5
    )
    a, b = F.col("fighter_1_fighter"), F.col("fighter_2_fighter")
    sides = bouts.select(a.alias("a"), b.alias("b"), score.alias("s")).filter("s is not null and a != b")
    sides = sides.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("name"), F.col("b").alias("rival"), F.col("s").alias("s")),
                F.struct(F.col("b").alias("name"), F.col("a").alias("rival"), (1 - F.col("s")).alias("s")),
            )
        )
    )
    return sides.groupBy("name", "rival").agg(F.count(F.lit(1)).alias("n"), F.sum("s").alias("score"))


def _applied(links: DataFrame, fighters: DataFrame) -> DataFrame:
    """``w``: the system's matrix times ``u``, by one join over the links."""
    pull = (
        links.join(fighters.select(F.col("name").alias("rival"), "u"), "rival")
        .groupBy("name")
        .agg(F.sum(F.col("weight") * F.col("u")).alias("pull"))
    )
    return fighters.join(pull, "name").withColumn("w", F.col("diag") * F.col("u") - F.col("pull")).drop("pull")


def _solve(scratch: Scratch, links: DataFrame, fighters: DataFrame, slope: float) -> DataFrame:
    """Conjugate gradients for ``fighters(name, diag, r)``: adds ``step``. The
    two sums that a round needs are taken together, after its only join."""
    zero = F.lit(0.0)
    now = fighters.withColumns({"u": F.col("r") / F.col("diag"), "p": zero, "s": zero, "step": zero})
    alpha = beta = before = 0.0
    while True:
        now = scratch.keep(_applied(links, now))
        along, bent, left = now.agg(F.sum(F.col("r") * F.col("u")), F.sum(F.col("w") * F.col("u")), F.sum(F.col("r") ** 2)).first()
        if left <= SOLVED * slope:
            return now
        beta = along / before if before else 0.0
        alpha = along / (bent - (beta * along / alpha if before else 0.0))
        before = along
        now = now.withColumns({"p": F.col("u") + beta * F.col("p"), "s": F.col("w") + beta * F.col("s")})
        now = now.withColumns({"step": F.col("step") + alpha * F.col("p"), "r": F.col("r") - alpha * F.col("s")})
        now = now.withColumn("u", F.col("r") / F.col("diag")).drop("w")


def strengths(met: DataFrame) -> DataFrame:
    """``(name, n, x)`` for ``met(name, rival, n, score)``: the strengths that
    maximise the log likelihood of the scores less half the sum of squares."""
    with Scratch(met.sparkSession, "strengths") as scratch:
        met = scratch.keep(met)
        found = met.groupBy("name").agg(F.sum("n").alias("n"), F.lit(0.0).alias("x"), F.lit(0.0).alias("step"))
        part, last = 1.0, math.inf
        while True:
            tried = scratch.keep(found.withColumn("x", F.col("x") + part * F.col("step")).drop("step"))
            both = met.join(tried.select("name", "x"), "name").join(
                tried.select(F.col("name").alias("rival"), F.col("x").alias("y")), "rival"
            )
            chance = 1 / (1 + F.exp(F.col("y") - F.col("x")))
            links = scratch.keep(
                both.select(
                    "name", "rival",
                    (F.col("n") * chance * (1 - chance)).alias("weight"),
                    (F.col("score") - F.col("n") * chance).alias("gain"),
                )
            )
            sums = links.groupBy("name").agg((1 + F.sum("weight")).alias("diag"), F.sum("gain").alias("gain"))
            local = tried.join(sums, "name").withColumn("r", F.col("gain") - F.col("x")).drop("gain")
            local = scratch.keep(local)
            slope, names = local.agg(F.sum(F.col("r") ** 2), F.count(F.lit(1))).first()
            if not names or slope <= FOUND * names:
                return materialize(tried, "strengths")
            if slope > last:
                # The step went too far: take half of it.
                part /= 2
                continue
            part, last = 1.0, slope
            found = _solve(scratch, links, local, slope).select("name", "n", "x", "step")


def fighter_ratings(bouts: DataFrame) -> DataFrame:
    """``(fighter, n_bouts, rating)`` for every exact name in ``bouts``, each
    bout once. Ratings average 1500, and 400 points more mean odds of ten to one.

    Bouts without a result, and those where both sides have the same name, don't
    count; neither dates nor the order of the sides matter.
    """
    rated = strengths(meetings(bouts))
    return rated.select(
        F.col("name").alias("fighter"),
        F.col("n").alias("n_bouts"),
        (1500 + F.col("x") * (400 / math.log(10))).alias("rating"),
    )


def fighter_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fighter_ratings(compact_history(read_table(spark, tables_dir, "bout_history")))
