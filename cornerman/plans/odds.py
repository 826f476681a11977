"""Odds lines: cleaning, fuzzy matching to bouts and odds-based reports.

Odds lines name a matchup as '<fighter a> <fighter b>' and are matched to
bouts by edit distance (at most 2 over the whole matchup string), because
the odds site spells names differently. The date test runs after the join:
a bout whose only name matches are on other dates is dropped, a dateless
match survives for every rematch, and several surviving matches repeat the
bout. ``bout_odds_closest`` is the variant that keeps each bout once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornerman.functions import columns as C
from cornerman.operators.fuzzy import fuzzy_inner_join, matching_key_pairs
from cornerman.plans.bouts import bout_pairs, bout_pairs_job, clean_bouts_job, unkeyed_bouts
from cornerman.sources.tables import read_table

ODDS_COLUMNS = ["card", "fighter_a", "fighter_a_odds", "fighter_b", "fighter_b_odds", "date"]
PAIR_COLUMNS = [
    "fight_pk", "fight", "moneyline_fight", "card", "ml_date", "fighter_a_ml", "fighter_b_ml",
    "distance",
]


def clean_odds(odds_lines: DataFrame, all_suffixes: bool = False) -> DataFrame:
    """Drop future and unlabelled lines, split the card label into name and
    date, type the odds. Repeated lines stay."""
    kept = odds_lines.filter(F.col("card").isNotNull() & (F.col("card") != "Future Events"))
    name, date_text = C.split_trailing_tokens(F.col("card"), 3)
    return kept.select(
        name.alias("card"),
        "fighter_a",
        C.american_odds("fighter_a_odds").alias("fighter_a_odds"),
        "fighter_b",
        C.american_odds("fighter_b_odds").alias("fighter_b_odds"),
        C.ordinal_date(date_text, all_suffixes).alias("date"),
    )


def odds_for_matching(odds: DataFrame) -> DataFrame:
    """Clean odds with their matchup string, renamed for the bout join."""
    return odds.select(
        C.matchup_key("fighter_a", "fighter_b").alias("moneyline_fight"),
        "card",
        F.col("date").alias("ml_date"),
        F.col("fighter_a_odds").alias("fighter_a_ml"),
        F.col("fighter_b_odds").alias("fighter_b_ml"),
    )


def fuzzy_matchup_pairs(
    pairs: DataFrame,
    odds: DataFrame,
    method: str = "osa",
    max_dist: int = 2,
    exact: bool = True,
    signatures: DataFrame | None = None,
    signed: str = "r",
) -> DataFrame:
    """All (bout, odds line) pairs whose matchup strings are within
    ``max_dist``; dates are not compared."""
    right = odds_for_matching(odds)
    left = pairs.select("fight_pk", "fight")
    joined = fuzzy_inner_join(
        left, right, "fight", "moneyline_fight", max_dist, method, "distance", exact, signatures, signed
    )
    return joined.select(*PAIR_COLUMNS)


def bout_odds(pairs: DataFrame, matched: DataFrame) -> DataFrame:
    """Each bout's matched odds after the date test.

    Bouts without any name match keep one row with null odds; matches whose
    date differs from the bout date are removed afterwards, so a bout with
    only such matches is dropped.
    """
    m = matched.select("fight_pk", "ml_date", "fighter_a_ml", "fighter_b_ml")
    joined = pairs.select("fight_pk", "date", "fighter_a", "fighter_b").join(
        m, "fight_pk", "left"
    )
    kept = joined.filter(F.col("ml_date").isNull() | (F.col("ml_date") == F.col("date")))
    return kept.select("fight_pk", "fighter_a", "fighter_b", "fighter_a_ml", "fighter_b_ml")


def bout_odds_closest(pairs: DataFrame, matched: DataFrame) -> DataFrame:
    """Each bout once, with its closest same-date match (smallest distance,
    then smallest odds, nulls last) or null odds."""
    same_day = matched.join(pairs.select("fight_pk", "date"), "fight_pk").filter(
        F.col("ml_date") == F.col("date")
    )
    best = same_day.groupBy("fight_pk").agg(
        F.min(
            F.struct(
                F.col("distance"),
                F.col("fighter_a_ml").isNull().alias("a_null"),
                F.col("fighter_a_ml"),
                F.col("fighter_b_ml").isNull().alias("b_null"),
                F.col("fighter_b_ml"),
            )
        ).alias("best")
    )
    out = pairs.select("fight_pk", "fighter_a", "fighter_b").join(best, "fight_pk", "left")
    return out.select(
        "fight_pk",
        "fighter_a",
        "fighter_b",
        F.col("best.fighter_a_ml").alias("fighter_a_ml"),
        F.col("best.fighter_b_ml").alias("fighter_b_ml"),
        F.col("best.distance").alias("distance"),
    )


def unmatched_odds(odds: DataFrame, pairs: DataFrame, max_dist: int = 2) -> DataFrame:
    """Clean odds lines whose matchup matches no bout within ``max_dist``."""
    keyed = odds.withColumn("_mf", C.matchup_key("fighter_a", "fighter_b"))
    matched = matching_key_pairs(
        pairs.select(F.col("fight").alias("l")),
        keyed.select(F.col("_mf").alias("r")),
        max_dist,
        "osa",
    ).select(F.col("r").alias("_mf")).distinct()
    return keyed.join(matched, "_mf", "left_anti").select(*ODDS_COLUMNS)


def odds_date_mismatches(pairs: DataFrame, matched: DataFrame) -> DataFrame:
    """Name-matched odds dated differently from their bout."""
    dated = matched.join(pairs.select("fight_pk", F.col("date").alias("bout_date")), "fight_pk")
    same = (
        dated.filter(F.col("ml_date") == F.col("bout_date"))
        .select("fight_pk")
        .distinct()
        .withColumn("same_date_exists", F.lit(True))
    )
    diff = dated.filter(
        F.col("ml_date").isNotNull()
        & F.col("bout_date").isNotNull()
        & (F.col("ml_date") != F.col("bout_date"))
    )
    return diff.join(same, "fight_pk", "left").select(
        "fight_pk",
        "bout_date",
        "ml_date",
        F.date_diff("ml_date", "bout_date").cast("int").alias("day_diff"),
        "distance",
        F.coalesce(F.col("same_date_exists"), F.lit(False)).alias("same_date_exists"),
    )


def odds_coverage(pairs: DataFrame, matched_odds: DataFrame) -> DataFrame:
    """Per year: bouts that got odds, kept null odds, or were dropped."""
    per_bout = matched_odds.groupBy("fight_pk").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("fighter_a_ml").alias("n_priced_rows"),
    )
    dated = pairs.filter(F.col("date").isNotNull()).select(
        "fight_pk", F.year("date").alias("year")
    )
    j = dated.join(per_bout, "fight_pk", "left")
    return j.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_bouts"),
        F.count_if(F.col("n_priced_rows") > 0).alias("n_priced"),
        F.count_if((F.col("n_rows") > 0) & (F.col("n_priced_rows") == 0)).alias("n_unpriced"),
        F.count_if(F.col("n_rows").isNull()).alias("n_dropped"),
    )


def implied_probability(o):
    return F.when(o > 0, F.lit(100.0) / (o + 100)).otherwise(-o / (-o + F.lit(100.0)))


def _priced_results(matched_odds: DataFrame, bouts: DataFrame) -> DataFrame:
    side1 = bouts.select("fight_pk", "date", F.col("fighter_1_res").alias("res1"))
    return matched_odds.join(side1, "fight_pk").filter(F.col("res1").isin("W", "L"))


def odds_calibration(matched_odds: DataFrame, bouts: DataFrame) -> DataFrame:
    """Implied side-1 win probability against how often side 1 wins, in
    tenths."""
    rows = _priced_results(matched_odds, bouts).filter(
        F.col("fighter_a_ml").isNotNull()
        & F.col("fighter_b_ml").isNotNull()
        & (F.col("fighter_a_ml") != 0)
        & (F.col("fighter_b_ml") != 0)
    )
    qa = implied_probability(F.col("fighter_a_ml"))
    qb = implied_probability(F.col("fighter_b_ml"))
    p = qa / (qa + qb)
    rows = rows.withColumn("p", p).withColumn(
        "bucket", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("double") / 10
    )
    return rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_p"),
        F.avg((F.col("res1") == "W").cast("double")).alias("win_rate"),
    )


def upset_rate_by_year(matched_odds: DataFrame, bouts: DataFrame) -> DataFrame:
    """Share of priced bouts won by the side with the greater odds value."""
    rows = _priced_results(matched_odds, bouts).filter(
        F.col("fighter_a_ml").isNotNull()
        & F.col("fighter_b_ml").isNotNull()
        & (F.col("fighter_a_ml") != F.col("fighter_b_ml"))
        & F.col("date").isNotNull()
    )
    underdog_a = F.col("fighter_a_ml") > F.col("fighter_b_ml")
    upset = (underdog_a & (F.col("res1") == "W")) | (~underdog_a & (F.col("res1") == "L"))
    g = rows.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_bouts"), F.count_if(upset).alias("n_upsets")
    )
    return g.withColumn("upset_rate", F.col("n_upsets") / F.col("n_bouts"))


def odds_line_changes(odds: DataFrame) -> DataFrame:
    """Matchups whose history holds more than one distinct pair of odds."""
    keys = ["card", "date", "fighter_a", "fighter_b"]
    lines = odds.select(*keys, "fighter_a_odds", "fighter_b_odds").distinct()
    g = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("fighter_a_odds").alias("min_a"),
        F.max("fighter_a_odds").alias("max_a"),
    )
    return g.filter(F.col("n_lines") > 1)


# (spark, tables_dir) forms.

def clean_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_odds(read_table(spark, tables_dir, "odds_lines"))


def clean_odds_all_suffixes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_odds(read_table(spark, tables_dir, "odds_lines"), all_suffixes=True)


def _matched(spark: SparkSession, tables_dir: str, method: str = "osa", exact: bool = True):
    pairs = bout_pairs_job(spark, tables_dir)
    return pairs, fuzzy_matchup_pairs(pairs, clean_odds_job(spark, tables_dir), method, 2, exact)


def fuzzy_matchup_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matched(spark, tables_dir)[1]


def fuzzy_matchup_pairs_levenshtein_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matched(spark, tables_dir, "lv")[1]


def fuzzy_matchup_pairs_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Distances decided in the JVM only: no Python hop, but pairs within
    # OSA distance 2 whose Levenshtein distance is larger are missed.
    return _matched(spark, tables_dir, "osa", exact=False)[1]


def bout_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bout_odds(*_matched(spark, tables_dir))


def bout_odds_closest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bout_odds_closest(*_matched(spark, tables_dir))


def unmatched_odds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = bout_pairs(unkeyed_bouts(read_table(spark, tables_dir, "bout_history")))
    return unmatched_odds(clean_odds_job(spark, tables_dir), pairs)


def odds_date_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return odds_date_mismatches(*_matched(spark, tables_dir))


def odds_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs, matched = _matched(spark, tables_dir)
    return odds_coverage(pairs, bout_odds(pairs, matched))


def _priced_bouts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean bouts and their odds, from one keyed copy of the history."""
    bouts = clean_bouts_job(spark, tables_dir)
    pairs = bout_pairs(bouts)
    return bouts, bout_odds(pairs, fuzzy_matchup_pairs(pairs, clean_odds_job(spark, tables_dir)))


def odds_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bouts, priced = _priced_bouts(spark, tables_dir)
    return odds_calibration(priced, bouts)


def upset_rate_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bouts, priced = _priced_bouts(spark, tables_dir)
    return upset_rate_by_year(priced, bouts)


def odds_line_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return odds_line_changes(clean_odds_job(spark, tables_dir))


# Equivalent SQL (DuckDB) for the cleaning jobs above, used by the tests.

def _clean_odds_sql(all_suffixes: bool) -> str:
    date_text = "array_to_string(toks[len(toks) - 2:], ' ')"
    if all_suffixes:
        stripped = f"regexp_replace(regexp_replace({date_text}, '([0-9])(st|nd|rd|th)( |$)', '\\1\\3'), 'th', '')"
    else:
        stripped = f"regexp_replace({date_text}, 'th', '')"

    def odds(c: str) -> str:
        squished = f"trim(regexp_replace(regexp_replace({c}, '\\+', ''), '\\s+', ' ', 'g'))"
        return (
            f"CASE WHEN regexp_full_match({squished}, '-?[0-9]+') "
            f"THEN TRY_CAST({squished} AS INTEGER) END"
        )

    return f"""
WITH t AS (
  SELECT *, string_split(card, ' ') AS toks FROM odds_lines
  WHERE card IS NOT NULL AND card <> 'Future Events'
)
SELECT
  CASE WHEN len(toks) > 3 THEN array_to_string(toks[1:len(toks) - 3], ' ') END AS card,
  fighter_a, {odds('fighter_a_odds')} AS fighter_a_odds,
  fighter_b, {odds('fighter_b_odds')} AS fighter_b_odds,
  CASE WHEN len(toks) >= 3 THEN try_strptime({stripped}, '%b %d %Y')::DATE END AS date
FROM t
"""


CLEAN_ODDS_SQL = _clean_odds_sql(False)
CLEAN_ODDS_ALL_SUFFIXES_SQL = _clean_odds_sql(True)

ODDS_LINE_CHANGES_SQL = f"""
WITH o AS ({CLEAN_ODDS_SQL}),
d AS (SELECT DISTINCT card, date, fighter_a, fighter_b, fighter_a_odds, fighter_b_odds FROM o)
SELECT card, date, fighter_a, fighter_b, count(*) AS n_lines,
       min(fighter_a_odds) AS min_a, max(fighter_a_odds) AS max_a
FROM d GROUP BY card, date, fighter_a, fighter_b HAVING count(*) > 1
"""
