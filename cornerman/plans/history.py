"""Reports and checks over the stored bout history and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cornerman.functions import columns as C
from cornerman.operators.ordinal import global_ordinal, running_count
from cornerman.plans.bouts import bout_pairs, clean_bouts, participant_table, unkeyed_bouts
from cornerman.session import scratch_path
from cornerman.sources.schemas import BOUT_HISTORY, BOUT_HISTORY_COLUMNS
from cornerman.sources.tables import read_csv_table, read_table, write_csv_table


def fighter_records(participants: DataFrame) -> DataFrame:
    """Career record per exact fighter name (shared names are summed)."""
    res = F.col("res")
    return participants.groupBy("fighter").agg(
        F.count(F.lit(1)).alias("n_bouts"),
        F.count_if(res == "W").alias("wins"),
        F.count_if(res == "L").alias("losses"),
        F.count_if(res == "D").alias("draws"),
        F.count_if(res == "N").alias("no_contests"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def win_streaks(participants: DataFrame) -> DataFrame:
    """Longest and current run of consecutive wins per fighter name.

    Gaps and islands without a per-fighter window: rows get a global ordinal
    in (fighter, date, fight_pk) order and a running count of wins; within a
    run of wins the difference of the two is constant, so runs are groups of
    (fighter, difference) and their lengths are plain aggregates.
    """
    rows = participants.filter(F.col("date").isNotNull()).select(
        "fighter", "date", "fight_pk", "side", (F.col("res") == "W").alias("win")
    )
    order = [F.col("fighter"), F.col("date"), F.col("fight_pk"), F.col("side")]
    ranked = running_count(rows, order, F.coalesce(F.col("win"), F.lit(False)), "_wins")
    runs = (
        ranked.filter(F.col("win"))
        .groupBy("fighter", (F.col("_ord") - F.col("_wins")).alias("_run"))
        .agg(F.count(F.lit(1)).alias("len"), F.max("_ord").alias("_end"))
    )
    longest = runs.groupBy("fighter").agg(F.max("len").alias("longest_streak"))
    last = ranked.groupBy("fighter").agg(F.max("_ord").alias("_end"))
    current = last.join(runs.select("fighter", "_end", "len"), ["fighter", "_end"], "left")
    out = current.join(longest, "fighter", "left").select(
        "fighter",
        F.coalesce(F.col("longest_streak"), F.lit(0)).cast("int").alias("longest_streak"),
        F.coalesce(F.col("len"), F.lit(0)).cast("int").alias("current_streak"),
    )
    return out


def rematches(pairs: DataFrame) -> DataFrame:
    """Unordered name pairs that met at least twice."""
    x = F.least("fighter_a", "fighter_b")
    y = F.greatest("fighter_a", "fighter_b")
    g = pairs.groupBy(x.alias("fighter_x"), y.alias("fighter_y")).agg(
        F.count(F.lit(1)).alias("n_bouts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return g.filter(F.col("n_bouts") >= 2)


def _share(df: DataFrame, by: list[str], within: list[str]) -> DataFrame:
    """n_bouts per ``by`` and its share of the ``within`` group; the group
    totals are a second small aggregate joined back."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_bouts"))
    totals = df.groupBy(*within).agg(F.count(F.lit(1)).alias("_total"))
    cond = [counts[c].eqNullSafe(totals[c]) for c in within]
    j = counts.join(totals, cond, "left")
    return j.select(*[counts[c] for c in by], "n_bouts", (F.col("n_bouts") / F.col("_total")).alias("share"))


def referee_workload(bouts: DataFrame) -> DataFrame:
    rows = bouts.select(
        "referee",
        F.year("date").alias("year"),
        (F.col("method").isNotNull() & (F.col("method") != "Decision")).alias("finish"),
    )
    g = rows.groupBy("referee", "year").agg(
        F.count(F.lit(1)).alias("n_bouts"), F.count_if("finish").alias("n_finishes")
    )
    totals = rows.groupBy("year").agg(F.count(F.lit(1)).alias("_total"))
    j = g.join(totals, g["year"].eqNullSafe(totals["year"]), "left")
    return j.select(
        "referee", g["year"], "n_bouts", "n_finishes", (F.col("n_bouts") / F.col("_total")).alias("share")
    )


def method_by_weight_class(bouts: DataFrame) -> DataFrame:
    return _share(bouts, ["weight_class", "method"], ["weight_class"])


def finish_round_distribution(bouts: DataFrame) -> DataFrame:
    rows = bouts.filter(F.col("rounds").isNotNull() & F.col("round_finished").isNotNull())
    return _share(rows, ["rounds", "round_finished"], ["rounds"])


def strike_quantiles_approx(participants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of significant strikes
    landed per weight class; rank error at most 1/accuracy of the group."""
    rows = participants.filter(F.col("sig_strike_landed").isNotNull())
    q = F.percentile_approx("sig_strike_landed", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = rows.groupBy("weight_class").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "weight_class",
        "n",
        *[F.get("_q", i).cast("int").alias(f"p{p}") for i, p in enumerate((25, 50, 75, 90))],
    )


def card_bout_counts(history: DataFrame) -> DataFrame:
    return history.groupBy(F.col("cards").alias("card_url")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fights").alias("n_bouts"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("batch_id").alias("first_batch"),
    )


def history_duplicates(history: DataFrame) -> DataFrame:
    """Bout URLs stored more than once and whether their copies agree.

    Whole rows are compared as one struct (nulls equal), but only those of
    repeated URLs, which the URLs alone tell.
    """
    repeated = history.groupBy(F.col("fights").alias("url")).count().filter(F.col("count") > 1)
    copies = history.join(repeated, F.col("fights").eqNullSafe(F.col("url")), "left_semi")
    whole_row = F.struct(*[F.col(c) for c in history.columns])
    # A row once, however often it is stored, with its number of copies.
    rows = copies.groupBy("fights", "batch_id", whole_row.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    return rows.groupBy("fights").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("batch_id").alias("n_batches"),
    )


def quality_flags(history: DataFrame) -> DataFrame:
    """History rows with the names of the rules they break (sorted)."""
    parsed = C.long_date("date")
    over = None
    for s in (1, 2):
        for stat in ("sig_strike", "strike", "td"):
            c = F.col(f"fighter_{s}_{stat}_landed") > F.col(f"fighter_{s}_{stat}_attempts")
            c = F.coalesce(c, F.lit(False))
            over = c if over is None else (over | c)
    expected2 = C.opposite_result("fighter_1_res")
    rules = F.array(
        F.when(F.col("date").isNull(), F.lit("date_missing")),
        F.when(F.col("date").isNotNull() & parsed.isNull(), F.lit("date_unparsed")),
        F.when(over, F.lit("landed_over_attempts")),
        F.when(
            F.coalesce(F.col("fighter_1_fighter") == F.col("fighter_2_fighter"), F.lit(False)),
            F.lit("same_fighter"),
        ),
        F.when(
            F.coalesce(F.col("fighter_2_res") != expected2, F.lit(False)), F.lit("result_mismatch")
        ),
        F.when(F.col("fighter_1_res").isNull(), F.lit("no_result")),
    )
    flagged = history.withColumn("rules", F.array_sort(F.array_compact(rules)))
    return flagged.filter(F.size("rules") > 0)


def history_quality_checks(history: DataFrame) -> DataFrame:
    return quality_flags(history).select("fights", "batch_id", "bout_pos", "rules")


def write_quarantine(history: DataFrame, path: str) -> DataFrame:
    """Write failing rows (all columns plus ``rules``) to a quarantine table;
    the history itself is left unchanged."""
    flagged = quality_flags(history)
    flagged.write.mode("overwrite").parquet(path)
    return flagged


# A run-log line: 'YYYY-MM-DD HH:MM:SS[.ffffff]: <n> fights scraped'.
LOG_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?)"
    r": ([0-9]+) fights scraped$"
)


def parse_run_log(run_log: DataFrame) -> DataFrame:
    """One row per well-formed log line: run time (read as UTC, whatever the
    session time zone) and links found."""
    part = [F.regexp_extract("line", LOG_PATTERN, i) for i in range(1, 8)]
    ok = run_log.filter(F.col("line").rlike(LOG_PATTERN))
    ts = F.try_make_timestamp(
        years=part[0].try_cast("int"),
        months=part[1].try_cast("int"),
        days=part[2].try_cast("int"),
        hours=part[3].try_cast("int"),
        mins=part[4].try_cast("int"),
        secs=part[5].try_cast("decimal(8,6)"),
        timezone=F.lit("UTC"),
    )
    return ok.select(ts.alias("run_ts"), part[6].try_cast("long").alias("n_links")).filter(
        F.col("run_ts").isNotNull()
    )


def run_cadence(runs: DataFrame) -> DataFrame:
    """Days since the previous run, weekday, and the current streak of runs
    that found nothing. The log has one line per weekly run, so a single
    ordered window is small; ``running_count`` keeps it balanced anyway."""
    order = [F.col("run_ts"), F.col("n_links")]
    ranked = running_count(runs, order, F.col("n_links") > 0, "_nonzero")
    # Calendar dates in UTC, independent of the session time zone.
    ranked = ranked.withColumn("_day", _utc_date(F.col("run_ts")))
    prev = ranked.select((F.col("_ord") + 1).alias("_ord"), F.col("_day").alias("_prev_day"))
    joined = ranked.join(prev, "_ord", "left")
    # runs since the last non-zero run: ordinal minus the ordinal where the
    # running count of non-zero runs last increased.
    last_nz = joined.groupBy("_nonzero").agg(F.min("_ord").alias("_first_in_group"))
    j = joined.join(last_nz, "_nonzero", "left")
    zero_streak = F.when(
        F.col("n_links") > 0, F.lit(0)
    ).otherwise(
        F.when(F.col("_nonzero") == 0, F.col("_ord") + 1).otherwise(
            F.col("_ord") - F.col("_first_in_group")
        )
    )
    return j.select(
        "run_ts",
        "n_links",
        F.date_diff(F.col("_day"), F.col("_prev_day")).cast("int").alias("gap_days"),
        F.dayname("_day").alias("_d"),
        zero_streak.cast("int").alias("zero_streak"),
    ).select(
        "run_ts",
        "n_links",
        "gap_days",
        F.create_map(*[x for d in _DAYS for x in (F.lit(d[:3]), F.lit(d))])[F.col("_d")].alias("weekday"),
        "zero_streak",
    )


def _utc_date(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def history_csv_roundtrip(spark: SparkSession, history: DataFrame, export_path: str) -> DataFrame:
    """Export the history as headered CSV (replacing an earlier export) and
    read it back with the declared schema."""
    write_csv_table(history.select(*BOUT_HISTORY_COLUMNS), export_path)
    return read_csv_table(spark, export_path, BOUT_HISTORY)


# (spark, tables_dir) forms.

def _participants(spark, tables_dir):
    return participant_table(clean_bouts(read_table(spark, tables_dir, "bout_history")))


def _unkeyed(spark, tables_dir):
    return unkeyed_bouts(read_table(spark, tables_dir, "bout_history"))


def fighter_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fighter_records(participant_table(_unkeyed(spark, tables_dir)))


def win_streaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return win_streaks(_participants(spark, tables_dir))


def rematches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rematches(bout_pairs(_unkeyed(spark, tables_dir)))


def referee_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referee_workload(_unkeyed(spark, tables_dir))


def method_by_weight_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return method_by_weight_class(_unkeyed(spark, tables_dir))


def finish_round_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return finish_round_distribution(_unkeyed(spark, tables_dir))


def strike_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strike_quantiles_approx(participant_table(_unkeyed(spark, tables_dir)))


def card_bout_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_bout_counts(read_table(spark, tables_dir, "bout_history"))


def history_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_duplicates(read_table(spark, tables_dir, "bout_history"))


def history_quality_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_quality_checks(read_table(spark, tables_dir, "bout_history"))


def parse_run_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_run_log(read_table(spark, tables_dir, "run_log"))


def run_cadence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_cadence(parse_run_log_job(spark, tables_dir))


def history_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_csv_roundtrip(
        spark, read_table(spark, tables_dir, "bout_history"), scratch_path(spark, "history-csv")
    )


# Equivalent SQL (DuckDB) for the reports above, used by the tests.

def _with_bouts(body: str) -> str:
    from cornerman.plans.bouts import CLEAN_BOUTS_SQL

    return f"WITH clean_bouts AS ({CLEAN_BOUTS_SQL})\n{body}"


def _with_participants(body: str) -> str:
    from cornerman.plans.bouts import PARTICIPANT_TABLE_SQL

    return f"WITH participants AS ({PARTICIPANT_TABLE_SQL})\n{body}"


FIGHTER_RECORDS_SQL = _with_participants("""
SELECT fighter, count(*) AS n_bouts,
  count(*) FILTER (WHERE res = 'W') AS wins, count(*) FILTER (WHERE res = 'L') AS losses,
  count(*) FILTER (WHERE res = 'D') AS draws, count(*) FILTER (WHERE res = 'N') AS no_contests,
  min(date) AS first_date, max(date) AS last_date
FROM participants GROUP BY fighter
""")

WIN_STREAKS_SQL = _with_participants("""
, r AS (
  SELECT fighter, res = 'W' AS win,
    row_number() OVER (PARTITION BY fighter ORDER BY date, fight_pk, side) AS rn,
    count(*) OVER (PARTITION BY fighter) AS n
  FROM participants WHERE date IS NOT NULL
), g AS (
  SELECT *, rn - sum(CASE WHEN coalesce(win, false) THEN 1 ELSE 0 END)
      OVER (PARTITION BY fighter ORDER BY rn) AS grp FROM r
), runs AS (
  SELECT fighter, grp, count(*) FILTER (WHERE coalesce(win, false)) AS len, max(rn) AS last_rn,
         bool_or(rn = n AND coalesce(win, false)) AS is_current
  FROM g GROUP BY fighter, grp
)
SELECT fighter, max(len)::INTEGER AS longest_streak,
  coalesce(max(len) FILTER (WHERE is_current), 0)::INTEGER AS current_streak
FROM runs GROUP BY fighter
""")

REMATCHES_SQL = _with_bouts("""
SELECT least(fighter_1_fighter, fighter_2_fighter) AS fighter_x,
       greatest(fighter_1_fighter, fighter_2_fighter) AS fighter_y,
       count(*) AS n_bouts, min(date) AS first_date, max(date) AS last_date
FROM clean_bouts GROUP BY 1, 2 HAVING count(*) >= 2
""")

REFEREE_WORKLOAD_SQL = _with_bouts("""
, g AS (
  SELECT referee, year(date)::INTEGER AS year, count(*) AS n_bouts,
    count(*) FILTER (WHERE method IS NOT NULL AND method <> 'Decision') AS n_finishes
  FROM clean_bouts GROUP BY 1, 2
), t AS (SELECT year(date)::INTEGER AS year, count(*) AS total FROM clean_bouts GROUP BY 1)
SELECT g.referee, g.year, g.n_bouts, g.n_finishes, g.n_bouts / t.total AS share
FROM g JOIN t ON g.year IS NOT DISTINCT FROM t.year
""")

METHOD_BY_WEIGHT_CLASS_SQL = _with_bouts("""
SELECT weight_class, method, count(*) AS n_bouts,
  count(*) / sum(count(*)) OVER (PARTITION BY weight_class) AS share
FROM clean_bouts GROUP BY 1, 2
""")

FINISH_ROUND_DISTRIBUTION_SQL = _with_bouts("""
SELECT rounds, round_finished, count(*) AS n_bouts,
  count(*) / sum(count(*)) OVER (PARTITION BY rounds) AS share
FROM clean_bouts WHERE rounds IS NOT NULL AND round_finished IS NOT NULL GROUP BY 1, 2
""")

CARD_BOUT_COUNTS_SQL = """
SELECT cards AS card_url, count(*) AS n_rows, count(DISTINCT fights) AS n_bouts,
  count(DISTINCT batch_id) AS n_batches, min(batch_id) AS first_batch
FROM bout_history GROUP BY cards
"""

HISTORY_DUPLICATES_SQL = """
SELECT fights, count(*) AS n_rows, count(DISTINCT bout_history) AS n_distinct,
  count(DISTINCT batch_id) AS n_batches
FROM bout_history GROUP BY fights HAVING count(*) > 1
"""

HISTORY_QUALITY_CHECKS_SQL = """
WITH f AS (
  SELECT fights, batch_id, bout_pos, list_sort(list_filter([
    CASE WHEN date IS NULL THEN 'date_missing' END,
    CASE WHEN date IS NOT NULL AND coalesce(try_strptime(date, '%B %d, %Y'),
         try_strptime(date, '%b %d, %Y')) IS NULL THEN 'date_unparsed' END,
    CASE WHEN coalesce(fighter_1_sig_strike_landed > fighter_1_sig_strike_attempts, false)
           OR coalesce(fighter_1_strike_landed > fighter_1_strike_attempts, false)
           OR coalesce(fighter_1_td_landed > fighter_1_td_attempts, false)
           OR coalesce(fighter_2_sig_strike_landed > fighter_2_sig_strike_attempts, false)
           OR coalesce(fighter_2_strike_landed > fighter_2_strike_attempts, false)
           OR coalesce(fighter_2_td_landed > fighter_2_td_attempts, false)
         THEN 'landed_over_attempts' END,
    CASE WHEN coalesce(fighter_1_fighter = fighter_2_fighter, false) THEN 'same_fighter' END,
    CASE WHEN coalesce(fighter_2_res <> CASE WHEN fighter_1_res = 'L' THEN 'W'
         WHEN fighter_1_res = 'W' THEN 'L' ELSE 'D' END, false) THEN 'result_mismatch' END,
    CASE WHEN fighter_1_res IS NULL THEN 'no_result' END
  ], lambda x: x IS NOT NULL)) AS rules
  FROM bout_history
)
SELECT * FROM f WHERE len(rules) > 0
"""

PARSE_RUN_LOG_SQL = """
SELECT (regexp_extract(line, '^([0-9-]+ [0-9:.]+): ([0-9]+) fights scraped$', 1) || '+00')::TIMESTAMPTZ
         AS run_ts,
       regexp_extract(line, '^([0-9-]+ [0-9:.]+): ([0-9]+) fights scraped$', 2)::BIGINT AS n_links
FROM run_log
WHERE regexp_full_match(line,
  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?: [0-9]+ fights scraped')
"""

RUN_CADENCE_SQL = f"""
WITH r AS ({PARSE_RUN_LOG_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY run_ts, n_links) AS rn FROM r),
g AS (
  SELECT *, lag(run_ts) OVER (ORDER BY rn) AS prev_ts,
    max(CASE WHEN n_links > 0 THEN rn ELSE 0 END) OVER (ORDER BY rn) AS last_nz
  FROM o
)
SELECT run_ts, n_links,
  date_diff('day', (prev_ts AT TIME ZONE 'UTC')::DATE, (run_ts AT TIME ZONE 'UTC')::DATE)::INTEGER
    AS gap_days,
  dayname((run_ts AT TIME ZONE 'UTC')::DATE) AS weekday,
  (CASE WHEN n_links > 0 THEN 0 ELSE rn - last_nz END)::INTEGER AS zero_streak
FROM g
"""
