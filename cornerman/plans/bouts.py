"""Bout history to typed bouts and per-fighter rows.

``clean_bouts`` types and normalises every stored row and gives it the
chronological key ``fight_pk``; ``participant_table`` mirrors each bout into
two own-perspective rows with defence and ratio metrics. Both are rebuilt
from the whole history after each refresh, because a card stored late moves
the keys of every later bout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerman.functions import columns as C
from cornerman.operators.ordinal import global_ordinal
from cornerman.operators.reshape import mirror_sides, to_long
from cornerman.sources.schemas import BOUT_HISTORY_COLUMNS, MEASURES, SIDE_STAT_COLUMNS
from cornerman.sources.tables import read_table


KEY_COLUMNS = ["date", "batch_id", "card_pos", "bout_pos"]


def fight_key_order(columns: list[str]) -> list[Column]:
    """Chronological order of stored rows: date (nulls first), batch, then
    cards and bouts listed earlier on their pages last within a batch.

    The remaining columns, in stored order, only make the order total and
    repeatable (so a recomputed partition numbers its rows the same way);
    rows tied on the four keys may take their keys in any order.
    """
    order = [
        F.col("_date").asc_nulls_first(),
        F.col("batch_id").asc_nulls_first(),
        F.col("card_pos").desc_nulls_last(),
        F.col("bout_pos").desc_nulls_last(),
    ]
    order += [F.col(c).asc_nulls_first() for c in columns if c not in KEY_COLUMNS]
    return order


def with_fight_pk(history: DataFrame) -> DataFrame:
    """Add ``_date`` (parsed) and ``fight_pk`` (1..N, no gaps) to history rows."""
    keyed = history.withColumn("_date", C.long_date("date"))
    ranked = global_ordinal(keyed, fight_key_order(history.columns), "_ord")
    return ranked.withColumn("fight_pk", F.col("_ord") + 1).drop("_ord")


def fight_keys(history: DataFrame) -> DataFrame:
    """The key of every stored row with the columns that decide it."""
    needed = history.select("fights", "date", "batch_id", "card_pos", "bout_pos")
    return with_fight_pk(needed).select(
        "fights",
        F.col("_date").alias("date"),
        "batch_id",
        "card_pos",
        "bout_pos",
        "fight_pk",
    )


def clean_bouts(history: DataFrame) -> DataFrame:
    """Type and normalise every bout_history row (repeats stay)."""
    return _typed(with_fight_pk(history))


def unkeyed_bouts(history: DataFrame) -> DataFrame:
    """``clean_bouts`` with a null ``fight_pk``, for results that do not need
    the key: one scan of the columns they use, without sorting the history."""
    return _typed(
        history.withColumns({"_date": C.long_date("date"), "fight_pk": F.lit(None).cast("long")})
    )


def _typed(keyed: DataFrame) -> DataFrame:
    cols: list[Column] = [F.col("_date").alias("date"), F.col("fight_pk")]
    for s in (1, 2):
        p = f"fighter_{s}_"
        for c, _t in SIDE_STAT_COLUMNS:
            if c == "sig_strike_percent":
                cols.append(
                    C.accuracy(p + "sig_strike_landed", p + "sig_strike_attempts").alias(p + c)
                )
            elif c == "td_percent":
                cols.append(C.accuracy(p + "td_landed", p + "td_attempts").alias(p + c))
            else:
                cols.append(F.col(p + c))
    cols += [
        C.method_family("method").alias("method"),
        F.col("round_finished"),
        F.col("time"),
        C.scheduled_rounds("time_format", "round_finished").alias("rounds"),
        F.coalesce(F.col("referee"), F.lit("Missing")).alias("referee"),
        F.col("fighter_1_res"),
        F.col("fighter_2_res"),
        C.weight_class("weight_class").alias("weight_class"),
        F.col("fights"),
        F.col("batch_id"),
        F.col("card_pos"),
        F.col("bout_pos"),
    ]
    return keyed.select(*cols)


PARTICIPANT_COLUMNS = [
    "date", "fight_pk", "fighter", "method", "res", "time", "weight_class", "kd",
    "kds_received", "sig_strike_attempts", "sig_strike_landed", "sig_strikes_avoided",
    "sig_strikes_received", "strike_attempts", "strike_landed", "strikes_avoided",
    "strikes_received", "sub_attempts", "td_attempts", "td_landed", "tds_defended",
    "tds_received", "pass", "rev", "round_finished", "rounds", "sig_reg_mixture",
    "sig_reg_percent", "sig_strike_percent", "strike_percent", "td_percent", "side", "fights",
]


def participant_table(bouts: DataFrame) -> DataFrame:
    """Two own-perspective rows per clean bout (``side`` 1 and 2).

    The opponent's knockdowns and landed counts become ``*_received``, the
    opponent's misses become ``*_avoided`` / ``tds_defended``, and three
    strike ratios are added (null for a null input or a zero divisor).
    """

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"fighter_1_{name}"), F.col(f"fighter_2_{name}")

    def other(name: str) -> tuple[Column, Column]:
        return F.col(f"fighter_2_{name}"), F.col(f"fighter_1_{name}")

    per_side: dict[str, tuple[Column, Column]] = {"fighter": both("fighter"), "res": both("res")}
    for c in ["kd", "sig_strike_landed", "sig_strike_attempts", "sig_strike_percent",
              "strike_landed", "strike_attempts", "td_landed", "td_attempts", "td_percent",
              "sub_attempts", "pass", "rev"]:
        per_side[c] = both(c)
    per_side["kds_received"] = other("kd")
    per_side["sig_strikes_received"] = other("sig_strike_landed")
    per_side["strikes_received"] = other("strike_landed")
    per_side["tds_received"] = other("td_landed")
    for out, stat in [("sig_strikes_avoided", "sig_strike"), ("strikes_avoided", "strike"),
                      ("tds_defended", "td")]:
        a2, a1 = other(f"{stat}_attempts")
        l2, l1 = other(f"{stat}_landed")
        per_side[out] = (a2 - l2, a1 - l1)
    shared = ["date", "fight_pk", "method", "round_finished", "rounds", "time",
              "weight_class", "fights"]
    rows = mirror_sides(bouts, shared, per_side)
    rows = rows.withColumns(
        {
            "strike_percent": C.ratio(F.col("strike_landed"), F.col("strike_attempts")),
            "sig_reg_mixture": C.ratio(F.col("sig_strike_attempts"), F.col("strike_attempts")),
            "sig_reg_percent": C.ratio(
                F.col("sig_strike_landed") + F.col("strike_landed"),
                F.col("sig_strike_attempts") + F.col("strike_attempts"),
            ),
        }
    )
    return rows.select(*PARTICIPANT_COLUMNS)


def participants_for_storage(participants: DataFrame) -> DataFrame:
    """Stored layout of the participants table: columns in alphabetical
    order, newest ``fight_pk`` first."""
    return participants.select(*sorted(participants.columns)).orderBy(
        F.col("fight_pk").desc(), F.col("side").asc()
    )


def write_participants(participants: DataFrame, path: str) -> None:
    participants_for_storage(participants).write.mode("overwrite").parquet(path)


def bout_pairs(bouts: DataFrame) -> DataFrame:
    """One row per bout with both names and the matchup string
    ('<a> <b>', a null name written 'NA'); names are not changed."""
    return bouts.select(
        "fight_pk",
        "date",
        F.col("fighter_1_fighter").alias("fighter_a"),
        F.col("fighter_2_fighter").alias("fighter_b"),
        C.matchup_key("fighter_1_fighter", "fighter_2_fighter").alias("fight"),
    )


def keyed_pairs(history: DataFrame) -> DataFrame:
    """``bout_pairs`` of stored history rows; only the columns that they and
    the order of the bouts need are sorted."""
    names = ["fighter_1_fighter", "fighter_2_fighter"]
    needed = history.select("index_page", "cards", "fights", *names, *KEY_COLUMNS)
    return bout_pairs(with_fight_pk(needed).withColumn("date", F.col("_date")))


def measures_long(participants: DataFrame) -> DataFrame:
    """Participant measures as long rows: 15 rows per participant row."""
    return to_long(
        participants, ["fight_pk", "side", "fighter"], MEASURES, "measure", "value", "double"
    )


def clock_seconds(time: Column) -> Column:
    """'m:ss' to seconds; 'MM:SS:00' (a clock re-read as a time of day) too."""
    mmss = F.regexp_extract(time, r"^([0-9]{1,2}):([0-9]{2})(?::00)?$", 0)
    minutes = F.regexp_extract(time, r"^([0-9]{1,2}):([0-9]{2})(?::00)?$", 1)
    seconds = F.regexp_extract(time, r"^([0-9]{1,2}):([0-9]{2})(?::00)?$", 2)
    return F.when(
        mmss != "", minutes.try_cast("int") * 60 + seconds.try_cast("int")
    )


def elapsed_seconds() -> Column:
    """A stored bout's fight time from its finishing round, its clock and the
    round lengths listed in the time format ('3 Rnd (5-5-5)')."""
    listed = F.regexp_extract(F.col("time_format"), r"\(([0-9]+(?:-[0-9]+)*)\)", 1)
    lengths = F.when(listed != "", F.transform(F.split(listed, "-"), lambda x: x.cast("int")))
    lengths = F.coalesce(lengths, F.array().cast("array<int>"))
    rf = F.col("round_finished")
    before = F.aggregate(
        F.slice(lengths, F.lit(1), F.greatest(rf - 1, F.lit(0))),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    clock = clock_seconds(F.col("time"))
    fits = (rf >= 1) & ((rf <= F.size(lengths)) | ((rf == 1) & (F.size(lengths) == 0)))
    return F.when(
        F.col("time_format").isNotNull() & rf.isNotNull() & clock.isNotNull() & fits,
        before * 60 + clock,
    ).cast("int")


def bout_duration(history: DataFrame) -> DataFrame:
    """Elapsed fight time in seconds of every stored bout."""
    return with_fight_pk(history).select(
        "fight_pk", "fights", elapsed_seconds().alias("elapsed_seconds")
    )


# (spark, tables_dir) forms, reading the stored tables.

def clean_bouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_bouts(read_table(spark, tables_dir, "bout_history"))


def fight_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fight_keys(read_table(spark, tables_dir, "bout_history"))


def participant_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return participant_table(clean_bouts_job(spark, tables_dir))


def bout_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_pairs(read_table(spark, tables_dir, "bout_history"))


def measures_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures_long(participant_table_job(spark, tables_dir))


def bout_duration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bout_duration(read_table(spark, tables_dir, "bout_history"))


# Equivalent SQL (DuckDB dialect, tables as views named after them), used by
# the tests to check the jobs above.

_TIEBREAK_SQL = ", ".join(
    f"{c} ASC NULLS FIRST" for c in BOUT_HISTORY_COLUMNS if c not in KEY_COLUMNS
)

CLEAN_BOUTS_SQL = """
WITH parsed AS (
  SELECT *,
    coalesce(try_strptime(date, '%B %d, %Y'), try_strptime(date, '%b %d, %Y'))::DATE AS pdate
  FROM bout_history
)
SELECT
  pdate AS date,
  row_number() OVER (ORDER BY pdate ASC NULLS FIRST, batch_id ASC, card_pos DESC,
                     bout_pos DESC, {TIEBREAK})::BIGINT AS fight_pk,
  fighter_1_fighter, fighter_1_kd, fighter_1_sig_strike_landed, fighter_1_sig_strike_attempts,
  CASE WHEN fighter_1_sig_strike_landed = 0 AND fighter_1_sig_strike_attempts = 0 THEN 0.0
       WHEN fighter_1_sig_strike_attempts = 0 THEN NULL
       ELSE fighter_1_sig_strike_landed / fighter_1_sig_strike_attempts END
    AS fighter_1_sig_strike_percent,
  fighter_1_strike_landed, fighter_1_strike_attempts, fighter_1_td_landed, fighter_1_td_attempts,
  CASE WHEN fighter_1_td_landed = 0 AND fighter_1_td_attempts = 0 THEN 0.0
       WHEN fighter_1_td_attempts = 0 THEN NULL
       ELSE fighter_1_td_landed / fighter_1_td_attempts END AS fighter_1_td_percent,
  fighter_1_sub_attempts, fighter_1_pass, fighter_1_rev,
  fighter_2_fighter, fighter_2_kd, fighter_2_sig_strike_landed, fighter_2_sig_strike_attempts,
  CASE WHEN fighter_2_sig_strike_landed = 0 AND fighter_2_sig_strike_attempts = 0 THEN 0.0
       WHEN fighter_2_sig_strike_attempts = 0 THEN NULL
       ELSE fighter_2_sig_strike_landed / fighter_2_sig_strike_attempts END
    AS fighter_2_sig_strike_percent,
  fighter_2_strike_landed, fighter_2_strike_attempts, fighter_2_td_landed, fighter_2_td_attempts,
  CASE WHEN fighter_2_td_landed = 0 AND fighter_2_td_attempts = 0 THEN 0.0
       WHEN fighter_2_td_attempts = 0 THEN NULL
       ELSE fighter_2_td_landed / fighter_2_td_attempts END AS fighter_2_td_percent,
  fighter_2_sub_attempts, fighter_2_pass, fighter_2_rev,
  trim(split_part(method, '-', 1)) AS method,
  round_finished,
  time,
  coalesce(TRY_CAST(nullif(regexp_extract(time_format, '[0-9]'), '') AS INTEGER), round_finished)
    AS rounds,
  coalesce(referee, 'Missing') AS referee,
  fighter_1_res, fighter_2_res,
  (CASE WHEN contains(weight_class, 'Women') THEN 'Women' ELSE 'Men' END) || '_' ||
    coalesce(nullif(regexp_extract(weight_class, '\\w+weight'), ''), 'Catchweight') AS weight_class,
  fights, batch_id, card_pos, bout_pos
FROM parsed
""".replace("{TIEBREAK}", _TIEBREAK_SQL)

FIGHT_KEYS_SQL = f"""
SELECT fights, date, batch_id, card_pos, bout_pos, fight_pk FROM ({CLEAN_BOUTS_SQL})
"""

BOUT_PAIRS_SQL = f"""
SELECT fight_pk, date, fighter_1_fighter AS fighter_a, fighter_2_fighter AS fighter_b,
       coalesce(fighter_1_fighter, 'NA') || ' ' || coalesce(fighter_2_fighter, 'NA') AS fight
FROM ({CLEAN_BOUTS_SQL})
"""


def _side_sql(own: int, other: int) -> str:
    o, x = f"fighter_{own}_", f"fighter_{other}_"
    return f"""
SELECT date, fight_pk, {o}fighter AS fighter, method, {o}res AS res, time, weight_class,
  {o}kd AS kd, {x}kd AS kds_received,
  {o}sig_strike_attempts AS sig_strike_attempts, {o}sig_strike_landed AS sig_strike_landed,
  {x}sig_strike_attempts - {x}sig_strike_landed AS sig_strikes_avoided,
  {x}sig_strike_landed AS sig_strikes_received,
  {o}strike_attempts AS strike_attempts, {o}strike_landed AS strike_landed,
  {x}strike_attempts - {x}strike_landed AS strikes_avoided,
  {x}strike_landed AS strikes_received,
  {o}sub_attempts AS sub_attempts, {o}td_attempts AS td_attempts, {o}td_landed AS td_landed,
  {x}td_attempts - {x}td_landed AS tds_defended, {x}td_landed AS tds_received,
  {o}pass AS pass, {o}rev AS rev, round_finished, rounds,
  CASE WHEN {o}strike_attempts = 0 THEN NULL
       ELSE {o}sig_strike_attempts / {o}strike_attempts END AS sig_reg_mixture,
  CASE WHEN {o}sig_strike_attempts + {o}strike_attempts = 0 THEN NULL
       ELSE ({o}sig_strike_landed + {o}strike_landed)
            / ({o}sig_strike_attempts + {o}strike_attempts) END AS sig_reg_percent,
  {o}sig_strike_percent AS sig_strike_percent,
  CASE WHEN {o}strike_attempts = 0 THEN NULL
       ELSE {o}strike_landed / {o}strike_attempts END AS strike_percent,
  {o}td_percent AS td_percent, {own} AS side, fights
FROM clean_bouts
"""


PARTICIPANT_TABLE_SQL = (
    f"WITH clean_bouts AS ({CLEAN_BOUTS_SQL})\n"
    + _side_sql(1, 2)
    + "UNION ALL"
    + _side_sql(2, 1)
)

MEASURES_LONG_SQL = (
    f"WITH participants AS ({PARTICIPANT_TABLE_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT fight_pk, side, fighter, '{m}' AS measure, {m}::DOUBLE AS value FROM participants"
        for m in MEASURES
    )
)

BOUT_DURATION_SQL = f"""
WITH k AS ({CLEAN_BOUTS_SQL}),
h AS (
  SELECT k.fight_pk, k.fights, k.time, k.round_finished, b.time_format,
    CASE WHEN regexp_extract(b.time_format, '\\(([0-9]+(-[0-9]+)*)\\)', 1) = '' THEN []
         ELSE list_transform(
           string_split(regexp_extract(b.time_format, '\\(([0-9]+(-[0-9]+)*)\\)', 1), '-'),
           lambda x: x::INTEGER) END AS lengths,
    regexp_extract(k.time, '^([0-9]{{1,2}}):([0-9]{{2}})(:00)?$', 1) AS mm,
    regexp_extract(k.time, '^([0-9]{{1,2}}):([0-9]{{2}})(:00)?$', 2) AS ss
  FROM k JOIN (SELECT row_number() OVER (ORDER BY
      coalesce(try_strptime(date, '%B %d, %Y'), try_strptime(date, '%b %d, %Y'))::DATE
        ASC NULLS FIRST, batch_id ASC, card_pos DESC, bout_pos DESC, {_TIEBREAK_SQL}) AS fight_pk,
      time_format FROM bout_history) b USING (fight_pk)
)
SELECT fight_pk, fights,
  CASE WHEN time_format IS NULL OR round_finished IS NULL OR mm = '' OR round_finished < 1 THEN NULL
       WHEN round_finished > len(lengths) AND NOT (round_finished = 1 AND len(lengths) = 0)
         THEN NULL
       ELSE (coalesce(list_sum(lengths[1:round_finished - 1]), 0) * 60
             + mm::INTEGER * 60 + ss::INTEGER)::INTEGER END AS elapsed_seconds
FROM h
"""
