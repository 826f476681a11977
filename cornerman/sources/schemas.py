"""Declared schemas of the stored tables. Types are never guessed."""

from __future__ import annotations

from pyspark.sql import types as T

SIDE_STATS_INT = [
    "kd",
    "sig_strike_landed",
    "sig_strike_attempts",
    "strike_landed",
    "strike_attempts",
    "td_landed",
    "td_attempts",
    "sub_attempts",
    "pass",
    "rev",
]

# Per-side statistic columns of a bout record, in stored order.
SIDE_STAT_COLUMNS = [
    ("fighter", T.StringType()),
    ("kd", T.IntegerType()),
    ("sig_strike_landed", T.IntegerType()),
    ("sig_strike_attempts", T.IntegerType()),
    ("sig_strike_percent", T.DoubleType()),
    ("strike_landed", T.IntegerType()),
    ("strike_attempts", T.IntegerType()),
    ("td_landed", T.IntegerType()),
    ("td_attempts", T.IntegerType()),
    ("td_percent", T.DoubleType()),
    ("sub_attempts", T.IntegerType()),
    ("pass", T.IntegerType()),
    ("rev", T.IntegerType()),
]

SIDE_COLUMNS = [f"fighter_{s}_{c}" for s in (1, 2) for c, _ in SIDE_STAT_COLUMNS]

DETAIL_COLUMNS = [
    ("method", T.StringType()),
    ("round_finished", T.IntegerType()),
    ("time", T.StringType()),
    ("time_format", T.StringType()),
    ("referee", T.StringType()),
    ("fighter_1_res", T.StringType()),
    ("fighter_2_res", T.StringType()),
    ("weight_class", T.StringType()),
]


def _side_fields() -> list[T.StructField]:
    return [
        T.StructField(f"fighter_{s}_{c}", t, True)
        for s in (1, 2)
        for c, t in SIDE_STAT_COLUMNS
    ]


# The 34 values extracted from one bout page (totals, details, outcome).
BOUT_RECORD = T.StructType(
    _side_fields() + [T.StructField(c, t, True) for c, t in DETAIL_COLUMNS]
)
BOUT_RECORD_COLUMNS = [f.name for f in BOUT_RECORD.fields]

BOUT_HISTORY = T.StructType(
    [
        T.StructField("index_page", T.StringType(), True),
        T.StructField("cards", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("fights", T.StringType(), True),
    ]
    + list(BOUT_RECORD.fields)
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("card_pos", T.LongType(), True),
        T.StructField("bout_pos", T.LongType(), True),
    ]
)
BOUT_HISTORY_COLUMNS = [f.name for f in BOUT_HISTORY.fields]

CRAWL_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("html", T.StringType(), True),
    ]
)

ODDS_LINES = T.StructType(
    [
        T.StructField("card", T.StringType(), True),
        T.StructField("fighter_a", T.StringType(), True),
        T.StructField("fighter_a_odds", T.StringType(), True),
        T.StructField("fighter_b", T.StringType(), True),
        T.StructField("fighter_b_odds", T.StringType(), True),
    ]
)
ODDS_LINE_COLUMNS = [f.name for f in ODDS_LINES.fields]

RUN_LOG = T.StructType([T.StructField("line", T.StringType(), True)])

TABLE_SCHEMAS = {
    "bout_history": BOUT_HISTORY,
    "crawl_pages": CRAWL_PAGES,
    "odds_lines": ODDS_LINES,
    "run_log": RUN_LOG,
}

# The 15 per-fighter measures that feed trailing form features.
MEASURES = [
    "kd",
    "kds_received",
    "sig_strike_attempts",
    "sig_strike_landed",
    "sig_strikes_avoided",
    "sig_strikes_received",
    "strike_attempts",
    "strike_landed",
    "strikes_avoided",
    "strikes_received",
    "sub_attempts",
    "td_attempts",
    "td_landed",
    "tds_defended",
    "tds_received",
]

# Site addresses the extraction jobs recognise.
INDEX_URL = "http://fightstats.test/statistics/events/completed?page=all"
ODDS_SITE = "https://oddsarchive.test"
ODDS_SEARCH_PREFIX = "https://oddsarchive.test/search?query="
