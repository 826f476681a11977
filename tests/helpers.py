"""Shared helpers for the tests: building small tables and comparing rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from cornerman.sources.schemas import BOUT_HISTORY, BOUT_HISTORY_COLUMNS


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, cols=None) -> Counter:
    out = Counter()
    for r in rows:
        vals = [r[c] for c in cols] if cols else list(r)
        out[tuple(norm(x) for x in vals)] += 1
    return out


def history_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A bout_history table from partial rows; absent columns are null."""
    full = [tuple(r.get(c) for c in BOUT_HISTORY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, BOUT_HISTORY)


def bout(fights, date, f1, f2, batch=0, card=0, pos=0, res="W", **stats) -> dict:
    row = {
        "index_page": "http://fightstats.test/statistics/events/completed?page=all",
        "cards": f"http://fightstats.test/event-details/card{card}",
        "date": date,
        "fights": fights,
        "fighter_1_fighter": f1,
        "fighter_2_fighter": f2,
        "fighter_1_res": res,
        "fighter_2_res": {"W": "L", "L": "W"}.get(res, "D"),
        "batch_id": batch,
        "card_pos": card,
        "bout_pos": pos,
        "method": "KO/TKO",
        "time_format": "3 Rnd (5-5-5)",
        "round_finished": 1,
        "time": "4:20",
        "weight_class": "Lightweight Bout",
    }
    row.update(stats)
    return row


def levenshtein_py(a: str, b: str) -> int:
    """Plain Levenshtein distance, a direct dynamic program the tests compare with."""
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
