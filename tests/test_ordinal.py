"""Skew-safe ordinals and lags equal their single-window definitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cornerman.operators.ordinal import global_ordinal, ordered_lags, rank_within, running_count

from helpers import bag


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of the rows; some values and keys are null.
        key = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        val = None if rnd.random() < 0.1 else rnd.randint(0, 50)
        rows.append((i, key, rnd.randint(0, 30), val))
    return rows


def test_global_ordinal_is_gap_free_and_ordered(spark):
    df = spark.createDataFrame(_rows(), "id int, k string, t int, v int")
    out = global_ordinal(df, [F.col("k").asc_nulls_first(), "t", "id"], "o", 5).collect()
    ords = sorted(r["o"] for r in out)
    assert ords == list(range(len(ords)))
    by_ord = sorted(out, key=lambda r: r["o"])
    keys = [((r["k"] is not None), r["k"] or "", r["t"], r["id"]) for r in by_ord]
    assert keys == sorted(keys)


def test_ordered_lags_match_window(spark):
    df = spark.createDataFrame(_rows(), "id int, k string, t int, v int")
    order = [F.col("t").asc(), F.col("id").desc()]
    got = ordered_lags(df, ["k"], order, ["v"], (1, 2, 3), num_partitions=7)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("*", *[F.lag("v", n).over(w).alias(f"v_lag{n}") for n in (1, 2, 3)])
    cols = ["id", "k", "t", "v", "v_lag1", "v_lag2", "v_lag3"]
    assert bag(got.collect(), cols) == bag(want.collect(), cols)


@pytest.mark.parametrize("chunk_rows", [1, 4, 7])
def test_ordered_lags_across_chunks(spark, chunk_rows):
    df = spark.createDataFrame(_rows(40), "id int, k string, t int, v int")
    order = [F.col("t"), F.col("id")]
    got = ordered_lags(df, ["k"], order, ["v"], (1, 3), num_partitions=3, chunk_rows=chunk_rows)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("*", *[F.lag("v", n).over(w).alias(f"v_lag{n}") for n in (1, 3)])
    cols = ["id", "k", "t", "v", "v_lag1", "v_lag3"]
    assert bag(got.collect(), cols) == bag(want.collect(), cols)


def test_ordered_lags_with_tiny_partitions(spark):
    df = spark.createDataFrame(_rows(40), "id int, k string, t int, v int")
    order = [F.col("t"), F.col("id")]
    got = ordered_lags(df, ["k"], order, ["v"], (1, 2, 3), num_partitions=16)
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("*", *[F.lag("v", n).over(w).alias(f"v_lag{n}") for n in (1, 2, 3)])
    cols = ["id", "v_lag1", "v_lag2", "v_lag3"]
    assert bag(got.collect(), cols) == bag(want.collect(), cols)


def test_running_count(spark):
    df = spark.createDataFrame(_rows(), "id int, k string, t int, v int")
    got = running_count(df, ["id"], F.col("v") > 25, "c", 6).collect()
    by_id = sorted(got, key=lambda r: r["id"])
    total = 0
    for r in by_id:
        total += 1 if (r["v"] is not None and r["v"] > 25) else 0
        assert r["c"] == total


def test_rank_within_matches_window(spark):
    """Groups of one row up to most of the table, over many partitions."""
    rows = [(g, i) for g, n in ((None, 5), ("a", 1), ("b", 400), ("c", 2), ("d", 60)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(5)
    found = rank_within(df, ["g"], [F.col("i")], "r", num_partitions=16)
    assert "_g" not in found.columns and found.count() == len(rows)
    assert found.filter("r != i").count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(g#" not in plan
