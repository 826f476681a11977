"""Plan checks: the column-level jobs stay in the JVM and no job compares
all pairs."""

import os

import pytest

from cornerman.plans import bouts, history, odds


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [bouts.clean_bouts_job, bouts.participant_table_job,
     history.win_streaks_job, odds.clean_odds_job, history.history_quality_checks_job],
)
def test_no_python_and_no_pairs(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for bad in ("EvalPython", "PythonUDF", "NestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_scan_prunes_columns(spark, tiny):
    plan = _plan(history.card_bout_counts_job(spark, tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<cards:string,fights:string,batch_id:bigint>" in scan


def test_url_filter_reaches_the_scan(spark, tiny):
    from cornerman.plans import extract
    from cornerman.sources.tables import read_table

    plan = _plan(extract.latest_pages(read_table(spark, tiny, "crawl_pages"), "bout"))
    assert "StringContains(url,/fight-details/)" in plan


def test_page_bodies_are_shuffled_once(spark, tiny):
    from cornerman.plans import extract
    from cornerman.sources.tables import read_table

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(extract.parse_bout_pages(read_table(spark, tiny, "crawl_pages")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for the bodies; the latest fetches, without bodies, take two.
    assert plan.count("Exchange ") == 3, plan
