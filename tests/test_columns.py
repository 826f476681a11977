"""Column expressions against worked examples."""

import datetime as dt

from pyspark.sql import functions as F

from cornerman.functions import columns as C


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("out")).collect()[0]["out"]


def test_landed_attempts(spark):
    df = spark.createDataFrame([("12 of 30",), ("---",), (None,), ("1:23",)], "v string")
    la = C.landed_attempts(F.col("v"))
    got = [tuple(r) for r in df.select(la[0], la[1]).collect()]
    assert got == [(12, 30), (None, None), (None, None), (None, None)]


def test_percent_and_numbers(spark):
    assert one(spark, C.percent_fraction, "40%") == 0.01 * 40
    assert one(spark, C.percent_fraction, "---") is None
    assert one(spark, C.whole_number, "7") == 7
    assert one(spark, C.whole_number, "1:23") is None
    assert one(spark, C.whole_number, "99999999999") is None


def test_dates(spark):
    assert one(spark, C.long_date, "April 08, 2023") == dt.date(2023, 4, 8)
    assert one(spark, C.long_date, "Apr 8, 2023") == dt.date(2023, 4, 8)
    assert one(spark, C.long_date, "TBD") is None
    assert one(spark, C.ordinal_date, "Nov 12th 2022") == dt.date(2022, 11, 12)
    assert one(spark, C.ordinal_date, "Aug 21st 2021") is None
    assert one(spark, lambda c: C.ordinal_date(c, True), "Aug 21st 2021") == dt.date(2021, 8, 21)
    assert one(spark, lambda c: C.ordinal_date(c, True), "Nov 1st 2022") == dt.date(2022, 11, 1)


def test_card_label_split(spark):
    df = spark.createDataFrame(
        [("Card 9 Nov 12th 2022",), ("Nov 12th 2022",), ("Nov 12th",), ("A  B Nov 1st 2020",)],
        "v string",
    )
    head, tail = C.split_trailing_tokens(F.col("v"))
    got = [tuple(r) for r in df.select(head, tail).collect()]
    assert got == [
        ("Card 9", "Nov 12th 2022"),
        (None, "Nov 12th 2022"),
        (None, None),
        ("A  B", "Nov 1st 2020"),
    ]


def test_odds(spark):
    df = spark.createDataFrame([("+150",), ("-200",), ("n/a",), ("",), ("+ 1 50",), (" -110 ",)], "v string")
    got = [r[0] for r in df.select(C.american_odds("v")).collect()]
    assert got == [150, -200, None, None, None, -110]


def test_ratios_and_results(spark):
    df = spark.createDataFrame([(3, 4), (0, 0), (None, 4), (2, 0)], "l int, a int")
    got = [r[0] for r in df.select(C.accuracy("l", "a")).collect()]
    assert got == [0.75, 0.0, None, None]
    df = spark.createDataFrame([("W",), ("L",), ("D",), ("N",), (None,)], "v string")
    got = [tuple(r) for r in df.select(C.opposite_result("v"), C.win_label("v")).collect()]
    assert got == [("L", 1), ("W", 0), ("D", 0), ("D", 0), ("D", None)]


def test_normalisation(spark):
    assert one(spark, C.method_family, "Decision - Split") == "Decision"
    assert one(spark, C.method_family, "KO/TKO") == "KO/TKO"
    df = spark.createDataFrame([("3 Rnd (5-5-5)", 3), ("No Time Limit", 1)], "f string, r int")
    assert [r[0] for r in df.select(C.scheduled_rounds("f", "r")).collect()] == [3, 1]
    cases = {
        "Women's Strawweight Bout": "Women_Strawweight",
        "Light Heavyweight Bout": "Men_Heavyweight",
        "Open Weight Bout": "Men_Catchweight",
        "Catch  Weight Bout": "Men_Catchweight",
    }
    for raw, want in cases.items():
        assert one(spark, C.weight_class, raw) == want
    assert one(spark, lambda c: C.weight_class(c, True), "Light Heavyweight Bout") == "Men_Light_Heavyweight"


def test_text_helpers(spark):
    assert one(spark, C.clean_text, "\n  Pat  Vale \n") == "Pat  Vale"
    assert one(spark, lambda c: C.clean_text(c, squish=True), "\n Pat \t Vale ") == "Pat Vale"
    assert one(spark, lambda c: C.search_url(c, "https://x/?q="), " Ana  Reyes ") == "https://x/?q=Ana+Reyes"
    df = spark.createDataFrame([("Ana", None)], "a string, b string")
    assert df.select(C.matchup_key("a", "b")).collect()[0][0] == "Ana NA"
