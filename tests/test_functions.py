"""Count and date parsing, continent scopes and guarded percentages."""

import datetime as dt

from pyspark.sql import functions as F

from epiframe.functions.dates import parse_datetime_tolerant, parse_report_date
from epiframe.functions.numeric import parse_count, percent
from epiframe.functions.scope import continent_scope, not_in_ignoring_case


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_parse_count(spark):
    cases = {
        None: (None, True), "": (0, True), "   ": (0, True), "12": (12, True),
        " 12 ": (12, True), "-7": (-7, True), "12.0": (12, True), "12.00": (12, True),
        "007": (7, True), "9223372036854775807": (9223372036854775807, True),
        "-9223372036854775808": (-9223372036854775808, True),
        "9223372036854775808": (None, False), "12.5": (None, False), "1,234": (None, False),
        "n/a": (None, False), "−5": (None, False), "12 34": (None, False),
        "abc": (None, False), "-": (None, False), ".0": (None, False),
    }
    df = _one_col(spark, list(cases))
    value, valid = parse_count("x")
    got = {r.x: (r.v, r.ok) for r in df.select("x", value.alias("v"), valid.alias("ok")).collect()}
    assert got == cases


def test_parse_report_date(spark):
    cases = {
        "2021-01-02": dt.date(2021, 1, 2), " 2021-01-02 ": dt.date(2021, 1, 2),
        "1/10/2021": dt.date(2021, 1, 10), "1/2/2021": dt.date(2021, 1, 2),
        "12/31/2020": dt.date(2020, 12, 31), "2/30/2020": None, "2021-02-30": None,
        "2021-4-31": None, "unknown": None, "": None, None: None, "2021-1-2": None,
        "13/1/2021": None,
    }
    df = _one_col(spark, list(cases))
    got = {r.x: r.d for r in df.select("x", parse_report_date("x").alias("d")).collect()}
    assert got == cases


def test_parse_datetime_tolerant(spark):
    df = _one_col(spark, ["2021-01-02", "x", "", "2/24/2020", None])
    got = {r.x: r.t for r in df.select("x", parse_datetime_tolerant("x").alias("t")).collect()}
    assert got == {"2021-01-02": dt.datetime(2021, 1, 2), "x": None, "": None,
                   "2/24/2020": dt.datetime(2020, 2, 24), None: None}


def test_percent_guards(spark):
    df = spark.createDataFrame([(1, 0), (None, 5), (5, None), (1, 3), (16777217, 100)],
                               "n bigint, d bigint")
    got = [r.p for r in df.select(percent("n", "d").alias("p")).collect()]
    assert got[:3] == [None, None, None]
    assert got[3] == 1 / 3 * 100
    assert got[4] == 16777217 / 100 * 100


def test_scopes(spark):
    df = _one_col(spark, ["Asia", "Asia ", "", " ", "  ", None])
    kept = {s: sorted([r.x for r in df.filter(continent_scope(s, "x")).collect()], key=str)
            for s in ("not_null", "named", "blank", "all")}
    assert kept["not_null"] == sorted(["Asia", "Asia ", "", " ", "  "], key=str)
    assert kept["named"] == ["Asia", "Asia "]
    assert kept["blank"] == sorted(["", " ", "  "], key=str)
    assert len(kept["all"]) == 6


def test_excluded_names_ignore_case_and_trailing_spaces(spark):
    df = _one_col(spark, ["world ", None, "Asia", "EUROPEAN UNION", " World"])
    got = sorted(r.x for r in df.filter(not_in_ignoring_case("x")).collect())
    assert got == [" World", "Asia"]


def test_like_pattern_ignores_case_inside_words(spark):
    from epiframe.functions.scope import name_matches
    df = _one_col(spark, ["United States", "ESTATES", "Estates of X", "Stat", None])
    got = sorted(r.x for r in df.filter(name_matches("%states%", "x")).collect())
    assert got == ["ESTATES", "Estates of X", "United States"]
    assert df.filter(F.col("x").isNull() & name_matches("%", "x")).count() == 0
