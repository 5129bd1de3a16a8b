"""Panels delivered as CSV text: exact round trips and strict conversion."""

import pytest
from pyspark.sql import functions as F

from epiframe.functions.numeric import to_bigint, to_double, to_int
from epiframe.sources import text_panels
from tests import fixtures
from tests.helpers import assert_same_rows


def test_csv_round_trip_keeps_null_empty_and_space(spark, scratch):
    o = fixtures.outcomes(spark)
    text_panels.write_text(o, f"{scratch}/o")
    back = text_panels.convert_text_panel(text_panels.read_text(spark, f"{scratch}/o", "outcomes"),
                                          "outcomes")
    assert back.schema == o.schema
    assert_same_rows(back.collect(), o.collect(), "outcomes")
    v = fixtures.vaccinations(spark)
    text_panels.write_text(v, f"{scratch}/v")
    vb = text_panels.convert_text_panel(text_panels.read_text(spark, f"{scratch}/v", "vaccinations"),
                                        "vaccinations")
    assert_same_rows(vb.collect(), v.collect(), "vaccinations")


def test_one_large_partition_is_written_as_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(text_panels, "RECORDS_PER_FILE", 5)
    o = fixtures.outcomes(spark).coalesce(1)
    text_panels.write_text(o, f"{scratch}/o")
    text = text_panels.read_text(spark, f"{scratch}/o", "outcomes")
    per_file = [row["count"] for row in text.groupBy(F.input_file_name()).count().collect()]
    assert len(per_file) > 1 and max(per_file) <= 5
    assert_same_rows(text_panels.convert_text_panel(text, "outcomes").collect(), o.collect(), "outcomes")


def test_strict_conversion_fails_on_bad_counts(spark):
    # Text rows made up for the test, one with a note where a count belongs.
    text = spark.createDataFrame([("Asia", "A", "2021-01-01", "10", "", " 3 ", None, "4.0"),
                                  ("Asia", "B", "1/2/2021", "n/a", "1", "1", "1", "1")],
                                 text_panels.text_schema(text_panels.PANELS["outcomes"]))
    with pytest.raises(Exception):
        text_panels.convert_text_panel(text, "outcomes").collect()
    valid, rejected = text_panels.convert_text_panel(text, "outcomes", strict=False)
    assert [tuple(r) for r in valid.collect()] == [
        ("Asia", "A", fixtures.D(2021, 1, 1), 10, 0, 3, None, 4)]
    assert [tuple(r) for r in rejected.collect()] == [("B", "1/2/2021", "population", "n/a")]


def test_date_format_and_blank_continent(spark):
    text = spark.createDataFrame([(None, "A", "02.01.2021", "1", "1", "1", "1", "1")],
                                 text_panels.text_schema(text_panels.PANELS["outcomes"]))
    row = text_panels.convert_text_panel(text, "outcomes", date_format="dd.MM.yyyy",
                                         blank_continent=True).collect()[0]
    assert row.date == fixtures.D(2021, 1, 2) and row.continent == ""


def test_strict_casts(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), (" 12 ",), ("16777217",), ("1e3",)], "x string")
    got = [(r.d, r.b) for r in df.select(to_double("x").alias("d"), to_bigint(
        F.when(F.col("x") == "1e3", None).otherwise(F.col("x"))).alias("b")).collect()]
    assert got == [(0.0, 0), (0.0, 0), (None, None), (12.0, 12), (16777217.0, 16777217),
                   (1000.0, None)]
    for bad, fn in [("abc", to_double), ("3000000000", to_int), ("12.0", to_bigint),
                    ("12.7", to_bigint)]:
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "x string").select(fn("x")).collect()
    assert spark.range(1).select(to_int(F.lit(12.7)).alias("i")).collect()[0].i == 12


HEADER = "continent,location,date,population,total_cases,new_cases,total_deaths,new_deaths\n"


def test_files_load_into_a_table_or_not_at_all(spark, scratch):
    # Text made up for the test: quotes, line breaks and blanks in every place.
    good = HEADER + ('Asia," A ""b"", \\x\nc ",2021-01-01, 7 ,,3.0,\\N,-2\n'
                     ',\\N,2021-02-30,"","0",1,1,1\n" ",\\\\N,\\N,1,1,1,1,1\n')
    folders = {}
    for name, text in {"good": good, "bad": HEADER + "Asia,A,2021-01-01,1,1,1,1,1\nAsia,B,2021-01-01,1,1,1.5,1,1\n",
                       "order": HEADER.replace("continent,location", "location,continent") + "A,Asia,,1,1,1,1,1\n",
                       }.items():
        folders[name] = f"{scratch}/{name}.csv"
        with open(folders[name], "w") as file:
            file.write(text)
    load = lambda name: text_panels.load_text_panel(spark, folders[name], "outcomes", "loaded", f"{scratch}/{name}")
    expected = [("Asia", ' A "b", \\x\nc ', fixtures.D(2021, 1, 1), 7, 0, 3, None, -2),
                ("", None, None, 0, 0, 1, 1, 1), (" ", "\\\\N", None, 1, 1, 1, 1, 1)]
    assert_same_rows(load("good").collect(), expected, "good")
    for name in ("bad", "order"):
        with pytest.raises(Exception):
            load(name)
        assert_same_rows(spark.table("loaded").collect(), expected, "unchanged")


def test_dose_files_load_by_the_same_rules(spark, scratch):
    with open(f"{scratch}/doses.csv", "w") as file:
        file.write("location;date;new_vaccinations\nA;03.02.2021;\nB;2021-02-03;4.00\n")
    found = text_panels.load_text_panel(spark, f"{scratch}/doses.csv", "vaccinations", "doses_loaded",
                                        f"{scratch}/doses", date_format="dd.MM.yyyy", delimiter=";")
    assert_same_rows(found.collect(), [("A", fixtures.D(2021, 2, 3), 0), ("B", None, 4)], "doses")
