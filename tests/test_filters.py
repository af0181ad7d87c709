"""Row filters and date parsing on literal rows."""

import datetime as dt

import pytest

from postpulse.functions.dates import date_label, document_day, parse_post_date
from postpulse.operators import filters as P


def col_df(spark, values, name):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def kept(df, name):
    return sorted((r[name] for r in df.collect()), key=lambda v: (v is None, v))


def test_language(spark):
    df = col_df(spark, ["en", "EN", "fr", None, " en"], "language")
    assert kept(P.filter_language(df), "language") == ["en"]


def test_location(spark):
    vals = ["Argentina", "Falkland Islands", "False", "Falsetto", "argentina", "Åland", "", None, " Chile", "Zambia"]
    assert kept(P.filter_location(col_df(spark, vals, "near")), "near") == ["Argentina", "Falkland Islands", "Zambia"]


def test_min_tokens(spark):
    vals = ["a b c", "a b ", "@a @b @c", "a b", "a\nb\nc", None, "a\tb c", "  "]
    assert kept(P.filter_min_tokens(col_df(spark, vals, "tweet")), "tweet") == ["  ", "@a @b @c", "a b ", "a b c"]


def test_valid_time(spark):
    good = ["23:59:59", "1:2:3", "00:00:00"]
    bad = ["24:00:00", "12:00:60", "12:00:61", "12:00", "", " 12:00:00", "12:00:00 ", "12:00:00\n", "ad", None]
    assert kept(P.filter_valid_time(col_df(spark, good + bad, "time")), "time") == sorted(good)


def test_parse_post_date(spark):
    vals = ["2022-04-24", "junk", "2022-4-3", "2022-02-30", "2022-04-24 10:00:00", "", None, "+2022-04-24"]
    rows = col_df(spark, vals, "date").select("date", parse_post_date("date").alias("d")).collect()
    got = {r["date"]: r["d"] for r in rows}
    assert got["2022-04-24"] == dt.date(2022, 4, 24)
    assert all(v is None for k, v in got.items() if k != "2022-04-24")


def test_document_day_and_label(spark):
    vals = ["2022-04-24", "2022-04-24T10:00:00Z", "2022-04-24 10:00", "2022-13-01", "", None, "2022-03-03"]
    rows = col_df(spark, vals, "date").select(
        "date", document_day("date").alias("d"), date_label(document_day("date")).alias("l")
    ).collect()
    got = {r["date"]: (r["d"], r["l"]) for r in rows}
    assert got["2022-04-24T10:00:00Z"] == (dt.date(2022, 4, 24), "24 Apr")
    assert got["2022-03-03"] == (dt.date(2022, 3, 3), "03 Mar")
    assert got["2022-04-24 10:00"] == (None, None)
    assert got["2022-13-01"] == (None, None)


def test_exclude_dates_keeps_unparseable(spark):
    df = col_df(spark, ["2022-03-03", "2022-03-04", "junk", None], "date")
    assert kept(P.exclude_dates(df), "date") == ["2022-03-04", "junk", None]


def test_filter_day_utc_bounds(spark):
    rows = [(dt.datetime(2022, 4, 23, 23, 59, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2022, 4, 24, 0, 0, 0, tzinfo=dt.timezone.utc),),
            (dt.datetime(2022, 4, 24, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),),
            (dt.datetime(2022, 4, 25, 0, 0, 0, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "created_at timestamp")
    assert P.filter_day(df, "2022-04-24").count() == 2


def test_cutoff_keeps_picked_day(spark):
    docs = spark.createDataFrame([("2022-04-23",), ("2022-04-24",), ("2022-04-25",)], "date string")
    got = kept(P.filter_before(docs, "2022-04-24 00:01:00"), "date")
    assert got == ["2022-04-23", "2022-04-24"]


def test_validate_points(spark):
    # Made-up result documents for the test.
    docs = spark.createDataFrame(
        [("A", "2022-04-24", None, 3), ("B", "2022-04-24", 0.5, None), (None, "2022-04-24", 0.5, 1),
         ("C", "", 0.5, 1), ("D", "2022-04-24T01:00", 0.5, 0)],
        "location string, date string, sentiment double, count bigint",
    )
    got = {r["location"]: r["is_valid"] for r in P.validate_points(docs).collect()}
    assert got == {"A": True, "B": False, None: False, "C": False, "D": True}


@pytest.mark.parametrize("country,expected", [("Niger", 1), ("Nigeria", 1), ("niger", 0), ("United States ", 0)])
def test_manifest_exact_names(spark, country, expected):
    landing = spark.createDataFrame(
        [("raw_tweets/2022-04-24/ukraine/ukraine_Niger_2022-04-24_tweets.csv",),
         ("raw_tweets/2022-04-24/ukraine/ukraine_Nigeria_2022-04-24_tweets.csv",)],
        "source_file string",
    )
    manifest = spark.createDataFrame([(country,), (country,)], "country string")
    assert P.restrict_to_manifest(landing, manifest).count() == expected
