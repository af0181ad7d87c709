"""Ranks within a day, reruns in the stored history, and publishing by date; rows are made up for the tests."""

import datetime as dt

import pytest

from postpulse.operators.aggregates import country_rank_daily, rerun_drift
from postpulse.session import run_folder
from postpulse.sources.documents import read_documents, write_documents

DAY = dt.date(2022, 4, 24)


def test_equal_means_share_a_rank(spark):
    rows = [("A", DAY, 0.3, 1), ("B", DAY, 0.1 + 0.2, 2), ("C", DAY, 0.9, 1), ("D", DAY, 0.1, 1), ("A", None, 0.5, 1)]
    daily = spark.createDataFrame(rows, "location string, date date, sentiment double, count long")
    assert {r.location: r["rank"] for r in country_rank_daily(daily).collect()} == {"C": 1, "A": 2, "B": 2, "D": 4}


def test_drift_between_first_and_last_write(spark):
    at = lambda hour: dt.datetime(2022, 5, 1, hour)
    rows = [
        ("b", "overall", "A", "2022-04-24", 0.5, 10, at(3)), ("a", "overall", "A", "2022-04-24T00:00:00Z", 0.25, 8, at(1)),
        ("c", "overall", "A", "2022-04-24", None, 9, at(3)), ("d", "russia", "A", "2022-04-24", 0.5, None, at(1)),
        ("e", "russia", None, "2022-04-24", 0.5, 1, at(1)), ("f", "russia", "A", "2022-02-30", 0.5, 1, at(1)),
    ]
    docs = spark.createDataFrame(rows, "doc_id string, scope string, location string, date string, sentiment double, count long, written_at timestamp")
    found = {r.scope: tuple(r)[3:] for r in rerun_drift(docs).collect()}
    assert found == {"overall": (3, 0.25, None, None, 8, 9, 1), "russia": (1, 0.5, 0.5, 0.0, None, None, None)}


def test_orc_keeps_all_collections_and_stores_without_dates_refuse(spark):
    rows = [(scope, "A", DAY, 0.5, 1) for scope in ("overall", "ukraine", "russia")]
    results = spark.createDataFrame(rows, "scope string, location string, date date, sentiment double, count long")
    folder = run_folder(spark, "documents")
    write_documents(results, folder, fmt="orc")
    assert {r.collection for r in read_documents(spark, folder, fmt="orc").collect()} == {"overall", "ukraine", "russia"}
    with pytest.raises(ValueError):
        write_documents(results, folder, fmt="some-store")
