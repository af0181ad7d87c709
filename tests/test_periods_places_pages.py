"""Period figures, place names and response pages against plain Python."""

import datetime
import json
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.operators.places import resolve_places
from postpulse.operators.scoring import scored_posts
from postpulse.plans import result_jobs, storage_jobs
from postpulse.session import Tables
from postpulse.sources.responses import parse_response, response_pages


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_period_figures(spark, tables):
    by_day = defaultdict(list)
    for r in scored_posts(Tables(spark, tables).landing_posts, extra_columns=["user_id"]).where("date IS NOT NULL").collect():
        by_day[r.location, r.date].append(r)
    latest = max(day for _, day in by_day)
    expected = defaultdict(list)
    for (location, day), posts in by_day.items():
        for days in (7, 28):
            for k in range(days):
                if day + datetime.timedelta(k) <= latest:
                    expected[location, day + datetime.timedelta(k), days] += posts
    found = {(r.location, r.last_day, r.days): r for r in storage_jobs.period_figures_job(spark, tables).collect()}
    assert found.keys() == expected.keys()
    for key, posts in expected.items():
        r, n, users = found[key], len(posts), len({p.user_id for p in posts})
        assert r.posts == n and abs(r.sentiment - sum(p.score for p in posts) / n) < 1e-9
        assert abs(r.posters - users) <= max(1, 0.05 * users)
        assert sum(p.score < r.median for p in posts) <= 0.52 * n and sum(p.score > r.median for p in posts) <= 0.52 * n


def plain(name):
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join(letters.lower().split())


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def resolved(name, cities):
    form = plain(name)
    spelt = lambda r: (plain(r.city or ""), plain(r.city_ascii or ""))
    rules = {
        "country": lambda r: plain(r.country) == form,
        "city": lambda r: form in spelt(r),
        "misspelt": lambda r: len(form) >= 6 and any(one_apart(form, x) for x in (plain(r.country), *spelt(r))),
    }
    for match, fits in rules.items():
        countries = {r.country for r in cities if fits(r)}
        if countries:
            return match, len(countries), countries.pop() if len(countries) == 1 else None
    return "none", 0, None


def test_misspelt_names(spark):
    schema = "country string, city string, city_ascii string"
    cities = spark.createDataFrame([("Ålandia", "Brün", "Brun"), ("Brun", "Niamoy", "Niamoy"), ("Chad", "Niamey", "Niamey")], schema)
    names = ["  ALANDIA ", "brun", "Niamy", "Niamiy", "niamey", "Niameyy", "Alandja", "landia", "Bru", "", " ", "x" * 5000, "Alãndía"]
    rows = spark.createDataFrame([(name, 1) for name in names], "near string, posts int")
    found = {r.near: tuple(r)[2:] for r in resolve_places(rows, cities).collect()}
    assert found == {name: resolved(name, cities.collect()) for name in names}
    assert found["Niamiy"] == ("misspelt", 2, None) and found["Alandja"][2] == "Ålandia"


def test_pages_hold_each_document_once(spark, tables):
    docs = Tables(spark, tables).sentiment_docs
    by_scope = defaultdict(list)
    for r in docs.collect():
        by_scope[r.scope].append(r)
    for size in (100, 7):
        found = response_pages(docs, size).orderBy("scope", "page").collect()
        pages = defaultdict(list)
        for r in found:
            pages[r.scope].append(r)
        assert pages.keys() == by_scope.keys()
        for scope, rows in by_scope.items():
            rows.sort(key=lambda r: r.doc_id)
            cut = [rows[k : k + size] for k in range(0, len(rows), size)]
            assert [r.n_points for r in pages[scope]] == [len(x) for x in cut]
            assert [r.next_id for r in pages[scope]] == [x[-1].doc_id for x in cut[:-1]] + [None]
            points = [p for r in pages[scope] for p in json.loads(r.body)["documentResponse"]]
            number = lambda x: None if x is None or x != x or abs(x) == float("inf") else x
            assert points == [
                {"_id": r.doc_id, "location": r.location, "date": r.date, "sentiment": number(r.sentiment), "count": r["count"]} for r in rows
            ]
    sent = result_jobs.response_pages_job(spark, tables).select(F.xxhash64("scope", "page").alias("response_id"), F.lit(200).alias("status"), "body")
    assert parse_response(sent).count() == docs.count()


def test_a_repeated_key_spoils_its_own_point_only(spark):
    body = '{"documentResponse":[{"location":"a","location":"b","count":1},{"location":"c","count":2}]}'
    rows = spark.createDataFrame([(1, 200, body)], "response_id long, status int, body string")
    assert [tuple(r)[1:3] for r in parse_response(rows).orderBy("pos").collect()] == [(1, None), (2, "c")]
