"""Finishing interrupted collections, city by city."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.plans import ingest
from postpulse.schemas import COLLECTED_POST_SCHEMA
from postpulse.session import Tables, run_folder
from tests.test_collection import VALID_TIME


def bag(df):
    return Counter(tuple(map(str, row)) for row in df.collect())


def found_city_by_city(t):
    """What searching each pending city-day by itself finds."""
    log = t.load("collection_log").collect()
    done = {(r.day, r.country, r.city) for r in log if r.status == "done"}
    places = defaultdict(set)
    for r in t.cities.collect():
        places[r.city_ascii].add(r.country)
    terms = t.search_terms.collect()
    days = {str(r.day): r.day for r in log}
    lowest = lambda *values: tuple((v is not None, v) for v in values)
    best = {}
    for p in t.geo_posts.collect():
        if p.date not in days or p.language != "en" or p.tweet is None:
            continue
        for country in places.get(p.near, ()):
            if (days[p.date], country, p.near) in done:
                continue
            for term in terms:
                if term.keyword in p.tweet.lower():
                    key = p.date, term.feed, country, p.near, p.link
                    rank = lowest(term.position, p.fetched_at, p.likes_count, p.time, p.tweet, p.hashtags)
                    if key not in best or rank > best[key][0]:
                        best[key] = rank, {**p.asDict(), "feed": term.feed, "country": country, "city": p.near, "near": country}
    rows = [row for _, row in best.values() if row["time"] is not None and VALID_TIME.fullmatch(row["time"])]
    return Counter(tuple(str(row[c]) for c in COLLECTED_POST_SCHEMA.names) for row in rows)


@pytest.mark.parametrize("broken_step", ["write_landing", "record"])
def test_a_stop_neither_loses_nor_repeats_rows(spark, sf001, monkeypatch, broken_step):
    t = Tables(spark, sf001)
    log = t.load("collection_log").where(F.col("day") < datetime.date(2022, 3, 20))
    given = t.geo_posts, t.cities, t.search_terms, log
    whole, cut = run_folder(spark, "whole"), run_folder(spark, "cut")
    ingest.resume_collection(*given, whole)

    write, calls = ingest.write_landing, []

    def stop_in_second_portion(rows, path, *args, **options):
        calls.append(path)
        if broken_step == "record" or len(calls) < 2:
            write(rows, path, *args, **options)
        if len(calls) == 2:
            raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "write_landing", stop_in_second_portion)
        with pytest.raises(KeyboardInterrupt):
            ingest.resume_collection(*given, cut, days_at_once=10)
    first = ingest.read_collected(spark, cut).count()
    assert len(ingest.resume_collection(*given, cut, days_at_once=10)) == 2
    assert bag(ingest.read_collected(spark, cut)) == bag(ingest.read_collected(spark, whole))
    assert first < ingest.read_collected(spark, cut).count()


def test_a_stop_while_files_are_put_in_place(spark, sf001, monkeypatch):
    """Some of the day's files are there and others aren't."""
    t = Tables(spark, sf001)
    root = run_folder(spark, "stopped_ingest")
    write = ingest.write_landing

    def write_some(rows, *args, **options):
        write(rows.sample(0.5, seed=1), *args, **options)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "write_landing", write_some)
        with pytest.raises(KeyboardInterrupt):
            ingest.run_daily_ingest(t.geo_posts, t.cities, t.search_terms, "2022-04-24", root)
    run = ingest.run_daily_ingest(t.geo_posts, t.cities, t.search_terms, "2022-04-24", root)
    landed = ingest.read_written_landing(spark, run.landing_path)
    assert Counter(r.link for r in landed.collect()) == Counter(r.link for r in run.rows.collect())
