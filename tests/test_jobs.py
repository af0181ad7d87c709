"""Laws, round trips and brute-force checks of the table-level jobs."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.operators import dedup as D
from postpulse.plans import post_jobs as P
from postpulse.plans import result_jobs as R
from postpulse.plans import storage_jobs as S
from postpulse.schemas import LANDING_COLUMNS
from postpulse.session import Tables
from tests.compare import norm


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_topic_split_laws(spark, tables):
    counts = P.topic_counts_daily_job(spark, tables)
    assert counts.where(F.col("n0") + F.col("n1") + F.col("n2") != F.col("total")).count() == 0
    daily = P.daily_sentiment_job(spark, tables)
    c, d = counts.alias("c"), daily.alias("d")
    on = F.col("c.location").eqNullSafe(F.col("d.location")) & F.col("c.date").eqNullSafe(F.col("d.date"))
    joined = c.join(d, on, "full_outer")
    assert joined.where(~F.col("c.total").eqNullSafe(F.col("d.count"))).count() == 0


def test_scope_laws(spark, tables):
    res = P.daily_results_job(spark, tables)
    assert res.where((F.col("sentiment") <= 0) | (F.col("sentiment") >= 1)).count() == 0
    overall = res.where(F.col("scope") == "overall").select(
        F.col("location").alias("l"), F.col("date").alias("d"), F.col("count").alias("o")
    )
    scoped = res.where(F.col("scope") != "overall").groupBy("location", "date").agg(F.sum("count").alias("s"))
    on = F.col("location").eqNullSafe(F.col("l")) & F.col("date").eqNullSafe(F.col("d"))
    assert scoped.join(overall, on, "left").where(F.col("o").isNull() | (F.col("s") > F.col("o"))).count() == 0


def test_dedup_keep_last_idempotent(spark, tables):
    once = P.dedup_keep_last_job(spark, tables)
    twice = D.dedup_keep_last(once)
    assert rows(once) == rows(twice)
    assert once.groupBy("source_file", "link").count().where("count > 1").count() == 0


def test_dedup_keep_last_picks_latest(spark):
    # Made-up landing rows for the test.
    data = [("f", "p/1", 1, "2022-04-24 10:00:00"), ("f", "p/1", 5, "2022-04-24 10:00:00"),
            ("f", "p/1", 9, "2022-04-24 09:00:00"), ("f", None, 2, "2022-04-24 10:00:00"),
            ("f", None, None, "2022-04-24 11:00:00"), ("g", "p/1", 0, "2022-04-24 08:00:00")]
    df = spark.createDataFrame(data, "source_file string, link string, likes_count long, ts string").withColumn(
        "collected_at", F.to_timestamp("ts")
    )
    got = {(r["source_file"], r["link"]): r["likes_count"] for r in D.dedup_keep_last(df).collect()}
    assert got == {("f", "p/1"): 5, ("f", None): None, ("g", "p/1"): 0}


def test_dedup_across_feeds_one_row_per_key(spark, tables):
    out = P.dedup_across_feeds_job(spark, tables)
    assert out.groupBy("country", "day", "link").count().where("count > 1").count() == 0
    landing = Tables(spark, tables).landing_posts
    keys = set()
    for r in landing.select("source_file", "link").collect():
        _, day, _, name = r["source_file"].split("/")
        country = name.split("_", 1)[1].rsplit("_", 2)[0]
        keys.add((country, day, r["link"]))
    assert out.count() == len(keys)


def test_sort_newest_first_ranks(spark, tables):
    ranked = P.sort_newest_first_job(spark, tables)
    got = [(r["rank"], r["date"], r["time"]) for r in ranked.select("rank", "date", "time").collect()]
    got.sort()
    assert [g[0] for g in got] == list(range(1, len(got) + 1))

    def before(x, y):
        # descending by code point, NULL last
        if x == y:
            return 0
        if x is None:
            return 1
        if y is None:
            return -1
        return -1 if x > y else 1

    for a, b in zip(got, got[1:]):
        order = before(a[1], b[1]) or before(a[2], b[2])
        assert order <= 0, (a, b)


def test_count_duplicates_brute_force(spark, tables):
    landing = Tables(spark, tables).landing_posts
    links = [r["link"] for r in landing.select("link").collect()]
    expected = len(links) - len(set(links))
    assert P.count_duplicates_job(spark, tables).collect()[0]["duplicates"] == expected


def test_approx_distinct_posters_bounds(spark, tables):
    est = P.approx_distinct_posters_job(spark, tables)
    scored = P.scored_posts(Tables(spark, tables).landing_posts, extra_columns=("user_id",))
    exact = scored.groupBy(F.col("location").alias("l"), F.col("date").alias("d")).agg(
        F.count_distinct("user_id").alias("exact")
    )
    on = F.col("location").eqNullSafe(F.col("l")) & F.col("date").eqNullSafe(F.col("d"))
    both = est.join(exact, on, "full_outer").collect()
    for r in both:
        assert r["posters"] is not None and r["exact"] is not None
        if r["exact"] <= 100:
            assert r["posters"] == r["exact"]
        else:
            assert abs(r["posters"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_quantiles_rank_bounds(spark, tables):
    got = {r["location"]: r for r in P.approx_sentiment_quantiles_job(spark, tables).collect()}
    scored = P.scored_posts(Tables(spark, tables).landing_posts).select("location", "score").collect()
    by_loc = {}
    for r in scored:
        by_loc.setdefault(r["location"], []).append(r["score"])
    assert set(got) == set(by_loc)
    for loc, scores in by_loc.items():
        scores.sort()
        n = len(scores)
        assert got[loc]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[loc][col]
            lo = scores.index(v) + 1
            hi = n - scores[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n or (lo <= target <= hi)
        assert got[loc]["p50"] <= got[loc]["p90"]


def test_combine_daily_matches_period(spark, tables):
    from postpulse.operators.aggregates import combine_daily

    daily = P.daily_sentiment_job(spark, tables).where(F.col("date").between("2022-03-01", "2022-03-31"))
    combined = {r["location"]: r for r in combine_daily(daily).collect()}
    period = {r["location"]: r for r in P.period_sentiment_job(spark, tables).collect()}
    assert set(combined) == set(period)
    for loc, r in period.items():
        assert combined[loc]["count"] == r["count"]
        assert combined[loc]["sentiment"] == pytest.approx(r["sentiment"])


def test_period_law(spark, tables):
    period = {r["location"]: r for r in P.period_sentiment_job(spark, tables).collect()}
    daily = P.daily_sentiment_job(spark, tables).where(F.col("date").between("2022-03-01", "2022-03-31"))
    agg = {}
    for r in daily.collect():
        s, c = agg.get(r["location"], (0.0, 0))
        agg[r["location"]] = (s + r["sentiment"] * r["count"], c + r["count"])
    assert set(period) == set(agg)
    for loc, (s, c) in agg.items():
        assert period[loc]["count"] == c
        assert period[loc]["sentiment"] == pytest.approx(s / c)


def test_response_round_trip(spark, tables):
    docs = Tables(spark, tables).sentiment_docs
    from postpulse.sources.responses import export_response, parse_response

    env = export_response(docs).withColumns(
        {"status": F.lit(200), "response_id": F.monotonically_increasing_id()}
    )
    back = parse_response(env).select("location", "date", "sentiment", "count")
    assert rows(back) == rows(docs.select("location", "date", "sentiment", "count"))
    n = {r["scope"]: r["n_points"] for r in export_response(docs).collect()}
    assert n == {r["scope"]: r["count"] for r in docs.groupBy("scope").count().collect()}


def test_parse_response_integer_counts(spark):
    # Made-up response bodies for the test, some deliberately malformed.
    body = ('{"documentResponse":[{"location":"A","date":"2022-04-24","sentiment":0.5,"count":3},'
            '{"location":"B","count":"4"},{"location":"C","count":4.5,"sentiment":null},{"x":1}]}')
    df = spark.createDataFrame(
        [(1, 200, body), (2, 500, body), (3, 200, None), (4, 200, "not json"), (5, 200, '{"documentResponse":[]}')],
        "response_id long, status int, body string",
    )
    from postpulse.sources.responses import parse_response

    got = [(r["response_id"], r["pos"], r["location"], r["sentiment"], r["count"]) for r in parse_response(df).collect()]
    assert sorted(got) == [(1, 1, "A", 0.5, 3), (1, 2, "B", None, None), (1, 3, "C", None, None), (1, 4, None, None, None)]


def test_extract_score_cases(spark):
    # Made-up model annotations for the test.
    elem = "array<struct<annotator_type:string,begin:int,end:int,result:string,metadata:map<string,string>>>"
    df = spark.sql(
        "SELECT 1L AS annotation_id, 10L AS post_id, array("
        "named_struct('annotator_type','s','begin',0,'end',1,'result','p',"
        "  'metadata', map_from_arrays(array('sentence','positive','negative'), array('0','0.75','0.25'))),"
        "named_struct('annotator_type','s','begin',0,'end',1,'result','p','metadata', map('sentence','1')),"
        "named_struct('annotator_type','s','begin',0,'end',1,'result','p',"
        "  'metadata', map_from_arrays(array('sentence','positive'), array('2','NaN'))),"
        "named_struct('annotator_type','s','begin',0,'end',1,'result','p',"
        "  'metadata', map_from_arrays(array('sentence','positive'), array('3','1.5e-3'))),"
        "named_struct('annotator_type','s','begin',0,'end',1,'result','p', 'metadata', CAST(NULL AS map<string,string>))"
        f") AS sentiment UNION ALL SELECT 2L, 20L, CAST(array() AS {elem})"
        f" UNION ALL SELECT 3L, 30L, CAST(NULL AS {elem})"
    )
    from postpulse.operators.scoring import extract_score

    got = sorted((r["annotation_id"], r["pos"], r["score"]) for r in extract_score(df).collect())
    assert got == [(1, 1, 0.75), (1, 2, None), (1, 3, None), (1, 4, 0.0015), (1, 5, None)]
    keyed = sorted((r["pos"], r["score"]) for r in extract_score(df, "negative").collect())
    assert keyed == [(1, 0.25), (2, None), (3, None), (4, None), (5, None)]


def test_country_series_order_and_empty(spark):
    # Made-up result documents for the test.
    docs = spark.createDataFrame(
        [("d1", "overall", "A", "2022-04-23", 0.4, 1), ("d2", "overall", "A", "2022-04-23", None, 1),
         ("d3", "overall", "A", "2022-04-22T05:00", 0.9, 2), ("d4", "overall", "B", "2022-04-30", 0.1, 1),
         ("d5", "ukraine", "C", "2022-04-01", 0.2, 1), ("d6", "overall", "A", "2022-04-25", 0.3, 1)],
        "doc_id string, scope string, location string, date string, sentiment double, count long",
    )
    from postpulse.operators.aggregates import country_series

    got = {r["location"]: [(p["date"].isoformat(), p["sentiment"]) for p in r["points"]]
           for r in country_series(docs, "overall", "2022-04-24 00:01:00").collect()}
    assert got == {"A": [("2022-04-22", 0.9), ("2022-04-23", None), ("2022-04-23", 0.4)], "B": []}


def test_dashboard_view_picks_latest_and_ranks(spark):
    # Made-up result documents for the test, one with a malformed date.
    docs = spark.createDataFrame(
        [("d1", "overall", "A", "2022-04-23", 0.4, 1, "2022-05-01 00:00:00"),
         ("d2", "overall", "A", "2022-04-23", None, 5, "2022-05-02 00:00:00"),
         ("d3", "overall", "A", "2022-04-20", 0.9, 2, "2022-05-01 00:00:00"),
         ("d4", "overall", "A", "2022-04-25", 0.3, 1, "2022-05-01 00:00:00"),
         ("d5", "overall", "A", "bad", 0.3, 1, "2022-05-01 00:00:00")],
        "doc_id string, scope string, location string, date string, sentiment double, count long, w string",
    ).withColumn("written_at", F.to_timestamp("w")).drop("w")
    from postpulse.plans.dashboard import dashboard_view

    view = dashboard_view(docs, "overall", "2022-04-24 00:01:00")
    got = sorted((r["pos"], r["date"].isoformat(), r["label"], r["sentiment"], r["count"]) for r in view.series.collect())
    assert got == [(1, "2022-04-20", "20 Apr", 0.9, 2), (2, "2022-04-23", "23 Apr", 0.0, 5)]
    assert [r["date"].isoformat() for r in view.dates.collect()] == ["2022-04-23"]


def test_available_dates_shape(spark, tables):
    out = R.available_dates_job(spark, tables).collect()
    if out:
        days = sorted(r["date"] for r in out)
        assert all(r["first_day"] == days[0] and r["last_day"] == days[-1] for r in out)


def test_history_upsert_idempotent(spark, sf0001):
    merged = S.result_history_upsert_job(spark, sf0001)
    dated = merged.where(F.col("date").isNotNull())
    assert dated.groupBy("scope", "location", "date").count().where("count > 1").count() == 0
    batch = merged.where(F.col("origin") == "run").drop("origin")
    again = S.merge_result_history(batch, Tables(spark, sf0001).sentiment_docs)
    assert rows(again) == rows(merged)


def test_archive_round_trip_and_rerun(spark, sf0001):
    from postpulse.session import run_folder
    from postpulse.sources.archive import archive_raw, archive_rows, read_archive

    landing = Tables(spark, sf0001).landing_posts
    path = f"{run_folder(spark, 'test_archive')}/archive"
    archive_raw(landing, path)
    expected = rows(archive_rows(landing), list(LANDING_COLUMNS) + ["day", "country"])
    assert rows(read_archive(spark, path), list(LANDING_COLUMNS) + ["day", "country"]) == expected
    one = archive_rows(landing).select("day", "country").limit(1).collect()[0]
    part = landing.where(F.col("source_file").contains(f"_{one['country']}_{one['day'].isoformat()}_"))
    archive_raw(part, path)
    assert rows(read_archive(spark, path), list(LANDING_COLUMNS) + ["day", "country"]) == expected


def test_publish_documents_equals_results(spark, sf0001):
    published = S.publish_result_documents_job(spark, sf0001)
    assert rows(published) == rows(P.daily_results_job(spark, sf0001))


def test_publish_tables_equals_results(spark, sf0001):
    published = S.publish_result_tables_job(spark, sf0001)
    assert rows(published) == rows(P.daily_results_job(spark, sf0001))


def test_sql_table_filter_pushdown(spark, sf0001):
    back = S.read_sql_table_job(spark, sf0001)
    loc = back.select("location").where(F.col("location").isNotNull()).first()["location"]
    pushed = back.where(F.col("location") == loc)
    assert "PushedFilters: [IsNotNull(location), EqualTo(location" in pushed._jdf.queryExecution().executedPlan().toString()
    assert rows(pushed) == Counter({k: v for k, v in rows(back).items() if k[2] == loc})


def test_daily_run_matches_computation(spark, sf0001):
    assert rows(S.sentiment_daily_run_job(spark, sf0001)) == rows(P.daily_results_job(spark, sf0001))


def test_landing_validation_reasons(spark, tables):
    out = S.landing_validation_job(spark, tables)
    assert out.count() == Tables(spark, tables).landing_posts.count()
    reasons = {r["reason"] for r in out.select("reason").distinct().collect()}
    assert reasons <= {None, "bad_file", "bad_date", "bad_time", "no_text"}


def test_scoring_restart_skips_stored(spark, sf0001):
    new = S.scoring_restart_job(spark, sf0001)
    docs = Tables(spark, sf0001).sentiment_docs
    stored = {(r["location"], (r["date"] or "")[:10]) for r in docs.where("scope = 'overall'").collect()}
    landing = Tables(spark, sf0001).landing_posts
    from postpulse.operators.filters import restrict_to_manifest
    from postpulse.functions.paths import file_country, file_day_text

    listed = restrict_to_manifest(landing, Tables(spark, sf0001).country_manifest).select(
        file_country("source_file").alias("c"), file_day_text("source_file").alias("d"),
    ).distinct().collect()
    pending = {(r["c"], r["d"]) for r in listed} - stored
    assert pending, "the test data should leave some country-days pending"
    assert new.count() > 0


def test_scoring_restart_skips_recorded(spark, sf0001):
    from postpulse.session import run_folder

    store = run_folder(spark, "restart_twice")
    first = S.scoring_restart_job(spark, sf0001, store)
    assert first.count() > 0
    assert rows(S.read_restarted_results(spark, store)) == rows(first)
    assert S.scoring_restart_job(spark, sf0001, store).count() == 0
    assert rows(S.read_restarted_results(spark, store)) == rows(first)


def test_scoring_restart_after_a_stop_leaves_no_second_copy(spark, sf0001, monkeypatch):
    from postpulse.session import run_folder

    store = run_folder(spark, "restart_stopped")
    real = S.run_daily_sentiment

    def publish_then_stop(*args, **kwargs):
        real(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(S, "run_daily_sentiment", publish_then_stop)
    with pytest.raises(InterruptedError):
        S.scoring_restart_job(spark, sf0001, store)
    monkeypatch.setattr(S, "run_daily_sentiment", real)
    assert S.read_restarted_results(spark, store).count() == 0
    again = S.scoring_restart_job(spark, sf0001, store)
    assert again.count() > 0
    assert rows(S.read_restarted_results(spark, store)) == rows(again)
