"""Landing files with differing headers, response bodies, searches, publishing and streams."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from postpulse.operators.aggregates import approx_top_terms
from postpulse.operators.dedup import newest_post_copies
from postpulse.operators.search import keyword_harvest, search_grid
from postpulse.plans.daily_run import daily_results
from postpulse.plans.ingest import run_daily_ingest
from postpulse.schemas import LANDING_SCHEMA, RESULT_SCHEMA
from postpulse.session import Tables, run_folder
from postpulse.sources.documents import documents_as_results, read_documents, write_documents
from postpulse.sources.responses import parse_response
from postpulse.streaming.daily import merge_daily_results, read_daily_results, start_daily_stream
from postpulse.streaming.upsert import merge_post_table, read_post_table, start_post_upsert_stream
from tests.test_reruns import bag

# Made-up posts. The files differ in column order, extra columns and missing columns.
FILES = {
    "Niger": 'id,tweet,link\n1,"a, ""b""\nc",l1\n',
    "Côte d'Ivoire [x]": 'link,mood,id,tweet\nl2,sad,2, d \n',
    "Chad": "id,link\n3,l3\n",
}
WANTED = {("1", 'a, "b"\nc', "l1", "Niger"), ("2", " d ", "l2", "Côte d'Ivoire [x]"), ("3", None, "l3", "Chad")}


def test_response_points_do_not_affect_each_other(spark):
    points = (
        '[null,"x",{"location":5,"date":7,"sentiment":"NaN","count":"3"},'
        '{"location":"a","date":"2022-04-24","sentiment":1,"count":2,"more":[]},{"count":2.0,"sentiment":0.5}]'
    )
    body = f'{{"documentResponse":{points}}}'
    bodies = [body, body + " x", body + "]", '{"documentResponse":[]}', '{"documentResponse":{}}', "[1]", "", None]
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, status int, body string")
    assert [tuple(r) for r in parse_response(rows).orderBy("response_id", "pos").collect()] == [
        (0, 1, None, None, None, None),
        (0, 2, None, None, None, None),
        (0, 3, None, None, None, None),
        (0, 4, "a", "2022-04-24", 1.0, 2),
        (0, 5, None, None, 0.5, None),
    ]


def test_searches_take_any_number_of_phrases(spark):
    terms = spark.range(20_000).select(
        F.lit("russia").alias("feed"), F.format_string("<%d>", "id").alias("keyword"), F.col("id").alias("position")
    )
    cities = spark.createDataFrame([("Chad", "Sarh"), ("Chad", "Sarh"), ("Mali", "Gao")], "country string, city_ascii string")
    assert search_grid(cities, terms, "2022-04-24").distinct().count() == 40_000
    posts = spark.createDataFrame(
        [(1, "Gao", "2022-04-24", "en", "<7> and <19999>"), (2, "Gao", "2022-04-24", "en", None),
         (3, "gao", "2022-04-24", "en", "<7>")],
        "id long, near string, date string, language string, tweet string",
    )
    hits = keyword_harvest(posts, cities, terms, "2022-04-24").select("id", "country", "city", "keyword", "position")
    assert {tuple(r) for r in hits.collect()} == {(1, "Mali", "Gao", "<7>", 7), (1, "Mali", "Gao", "<19999>", 19999)}


def test_rerun_with_fewer_scopes_leaves_no_old_documents(spark):
    one, two = dt.date(2022, 4, 24), dt.date(2022, 4, 25)
    first = [("overall", "Mali", one, 0.5, 2), ("ukraine", "Mali", one, 0.5, 2), ("ukraine", "Mali", two, 0.1, 1)]
    target = f"{run_folder(spark, 'fewer_scopes')}/documents"
    write_documents(spark.createDataFrame(first, RESULT_SCHEMA), target)
    write_documents(spark.createDataFrame([("overall", "Mali", one, 0.7, 1)], RESULT_SCHEMA), target)
    back = documents_as_results(read_documents(spark, target))
    assert {tuple(r) for r in back.collect()} == {("overall", "Mali", one, 0.7, 1), ("ukraine", "Mali", two, 0.1, 1)}


def test_top_terms_sketch_is_within_its_error(spark):
    terms = spark.range(200_000).select(
        F.when(F.col("id") % 2 == 0, F.concat(F.lit("w"), F.col("id") % 20)).otherwise(F.col("id").cast("string")).alias("term")
    )
    got = {r["term"]: r["n_est"] for r in approx_top_terms(terms, 10).collect()}
    assert set(got) == {f"w{i}" for i in range(0, 20, 2)}
    assert all(abs(n - 10_000) <= 200 for n in got.values())


def _parts(df, order, path, n):
    df.repartitionByRange(n, order).write.parquet(path)
    return path


def test_post_table_stream_keeps_newest_copies(spark, sf0001):
    posts = Tables(spark, sf0001).geo_posts
    root = run_folder(spark, "post_stream")
    source = _parts(posts, "fetched_at", f"{root}/source", 4)
    start_post_upsert_stream(spark, source, posts.schema, f"{root}/t", f"{root}/c", max_files_per_trigger=1).awaitTermination()
    key = ["id", "fetched_at", "likes_count", "retweets_count"]
    expected = bag(newest_post_copies(posts).select(key))
    assert bag(read_post_table(spark, f"{root}/t", posts.schema).select(key)) == expected
    # A base that was only begun, and a batch that a stop cut off, don't count.
    posts.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/t/base=9")
    assert bag(read_post_table(spark, f"{root}/t", posts.schema).select(key)) == expected
    merge_post_table(spark, f"{root}/t", posts.schema)
    assert spark.read.parquet(f"{root}/t/base=3").count() == sum(expected.values())
    assert bag(read_post_table(spark, f"{root}/t", posts.schema).select(key)) == expected


def test_daily_stream_equals_batch(spark, sf0001):
    landing = Tables(spark, sf0001).landing_posts
    root = run_folder(spark, "daily_stream")
    source = _parts(landing, "collected_at", f"{root}/source", 3)
    assert spark.read.parquet(source).schema == LANDING_SCHEMA
    start_daily_stream(spark, source, f"{root}/r", f"{root}/c", max_files_per_trigger=1).awaitTermination()
    expected = bag(daily_results(landing))
    assert bag(read_daily_results(spark, f"{root}/r")) == expected
    merge_daily_results(spark, f"{root}/r")
    assert bag(read_daily_results(spark, f"{root}/r")) == expected
