"""Re-running a day replaces that day's output and leaves the rest unchanged."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from postpulse.plans.daily_run import daily_results
from postpulse.plans.incremental import renew_results, seed_store
from postpulse.plans.ingest import run_daily_ingest
from postpulse.schemas import RESULT_SCHEMA
from postpulse.session import Tables, run_folder
from postpulse.sources.documents import documents_as_results, read_documents, write_documents
from tests.compare import norm


def bag(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_publish_rerun_replaces_only_its_dates(spark, sf0001):
    results = daily_results(Tables(spark, sf0001).landing_posts).cache()
    target = f"{run_folder(spark, 'publish_rerun')}/documents"
    write_documents(results, target, mode="replace")
    day = results.where(F.col("date").isNotNull()).select("date").first()["date"]
    changed = results.where(F.col("date") == F.lit(day)).withColumn("count", F.col("count") + 1000)
    write_documents(changed, target)
    back = documents_as_results(read_documents(spark, target))
    assert bag(back.where(~F.col("date").eqNullSafe(F.lit(day)))) == bag(results.where(~F.col("date").eqNullSafe(F.lit(day))))
    assert bag(back.where(F.col("date") == F.lit(day))) == bag(changed)
    write_documents(changed, target, mode="append")
    assert read_documents(spark, target).count() == results.count() + changed.count()


def test_days_without_results_are_emptied(spark):
    """A scored day is replaced in each collection, also where nothing is left of it."""
    day = lambda d: datetime.date(2022, 4, d)
    rows = [(scope, "Mali", day(d), 0.5, d) for scope in ("overall", "ukraine", "russia") for d in (1, 2, 3)]
    rows.append(("russia", "Chad", None, 0.5, 9))
    target = f"{run_folder(spark, 'emptied')}/documents"
    write_documents(spark.createDataFrame(rows, RESULT_SCHEMA), target)
    again = [("overall", "Mali", day(1), 0.9, 1), ("overall", "Chad", None, 0.1, 1)]
    days = spark.createDataFrame([(day(1),), (day(2),)], "day date")
    write_documents(spark.createDataFrame(again, RESULT_SCHEMA), target, days=days)
    back = {tuple(r) for r in documents_as_results(read_documents(spark, target)).collect()}
    assert back == {*again, *(r for r in rows if r[2] == day(3))}
    assert read_documents(spark, target, "russia").count() == 1
    assert read_documents(spark, f"{target}/collection=russia/day=2022-04-02").count() == 0


def test_incremental_run_touches_no_other_day(spark, sf0001):
    tables, root = Tables(spark, sf0001), run_folder(spark, "incremental")
    target = f"{root}/documents"
    seed_store(tables.sentiment_docs, target)
    files = lambda: {r.path: r.modificationTime for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(target).drop("content").collect()}
    before = files()
    days = {str(r.day) for r in renew_results(tables.landing_posts, target, "2022-04-24", root).collect()}
    after = files()
    assert "2022-04-24" in days
    assert {p for p, t in before.items() if after.get(p) != t} == {p for p in before if p.split("/day=")[1][:10] in days}
