"""Physical plans of the daily job, and independence from partitioning."""

from collections import Counter

from postpulse.plans import post_jobs as P
from postpulse.session import Tables
from tests.compare import norm

CLEANER = "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace"


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_daily_plan_is_native_and_single_pass(spark, sf001):
    plan = plan_text(P.daily_results_job(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan
    assert plan.count(CLEANER) == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EqualTo(language,en)" in plan


def test_topic_filter_keeps_one_cleaner(spark, sf001):
    plan = plan_text(P.daily_sentiment_by_topic_job(spark, sf001))
    assert plan.count(CLEANER) == 1
    plan = plan_text(P.filter_topic_job(spark, sf001, 2))
    assert plan.count(CLEANER) == 1


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def bag(df):
        return Counter(tuple(norm(v) for v in r) for r in df.collect())

    base = bag(P.daily_results_job(spark, sf001))
    landing = Tables(spark, sf001).landing_posts.repartition(13)
    from postpulse.plans.daily_run import daily_results

    assert bag(daily_results(landing)) == base
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert bag(P.daily_results_job(spark, sf001)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
