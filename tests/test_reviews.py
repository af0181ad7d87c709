"""Jobs that compare scorers, model versions, keyword lists and collection days."""

import pytest
from pyspark.sql import functions as F

from postpulse.plans import incremental, post_jobs, review_jobs
from postpulse.plans.model import holdout_split, usable_labels
from tests.compare import assert_same

CASES = [
    (review_jobs.model_version_shift_job, review_jobs.MODEL_VERSION_SHIFT_SQL),
    (review_jobs.collection_coverage_job, review_jobs.COLLECTION_COVERAGE_SQL),
    (review_jobs.topic_list_impact_job, review_jobs.TOPIC_LIST_IMPACT_SQL),
    (incremental.incremental_daily_run_job, incremental.INCREMENTAL_DAILY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_mended_list_only_moves_posts_towards_ukraine(spark, sf0001):
    rows = review_jobs.topic_list_impact_job(spark, sf0001)
    wrong = ((F.col("scope") == "ukraine") & (F.col("count_after") < F.col("count_before"))) | (
        (F.col("scope") == "russia") & (F.col("count_after") > F.col("count_before"))
    )
    assert rows.where(wrong).count() == 0
    daily = post_jobs.daily_results_job(spark, sf0001).where("scope <> 'overall'")
    assert rows.where("count_before > 0").count() == daily.count()


def test_scorers_judge_every_held_out_row(spark, sf0001):
    rows = review_jobs.scorer_comparison_job(spark, sf0001).collect()
    assert len(rows) == 18
    held = holdout_split(usable_labels(spark.read.parquet(f"{sf0001}/sentiment_labels.parquet")))[1]
    per_label = {r["label"]: r["count"] for r in held.groupBy("label").count().collect()}
    for scorer in ("lexicon", "model"):
        for label, n in per_label.items():
            assert sum(r["n"] for r in rows if r["scorer"] == scorer and r["label"] == label) == n
