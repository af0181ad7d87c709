"""The trainable classifier and the jobs that score with it."""

from pyspark.sql import functions as F

from postpulse.plans import model_jobs as M
from postpulse.plans import post_jobs as P


def test_classifier_quality(spark):
    from tests.conftest import data_root

    tables = f"{data_root()}/sf0.1"
    held = M.train_sentiment_model_job(spark, tables).cache()
    n = held.count()
    assert n >= 400
    acc = held.where(F.col("label") == F.col("predicted")).count() / n
    majority = held.groupBy("label").count().agg(F.max("count")).collect()[0][0] / n
    assert acc >= 0.5 and acc >= majority + 0.10
    assert held.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0
    assert held.where(F.pmod("label_id", F.lit(5)) != 0).count() == 0


def test_model_daily_counts_match_lexicon(spark, sf0001):
    model = M.model_daily_sentiment_job(spark, sf0001)
    lexicon = P.daily_results_job(spark, sf0001)
    key = ["scope", "location", "date", "count"]
    assert sorted(map(tuple, model.select(*key).collect()), key=str) == sorted(
        map(tuple, lexicon.select(*key).collect()), key=str
    )
    assert model.where((F.col("sentiment") < 0) | (F.col("sentiment") > 1)).count() == 0


def test_pretrained_scoring_shape(spark, sf0001):
    out = M.pretrained_sentiment_scoring_job(spark, sf0001)
    assert out.columns == ["location", "date", "sentiment", "count"]
    assert out.count() == P.daily_sentiment_job(spark, sf0001).count()


def test_usable_labels(spark):
    from postpulse.plans.model import usable_labels

    # Made-up labelled texts for the test.
    df = spark.createDataFrame(
        [(1, "fine day", " Positive"), (2, "bad", "negative\t"), (3, " \t　", "neutral"), (4, None, "neutral"),
         (5, "ok", None), (6, "ok", "mixed"), (7, "x", "NEUTRAL")],
        "label_id long, text string, label string",
    )
    got = {r["label_id"]: r["label"] for r in usable_labels(df).collect()}
    assert got == {1: "positive", 2: "negative", 7: "neutral"}
