"""Table-level jobs that show whether a change in the figures is a change of opinion.

Scorers, model versions, keyword lists and thin collection days all move daily
means; these jobs measure by how much. Beside each job stands the SQL statement of
its result that the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import UKRAINE_WORDS_CORRECTED, assign_topic, clean_text
from postpulse.operators.scoring import decimal_text_to_double, score_sentiment, scored_posts
from postpulse.plans.duckdb_sql import SCORED_POSTS_CTE
from postpulse.plans.model import CLASSES, fit_sentiment_model, holdout_split, predict_labels, usable_labels
from postpulse.session import Tables


def model_version_shift(annotations: DataFrame) -> DataFrame:
    """Mean scores of each two models over the posts that both have scored.

    Per post and model only the latest annotation counts, with the mean of its
    non-NULL sentence scores; without one the post has no score by that model.
    """
    scores = F.transform("sentiment", lambda e: decimal_text_to_double(F.get(F.map_values(e["metadata"]), 1)))
    scores = F.filter(scores, lambda s: s.isNotNull())
    mean = F.try_divide(F.aggregate(scores, F.lit(0.0), lambda a, s: a + s), F.size(scores))
    latest = (
        annotations.select("post_id", "model", "annotated_at", "annotation_id", mean.alias("score"))
        .groupBy("post_id", "model")
        .agg(F.max_by("score", F.struct("annotated_at", "annotation_id")).alias("score"))
        .where("score IS NOT NULL")
    )
    a = latest.select("post_id", F.col("model").alias("model_a"), F.col("score").alias("a"))
    b = latest.select("post_id", F.col("model").alias("model_b"), F.col("score").alias("b"))
    return (
        a.join(b, "post_id")
        .where("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("a").alias("mean_a"),
            F.avg("b").alias("mean_b"),
            F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_diff"),
        )
    )


MODEL_VERSION_SHIFT_SQL = r"""
WITH latest AS (
  SELECT post_id, model, annotation_id, sentiment FROM post_annotations
  QUALIFY row_number() OVER (PARTITION BY post_id, model ORDER BY annotated_at DESC, annotation_id DESC) = 1
),
elements AS (SELECT post_id, model, unnest(sentiment) AS e FROM latest),
texts AS (SELECT post_id, model, map_values(e.metadata)[2] AS t FROM elements),
scores AS (
  SELECT post_id, model, avg(CAST(t AS DOUBLE)) AS score FROM texts
  WHERE regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') GROUP BY post_id, model
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS posts, avg(a.score) AS mean_a, avg(b.score) AS mean_b,
       avg(abs(a.score - b.score)) AS mean_abs_diff
FROM scores a JOIN scores b ON a.post_id = b.post_id AND a.model < b.model GROUP BY a.model, b.model
"""


def collection_coverage(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Per logged day and gazetteer country: cities, how many are done, attempts and minutes spent."""
    gazetteer = cities.select("country", F.col("city_ascii").alias("city")).distinct()
    countries = gazetteer.groupBy("country").agg(F.count("city").alias("cities"))
    days = log.agg(F.collect_set("day").alias("days"))
    wanted = countries.withColumn("days", days.scalar()).select("country", "cities", F.explode("days").alias("day"))
    known = log.join(gazetteer.withColumn("listed", F.lit(True)), ["country", "city"], "left")
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    tried = known.groupBy("day", "country").agg(
        F.count_distinct(F.when((F.col("status") == "done") & F.col("listed"), F.col("city"))).alias("done"),
        F.count(F.lit(1)).alias("attempts"),
        (F.sum(seconds) / 60).alias("minutes"),
    )
    none = {"done": 0, "attempts": 0, "minutes": 0.0}
    return wanted.join(tried, ["day", "country"], "left").fillna(none).select("day", "country", "cities", *none)


COLLECTION_COVERAGE_SQL = """
WITH days AS (SELECT DISTINCT day FROM collection_log),
countries AS (SELECT country, count(DISTINCT city_ascii) AS cities FROM cities GROUP BY country)
SELECT d.day, c.country, c.cities,
  (SELECT count(DISTINCT l.city) FROM collection_log l WHERE l.day = d.day AND l.country = c.country
     AND l.status = 'done' AND (l.country, l.city) IN (SELECT (country, city_ascii) FROM cities)) AS done,
  (SELECT count(*) FROM collection_log l WHERE l.day = d.day AND l.country = c.country) AS attempts,
  (SELECT coalesce(sum(epoch_us(l.ended_at) - epoch_us(l.started_at)), 0) / 6e7 FROM collection_log l
     WHERE l.day = d.day AND l.country = c.country) AS minutes
FROM days d, countries c
"""


def topic_list_impact(landing: DataFrame) -> DataFrame:
    """Topic results per country-day with the default keyword list and with its missing comma restored."""
    posts = scored_posts(landing).withColumn("mended", assign_topic("text", UKRAINE_WORDS_CORRECTED))
    scopes = F.array(
        *(
            F.struct(F.lit(name).alias("scope"), (F.col("topic") == n).alias("before"), (F.col("mended") == n).alias("after"))
            for n, name in ((1, "ukraine"), (2, "russia"))
        )
    )
    rows = posts.select("location", "date", "score", F.inline(scopes)).where("before OR after")
    return rows.groupBy("scope", "location", "date").agg(
        F.avg(F.when(F.col("before"), F.col("score"))).alias("sentiment_before"),
        F.count_if("before").alias("count_before"),
        F.avg(F.when(F.col("after"), F.col("score"))).alias("sentiment_after"),
        F.count_if("after").alias("count_after"),
    )


TOPIC_LIST_IMPACT_SQL = f"""
WITH {SCORED_POSTS_CTE},
found AS (
  SELECT *, regexp_matches(text, 'ukraine|kiev|ukranian|ukrainian|kyiv|zelensky') AS u,
         regexp_matches(text, 'russia|putin') AS r FROM scored
),
both_lists AS (
  SELECT 'ukraine' AS scope, location, date, score, topic = 1 AS before, u AND NOT r AS after FROM found
  UNION ALL SELECT 'russia', location, date, score, topic = 2, r AND NOT u FROM found
)
SELECT scope, location, date, avg(score) FILTER (WHERE before) AS sentiment_before, count(*) FILTER (WHERE before) AS count_before,
       avg(score) FILTER (WHERE after) AS sentiment_after, count(*) FILTER (WHERE after) AS count_after
FROM both_lists WHERE before OR after GROUP BY scope, location, date
"""


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """``predictions`` (scorer, label, predicted) counted for every scorer, label and class, 0 included."""
    classes = F.array(*map(F.lit, CLASSES))
    every = (
        predictions.sparkSession.range(1)
        .select(F.explode(F.array(F.lit("lexicon"), F.lit("model"))).alias("scorer"))
        .select("scorer", F.explode(classes).alias("label"))
        .select("scorer", "label", F.explode(classes).alias("predicted"))
    )
    keys = ["scorer", "label", "predicted"]
    counts = predictions.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return every.join(counts, keys, "left").fillna(0, "n")


def model_version_shift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_version_shift(Tables(spark, tables_dir).post_annotations)


def collection_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return collection_coverage(tables.load("collection_log"), tables.cities)


def topic_list_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_list_impact(Tables(spark, tables_dir).landing_posts)


def scorer_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out human labels against the lexicon's and a newly trained classifier's classes."""
    train, held = holdout_split(usable_labels(Tables(spark, tables_dir).sentiment_labels))
    by_model = predict_labels(fit_sentiment_model(train), held).select(F.lit("model").alias("scorer"), "label", "predicted")
    scored = score_sentiment(held.withColumn("text", clean_text("text")))
    side = F.when(F.col("score") > 0.5, "positive").when(F.col("score") < 0.5, "negative").otherwise("neutral")
    return confusion_counts(scored.select(F.lit("lexicon").alias("scorer"), "label", side.alias("predicted")).union(by_model))
