"""Daily sentiment from stored model annotations.

Each post's latest annotation is reduced to one row per post id (score sum,
number of non-NULL scores, number of sentences) before it meets the landing
rows, so the join never multiplies rows and the final aggregate combines
partial sums exactly like the lexicon path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.dates import parse_post_date
from postpulse.operators.dedup import keep_first
from postpulse.operators.scoring import annotate_text, extract_score, scope_rows, scoring_filter


def latest_annotations(annotations: DataFrame) -> DataFrame:
    return keep_first(
        annotations,
        ["post_id"],
        [F.col("annotated_at").desc_nulls_last(), F.col("annotation_id").desc_nulls_last()],
    )


def annotation_scores_per_post(annotations: DataFrame, key: str | None = None) -> DataFrame:
    """``post_id, score_sum, scored, sentences`` from each post's latest annotation."""
    elems = extract_score(latest_annotations(annotations), key)
    return elems.groupBy("post_id").agg(
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored"),
        F.count(F.lit(1)).alias("sentences"),
    )


def annotation_daily_sentiment(landing: DataFrame, annotations: DataFrame, key: str | None = None) -> DataFrame:
    """``scope, location, date, sentiment, count``: mean of non-NULL sentence
    scores, and count of sentence rows including NULL scores."""
    kept = landing.where(scoring_filter()).select(
        "id", F.col("near").alias("location"), parse_post_date("date").alias("date"), "tweet"
    )
    posts = annotate_text(kept, "tweet").drop("tweet", "text")
    per_post = annotation_scores_per_post(annotations, key)
    joined = posts.join(per_post, posts["id"] == per_post["post_id"], "inner")
    return (
        scope_rows(joined)
        .groupBy("scope", "location", "date")
        .agg(
            F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("sentiment"),
            F.sum("sentences").alias("count"),
        )
    )
