"""Table-level jobs over the landing posts: filters, text, scores, aggregates.

Each function takes a SparkSession and the folder holding the input tables
(``<tables_dir>/<name>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.functions.dates import parse_post_date
from postpulse.functions.paths import file_country, file_day_text
from postpulse.operators import aggregates as A
from postpulse.operators import dedup as D
from postpulse.operators import feeds as FD
from postpulse.operators import filters as P
from postpulse.operators.scoring import LexiconScorer, annotate_text, scored_posts, scoring_filter
from postpulse.operators.sorting import rank_newest_first
from postpulse.plans.daily_run import daily_results
from postpulse.session import Tables

DEFAULT_PERIOD = ("2022-03-01", "2022-03-31")


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).landing_posts


def _scored(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    return scored_posts(_landing(spark, tables_dir), extra_columns=extra)


# -- scores and aggregates ---------------------------------------------------

def daily_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_sentiment(_scored(spark, tables_dir))


def daily_sentiment_by_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_sentiment_by_topic(_scored(spark, tables_dir))


def daily_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three scopes, without publishing (the computation of the daily run)."""
    return daily_results(_landing(spark, tables_dir))


def batch_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir).where(P.file_day_not_in())
    keep = scoring_filter(apply_file_day=False)
    rows = landing.select(
        file_country("source_file").alias("batch_country"),
        file_day_text("source_file").alias("batch_day"),
        keep.alias("_kept"),
        F.col("tweet"),
    )
    rows = annotate_text(rows, "tweet", when=F.col("_kept"))
    scored = rows.withColumn("score", F.when(F.col("_kept"), LexiconScorer().score_column("text")))
    return A.batch_sentiment(scored)


def topic_counts_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.topic_counts_daily(_scored(spark, tables_dir))


def language_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.language_counts(_landing(spark, tables_dir))


def row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.row_counts(_landing(spark, tables_dir))


def term_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.term_frequencies(_scored(spark, tables_dir), Tables(spark, tables_dir).stop_words)


def top_terms_job(spark: SparkSession, tables_dir: str, k: int = 150) -> DataFrame:
    return A.top_terms(term_frequencies_job(spark, tables_dir), k)


def approx_top_terms_job(spark: SparkSession, tables_dir: str, k: int = 150) -> DataFrame:
    return A.approx_top_terms(A.counted_terms(_scored(spark, tables_dir), Tables(spark, tables_dir).stop_words), k)


def approx_distinct_posters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_posters(_scored(spark, tables_dir, extra=("user_id",)))


def approx_sentiment_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_sentiment_quantiles(_scored(spark, tables_dir))


def period_sentiment_job(spark: SparkSession, tables_dir: str, first_day: str = DEFAULT_PERIOD[0],
                         last_day: str = DEFAULT_PERIOD[1]) -> DataFrame:
    return A.period_sentiment(_scored(spark, tables_dir), first_day, last_day)


def score_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tweets = _landing(spark, tables_dir).select("tweet").distinct()
    texts = annotate_text(tweets, "tweet")
    p, n = LexiconScorer().counts("text")
    return texts.select("tweet", "text", p.alias("p"), n.alias("n")).withColumn(
        "score", (F.col("p") + 1) / (F.col("p") + F.col("n") + 2)
    )


def annotation_daily_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postpulse.operators.annotations import annotation_daily_sentiment

    t = Tables(spark, tables_dir)
    return annotation_daily_sentiment(t.landing_posts, t.post_annotations)


# -- filters and projections ---------------------------------------------------

def select_post_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.select_post_columns(_landing(spark, tables_dir))


def filter_language_job(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    return P.filter_language(_landing(spark, tables_dir), lang)


def filter_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_location(_landing(spark, tables_dir))


def filter_min_tokens_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return P.filter_min_tokens(_landing(spark, tables_dir), n)


def filter_valid_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.filter_valid_time(_landing(spark, tables_dir))


def exclude_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.exclude_dates(_landing(spark, tables_dir))


def filter_topic_job(spark: SparkSession, tables_dir: str, topic: int = 1) -> DataFrame:
    rows = _landing(spark, tables_dir).select(
        "id", F.col("near").alias("location"), parse_post_date("date").alias("date"), "tweet"
    )
    return P.filter_topic(annotate_text(rows, "tweet"), topic).select("id", "location", "date", "text", "topic")


def standardize_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.standardize_posts(_landing(spark, tables_dir))


def restrict_to_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.restrict_to_manifest(t.landing_posts, t.country_manifest)


# -- feeds, files and duplicates -------------------------------------------------

def union_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir)
    return FD.union_feeds(landing.where(F.col("feed") == "ukraine"), landing.where(F.col("feed") == "russia"))


def combine_by_topic_job(spark: SparkSession, tables_dir: str, feed: str = "ukraine") -> DataFrame:
    return FD.combine_by_topic(_landing(spark, tables_dir), feed)


def pair_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.pair_feeds(_landing(spark, tables_dir))


def feed_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.feed_overlap(_landing(spark, tables_dir))


def manifest_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return FD.manifest_gaps(t.country_manifest, t.landing_posts)


def landing_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.landing_audit(_landing(spark, tables_dir))


def dedup_keep_last_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedup_keep_last(_landing(spark, tables_dir))


def dedup_across_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedup_across_feeds(_landing(spark, tables_dir))


def count_duplicates_job(spark: SparkSession, tables_dir: str, key: str = "link") -> DataFrame:
    return A.count_duplicates(_landing(spark, tables_dir), key)


def sort_newest_first_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_newest_first(_landing(spark, tables_dir))


# -- per-text functions ------------------------------------------------------------

def _distinct_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landing(spark, tables_dir).select("tweet").distinct()


def _text_job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _distinct_tweets(spark, tables_dir).select("tweet", fn("tweet").alias("result"))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = f"Distinct tweets with ``{fn.__name__}`` applied."
    return job


strip_urls_job = _text_job(T.strip_urls)
strip_emoji_job = _text_job(T.strip_emoji)
strip_mentions_job = _text_job(T.strip_mentions)
strip_amp_job = _text_job(T.strip_amp)
normalize_text_job = _text_job(T.normalize_text)
clean_text_job = _text_job(T.clean_text)


def assign_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotate_text(_distinct_tweets(spark, tables_dir), "tweet").select("tweet", "text", "topic")


def parse_post_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.parse_dates(_landing(spark, tables_dir), "date")


def daily_sentiment_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_sentiment_change(daily_sentiment_job(spark, tables_dir))


def country_rank_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.country_rank_daily(daily_sentiment_job(spark, tables_dir))


def topic_share_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.topic_share_daily(topic_counts_daily_job(spark, tables_dir))


def weekly_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekly_sentiment(_scored(spark, tables_dir))


def feed_sentiment_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.feed_sentiment_gap(daily_sentiment_by_topic_job(spark, tables_dir))
