"""Aggregations: daily means, counts, term frequencies, series and sketches.

Means are always built from sums and counts inside one aggregate, so partial
(map-side) aggregation applies and a hot location only yields one partial row
per input partition before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.dates import day_midnight_before, document_day, leading_day, parse_post_date
from postpulse.functions.paths import file_country, file_day, file_day_text, file_feed
from postpulse.operators.dimensions import bounded_broadcast
from postpulse.operators.filters import EXCLUDED_DAYS, language_is, location_is_place, point_is_valid
from postpulse.operators.scoring import scope_rows


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Mean score and post count per location and day over all topics."""
    return scored.groupBy("location", "date").agg(
        F.avg("score").alias("sentiment"), F.count(F.lit(1)).alias("count")
    )


def daily_sentiment_by_topic(scored: DataFrame, topics: Sequence[int] = (1, 2)) -> DataFrame:
    """The same per topic; topics outside ``topics`` and empty groups give no row."""
    return (
        scored.where(F.col("topic").isin(*topics))
        .groupBy("location", "date", "topic")
        .agg(F.avg("score").alias("sentiment"), F.count(F.lit(1)).alias("count"))
    )


def daily_scope_sentiment(scored: DataFrame) -> DataFrame:
    """All three result sets from one aggregation: ``scope, location, date,
    sentiment, count`` with scopes overall (topics 0-2), ukraine (1), russia (2)."""
    return (
        scope_rows(scored)
        .groupBy("scope", "location", "date")
        .agg(F.avg("score").alias("sentiment"), F.count(F.lit(1)).alias("count"))
    )


def batch_sentiment(batched_scored: DataFrame) -> DataFrame:
    """One ungrouped mean and count of non-NULL scores per country-day batch.

    Input: every landing row of the processed batches with ``batch_country``,
    ``batch_day`` and a ``score`` that is NULL for rows the job does not score.
    A batch without scores gives ``(NULL, 0)``. One pass, no join.
    """
    return batched_scored.groupBy("batch_country", "batch_day").agg(
        F.avg("score").alias("sentiment"), F.count("score").alias("count")
    ).select(
        F.col("batch_country").alias("location"),
        F.col("batch_day").alias("date"),
        "sentiment",
        "count",
    )


def topic_counts_daily(scored: DataFrame) -> DataFrame:
    t = F.col("topic")
    return scored.groupBy("location", "date").agg(
        F.count_if(t == 0).alias("n0"),
        F.count_if(t == 1).alias("n1"),
        F.count_if(t == 2).alias("n2"),
        F.count(F.lit(1)).alias("total"),
    )


def language_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("language").agg(F.count(F.lit(1)).alias("n"))


def row_counts(df: DataFrame, lang: str = "en") -> DataFrame:
    """Rows before and after the language and location filters, in one pass."""
    english = language_is(lang)
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(english).alias("rows_english"),
        F.count_if(english & location_is_place("near")).alias("rows_kept"),
    )


def count_duplicates(df: DataFrame, key: str = "link") -> DataFrame:
    """Rows beyond the first per key value; NULL keys count as one value."""
    k = F.col(key)
    return df.agg(
        (
            F.count(F.lit(1))
            - F.count_distinct(k)
            - F.coalesce(F.max(F.when(k.isNull(), F.lit(1))), F.lit(0))
        ).cast("bigint").alias("duplicates")
    )


def country_manifest(cities: DataFrame) -> DataFrame:
    """Distinct countries of the gazetteer, compared exactly."""
    return cities.select("country").distinct()


def landing_audit(landing: DataFrame, excluded: Sequence[str] = EXCLUDED_DAYS) -> DataFrame:
    """One row per landing file with its rows and whether the daily job skips it."""
    files = landing.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    p = F.col("source_file")
    return files.select(
        "source_file",
        file_day(p).alias("day"),
        file_feed(p).alias("feed"),
        file_country(p).alias("country"),
        "rows",
        F.coalesce(file_day_text(p).isin(*excluded), F.lit(False)).alias("is_excluded"),
    )


def counted_terms(texts: DataFrame, stop_words: DataFrame, text_col: str = "text") -> DataFrame:
    """Each occurrence of a non-empty, non-stop-word piece of the cleaned text."""
    terms = texts.select(F.explode(F.split(F.col(text_col), " ")).alias("term")).where(
        F.col("term") != F.lit("")
    )
    stops = bounded_broadcast(stop_words.select(F.col("word").alias("term")).distinct())
    return terms.join(stops, "term", "left_anti")


def term_frequencies(texts: DataFrame, stop_words: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each non-empty, non-stop-word piece of the cleaned text."""
    return counted_terms(texts, stop_words, text_col).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def top_terms(frequencies: DataFrame, k: int = 150, count_col: str = "n") -> DataFrame:
    """The ``k`` most frequent terms, ties by term; ``rank`` is 1-based.

    ``orderBy().limit()`` is a distributed top-k (each partition keeps k rows);
    ranking then runs over at most k rows.
    """
    top = frequencies.orderBy(F.col(count_col).desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", count_col)


def approx_top_terms(terms: DataFrame, k: int = 150, tracked: int = 50_000) -> DataFrame:
    """Top-k terms with estimated counts, from one frequent-items sketch.

    The sketch holds at most ``tracked`` terms however many the texts use (ids,
    numbers and hashtags grow with the posts); its count error is below
    ``5 / tracked`` of all occurrences.
    """
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("term"), F.col("count").cast("double").alias("n_est")
    )


def valid_scope_points(docs: DataFrame, scope: str) -> DataFrame:
    """Valid documents of one scope with their ``day`` (DATE)."""
    return docs.where((F.col("scope") == F.lit(scope)) & point_is_valid()).withColumn(
        "day", leading_day("date")
    )


def country_series(docs: DataFrame, scope: str, cutoff: str | _dt.datetime) -> DataFrame:
    """One date-ordered series per location; locations with no point before the
    cutoff keep an empty series. A series is bounded by the days of history."""
    pts = valid_scope_points(docs, scope)
    point = F.when(
        day_midnight_before(F.col("day"), cutoff),
        F.struct(F.col("day").alias("date"), F.col("sentiment").alias("sentiment")),
    )
    return pts.groupBy("location").agg(F.array_sort(F.collect_list(point)).alias("points"))


def available_dates(docs: DataFrame, scope: str, cutoff: str | _dt.datetime) -> DataFrame:
    """Distinct days before the cutoff minus the earliest, with the range ends."""
    days = (
        valid_scope_points(docs, scope)
        .where(day_midnight_before(F.col("day"), cutoff))
        .select(F.col("day").alias("date"))
        .distinct()
    )
    earliest = days.select(F.min("date")).scalar()
    rest = days.where(F.col("date") > earliest)
    bounds = rest.select(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return rest.select(
        "date",
        bounds.select("lo").scalar().alias("first_day"),
        bounds.select("hi").scalar().alias("last_day"),
    )


def approx_distinct_posters(scored: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct posters per location and day from mergeable HLL sketches.

    Sketches hold exact coupon lists for small groups and about 0.8% relative
    error beyond; repeats never raise the estimate.
    """
    return scored.groupBy("location", "date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("posters")
    )


def approx_sentiment_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact post count and approximate median and 90th percentile per location."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return scored.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "location", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def period_sentiment(scored: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Mean and count per location over an inclusive day range."""
    lo, hi = _dt.date.fromisoformat(first_day), _dt.date.fromisoformat(last_day)
    return (
        scored.where(F.col("date").between(F.lit(lo), F.lit(hi)))
        .groupBy("location")
        .agg(F.avg("score").alias("sentiment"), F.count(F.lit(1)).alias("count"))
    )


def combine_daily(daily: DataFrame, keys: Sequence[str] = ("location",)) -> DataFrame:
    """Combine daily rows into longer periods by sums and counts (never by
    averaging means)."""
    return daily.groupBy(*keys).agg(
        (F.sum(F.col("sentiment") * F.col("count")) / F.sum("count")).alias("sentiment"),
        F.sum("count").alias("count"),
    )


def document_days(docs: DataFrame) -> DataFrame:
    """Distinct stored date texts with their ``day`` and chart ``label``."""
    from postpulse.functions.dates import date_label

    d = docs.select("date").distinct()
    return d.select("date", document_day("date").alias("day")).withColumn("label", date_label("day"))


def parse_dates(df: DataFrame, col: str = "date") -> DataFrame:
    return df.select(col).distinct().select(col, parse_post_date(col).alias("day"))


def daily_sentiment_change(daily: DataFrame) -> DataFrame:
    """Each location's daily mean next to its previous dated day: ``prev_date``,
    ``prev_sentiment`` and ``change`` (NULL on a location's first day).

    A location's window holds one row per calendar day, so it stays small
    however many posts were scored.
    """
    w = Window.partitionBy("location").orderBy("date")
    dated = daily.where(F.col("date").isNotNull())
    return dated.select(
        "location",
        "date",
        "sentiment",
        "count",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("sentiment").over(w).alias("prev_sentiment"),
    ).withColumn("change", F.col("sentiment") - F.col("prev_sentiment"))


def country_rank_daily(daily: DataFrame) -> DataFrame:
    """Locations ranked by mean sentiment within each day, 1 for the most positive.

    Means that agree to 9 decimals share a rank. A day has one row per location.
    """
    most_positive_first = Window.partitionBy("date").orderBy(F.round("sentiment", 9).desc())
    return daily.where(F.col("date").isNotNull()).select(
        "date", "location", F.rank().over(most_positive_first).alias("rank"), "sentiment", "count"
    )


def rerun_drift(docs: DataFrame) -> DataFrame:
    """First and last stored result per scope, location and day, and what changed between them."""
    dated = docs.withColumn("day", document_day("date")).where("day is not null and location is not null")
    order, values = F.struct("written_at", "doc_id"), F.struct("sentiment", "count")
    ends = dated.groupBy("scope", "location", "day").agg(
        F.count("*").alias("writes"), F.min_by(values, order).alias("first"), F.max_by(values, order).alias("last")
    )
    pair = lambda name: [
        F.col(f"first.{name}").alias(f"{name}_first"),
        F.col(f"last.{name}").alias(f"{name}_last"),
        (F.col(f"last.{name}") - F.col(f"first.{name}")).alias(f"{name}_change"),
    ]
    return ends.select("scope", "location", "day", "writes", *pair("sentiment"), *pair("count"))


def topic_share_daily(topic_counts: DataFrame) -> DataFrame:
    """Share of each location-day's scored posts in topic 1 and topic 2."""
    return topic_counts.select(
        "location",
        "date",
        "total",
        (F.col("n1") / F.col("total")).alias("share_ukraine"),
        (F.col("n2") / F.col("total")).alias("share_russia"),
    )


def weekly_sentiment(scored: DataFrame) -> DataFrame:
    """Mean score and post count per location and ISO week (``week`` = its Monday);
    posts without a date are left out."""
    week = F.date_trunc("week", F.col("date")).cast("date")
    return (
        scored.where(F.col("date").isNotNull())
        .groupBy("location", week.alias("week"))
        .agg(F.avg("score").alias("sentiment"), F.count(F.lit(1)).alias("count"))
    )


def feed_sentiment_gap(by_topic: DataFrame) -> DataFrame:
    """Per location and day with both topic scopes: the two means and their
    difference (ukraine minus russia)."""
    t = F.col("topic")
    both = by_topic.groupBy("location", "date").agg(
        F.max(F.when(t == 1, F.col("sentiment"))).alias("ukraine_sentiment"),
        F.max(F.when(t == 2, F.col("sentiment"))).alias("russia_sentiment"),
        F.count_if(t.isin(1, 2)).alias("_scopes"),
    )
    return (
        both.where(F.col("_scopes") == 2)
        .drop("_scopes")
        .withColumn("gap", F.col("ukraine_sentiment") - F.col("russia_sentiment"))
    )
