"""Operators over the two feeds of a country-day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.paths import file_country, file_day, file_feed
from postpulse.operators.filters import standardize_posts

FEEDS = ("ukraine", "russia")


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def combine_by_topic(landing: DataFrame, feed: str) -> DataFrame:
    """All countries' rows of one feed folder, stamped from their file."""
    return standardize_posts(landing).where(F.col("feed") == F.lit(feed))


def _country_day(landing: DataFrame) -> DataFrame:
    p = F.col("source_file")
    return landing.withColumns({"country": file_country(p), "day": file_day(p), "ffeed": file_feed(p)})


def pair_feeds(landing: DataFrame) -> DataFrame:
    """Rows of each feed per country-day, and which sides exist. One aggregate."""
    rows = _country_day(landing)
    agg = rows.groupBy("country", "day").agg(
        F.count_if(F.col("ffeed") == "ukraine").alias("ukraine_rows"),
        F.count_if(F.col("ffeed") == "russia").alias("russia_rows"),
    )
    status = (
        F.when((F.col("ukraine_rows") > 0) & (F.col("russia_rows") > 0), F.lit("both"))
        .when(F.col("ukraine_rows") > 0, F.lit("ukraine_only"))
        .otherwise(F.lit("russia_only"))
    )
    return agg.withColumn("status", status)


def feed_overlap(landing: DataFrame) -> DataFrame:
    """Per country-day: rows, distinct posts, posts in both feeds, rows added by
    duplicates. One aggregate per post with a count for each feed, then one per
    country-day; both combine map-side before their shuffle."""
    per_post = _country_day(landing).groupBy("country", "day", "id").agg(
        F.count(F.lit(1)).alias("r"), *[F.count_if(F.col("ffeed") == f).alias(f) for f in FEEDS]
    )
    feeds = sum((F.col(f) > 0).cast("int") for f in FEEDS)
    other = (F.col("r") > sum(F.col(f) for f in FEEDS)).cast("int")
    return per_post.groupBy("country", "day").agg(
        F.sum("r").alias("rows"),
        F.count("id").alias("posts"),
        F.count_if(F.col("id").isNotNull() & (feeds == len(FEEDS))).alias("in_both"),
        (F.sum("r") - F.sum(feeds + other)).alias("extra_rows"),
    )


def manifest_gaps(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Manifest country-days lacking at least one feed's file.

    The day list is small (one entry per calendar day) and is attached to each
    country as an array from an uncorrelated scalar subquery, then exploded.
    """
    rows = _country_day(landing)
    present = rows.groupBy("country", "day").agg(
        F.max(F.col("ffeed") == "ukraine").alias("has_ukraine"),
        F.max(F.col("ffeed") == "russia").alias("has_russia"),
    )
    days = rows.select(F.array_sort(F.collect_set("day"))).scalar()
    grid = manifest.select("country").distinct().select("country", F.explode(days).alias("day"))
    return (
        grid.join(present, ["country", "day"], "left")
        .select(
            "country",
            "day",
            F.coalesce("has_ukraine", F.lit(False)).alias("has_ukraine"),
            F.coalesce("has_russia", F.lit(False)).alias("has_russia"),
        )
        .where(~(F.col("has_ukraine") & F.col("has_russia")))
    )
