"""Figures of any span of days from stored daily ones.

A day's figures hold its number of posts, the sum of their scores and two mergeable
sketches, of who posted and of the scores. So they add up over days without the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct users are off by about 0.8%, ranks of scores by about 0.5%.
USER_SKETCH_BITS = 14
SCORE_SKETCH_SIZE = 800


def daily_figures(scored: DataFrame) -> DataFrame:
    """``location, day`` with posts, score_sum, users and scores, of scored posts (location, date, user_id, score)."""
    return scored.where("date IS NOT NULL").groupBy("location", F.col("date").alias("day")).agg(
        F.count("*").alias("posts"),
        F.sum("score").alias("score_sum"),
        F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
        F.kll_sketch_agg_double("score", SCORE_SKETCH_SIZE).alias("scores"),
    )


def merged_figures(figures: DataFrame, *keys: str | Column) -> DataFrame:
    """The figures of all rows with equal keys as one."""
    return figures.groupBy(*keys).agg(
        F.sum("posts").alias("posts"),
        F.sum("score_sum").alias("score_sum"),
        F.hll_union_agg("users").alias("users"),
        F.kll_merge_agg_double("scores", SCORE_SKETCH_SIZE).alias("scores"),
    )


def trailing(figures: DataFrame, times: int, apart: int, last: DataFrame) -> DataFrame:
    """For each day, the merged figures of that day and of ``times`` - 1 more, each ``apart`` days earlier.

    Days without any of them are left out, as are those after the day in ``last``.
    """
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(times - 1)), lambda k: F.date_add("day", k * apart)))
    moved = figures.withColumn("day", ends).join(F.broadcast(last), F.col("day") <= F.col("last"), "left_semi")
    return merged_figures(moved, "location", "day")


def period_figures(daily: DataFrame, weeks: int = 4) -> DataFrame:
    """Of stored daily figures, those of the 7 days and of the ``weeks`` weeks up to each day.

    The longer period is put together from weeks, so a day's sketches are merged a few
    times and not once for every day of it.
    """
    last = daily.agg(F.max("day").alias("last"))
    week = trailing(daily, 7, 1, last)
    both = week.withColumn("days", F.lit(7)).union(trailing(week, weeks, 7, last).withColumn("days", F.lit(7 * weeks)))
    return both.select(
        "location",
        F.col("day").alias("last_day"),
        "days",
        "posts",
        (F.col("score_sum") / F.col("posts")).alias("sentiment"),
        F.hll_sketch_estimate("users").cast("double").alias("posters"),
        F.kll_sketch_get_quantile_double("scores", F.lit(0.5)).alias("median"),
    )
