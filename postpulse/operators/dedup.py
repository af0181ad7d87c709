"""Keep-one-row-per-key operators.

All of them use ``row_number() == 1`` over a keyed window. Spark plans this as
a WindowGroupLimit: each input partition first keeps its own best row per key,
so even a hot key (a NULL link, say) sends only one row per partition through
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.dates import document_day, leading_day
from postpulse.functions.paths import file_country, file_day


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULLs form their own key): the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_keep_last(
    df: DataFrame,
    keys: Sequence[str] = ("source_file", "link"),
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """The last copy of each link within one landing file: latest
    ``collected_at``, then most likes (NULL lowest)."""
    order = order or [F.col("collected_at").desc_nulls_last(), F.col("likes_count").desc_nulls_last()]
    return keep_first(df, keys, order)


def dedup_across_feeds(landing: DataFrame) -> DataFrame:
    """One row per country-day and link, whichever feeds or cities found it."""
    p = F.col("source_file")
    rows = landing.withColumns({"country": file_country(p), "day": file_day(p)})
    order = [
        F.col("collected_at").desc_nulls_last(),
        F.col("likes_count").desc_nulls_last(),
        (F.col("feed") == F.lit("russia")).desc_nulls_last(),
    ]
    return keep_first(rows, ["country", "day", "link"], order)


def latest_result_documents(docs: DataFrame) -> DataFrame:
    """The most recently written document per scope, location and day."""
    rows = docs.withColumn("day", document_day("date"))
    latest = keep_first(
        rows,
        ["scope", "location", "day"],
        [F.col("written_at").desc_nulls_last(), F.col("doc_id").desc_nulls_last()],
    )
    return latest.select("scope", "location", "day", "doc_id", "sentiment", "count", "written_at")


def latest_history(docs: DataFrame) -> DataFrame:
    """Stored documents with ``date`` read as its leading day, latest per key."""
    rows = docs.withColumn("date", leading_day("date"))
    return keep_first(
        rows,
        ["scope", "location", "date"],
        [F.col("written_at").desc_nulls_last(), F.col("doc_id").desc_nulls_last()],
    )


def newest_post_copies(posts: DataFrame) -> DataFrame:
    """One row per post id: greatest ``fetched_at``, then likes, then retweets."""
    return keep_first(
        posts,
        ["id"],
        [
            F.col("fetched_at").desc_nulls_last(),
            F.col("likes_count").desc_nulls_last(),
            F.col("retweets_count").desc_nulls_last(),
        ],
    )
