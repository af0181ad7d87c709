"""The daily scoring job: raw landing posts to three published result sets.

One plan covers every country and day at once. Row filters run on raw columns
(and reach the Parquet scan) before the text is cleaned; the cleaner runs once
per kept row; the three scopes come from a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import InheritableThread
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.paths import file_day
from postpulse.functions.text import RUSSIA_WORDS, UKRAINE_WORDS
from postpulse.operators.aggregates import daily_scope_sentiment
from postpulse.operators.feeds import pair_feeds
from postpulse.operators.scoring import scored_posts
from postpulse.schemas import RESULT_COLUMNS
from postpulse.sources.archive import archive_raw
from postpulse.sources.documents import write_documents


def daily_results(
    landing: DataFrame,
    scorer=None,
    ukraine_words: Sequence[str] = UKRAINE_WORDS,
    russia_words: Sequence[str] = RUSSIA_WORDS,
) -> DataFrame:
    """``scope, location, date, sentiment, count`` for all scopes, one pass."""
    scored = scored_posts(landing, scorer, ukraine_words, russia_words)
    return daily_scope_sentiment(scored).select(*RESULT_COLUMNS)


@dataclass
class DailyRun:
    root: str
    results: DataFrame

    @property
    def archive_path(self) -> str:
        return f"{self.root}/archive"

    @property
    def documents_path(self) -> str:
        return f"{self.root}/documents"

    @property
    def gaps_path(self) -> str:
        return f"{self.root}/feed_gaps"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table: lineage
    is cut and later steps reuse the result without recomputing it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_daily_sentiment(
    landing: DataFrame,
    root: str,
    scorer=None,
    archive_format: str = "parquet",
    documents_format: str = "json",
    publish_mode: str = "replace_dates",
    ukraine_words: Sequence[str] = UKRAINE_WORDS,
    russia_words: Sequence[str] = RUSSIA_WORDS,
    documents_target: str | None = None,
) -> DailyRun:
    """Archive the raw feeds, report country-days missing a feed, score, and
    publish the overall, ukraine and russia collections.

    The archive does not feed the other steps, so it is written from a second
    thread: its many partition files are committed by the driver while the
    executors score and publish. Re-running a day replaces that day's archive
    partitions and documents only; a folder day without any result left is emptied.
    """
    run = DailyRun(root, None)
    failure: list[BaseException] = []

    def archive() -> None:
        try:
            archive_raw(landing, run.archive_path, archive_format)
        except BaseException as exc:  # re-raised in the calling thread below
            failure.append(exc)

    archiver = InheritableThread(target=archive, name="postpulse-archive")
    archiver.start()
    try:
        pair_feeds(landing).where(F.col("status") != "both").write.mode("overwrite").parquet(run.gaps_path)
        results = stage(daily_results(landing, scorer, ukraine_words, russia_words), f"{root}/results")
        target = documents_target or run.documents_path
        days = landing.select(file_day("source_file").alias("day")).where("day IS NOT NULL").distinct()
        write_documents(results, target, publish_mode, documents_format, days)
    finally:
        archiver.join()
    if failure:
        raise failure[0]
    run.results = results
    return run
