"""The daily collection job: landing feeds from located posts.

For one day, posts near every gazetteer city are searched by keyword, deduped
per city file (keeping the last copy of each link), stripped of adverts and
merged per feed and country into landing CSV files sorted newest first.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.aggregates import country_manifest
from postpulse.operators.dedup import keep_first
from postpulse.operators.filters import filter_valid_time
from postpulse.operators.search import harvest_city_days, keyword_harvest, pending_city_days
from postpulse.operators.sorting import newest_first_order
from postpulse.plans.daily_run import stage
from postpulse.schemas import COLLECTED_POST_SCHEMA
from postpulse.sources.csv_files import as_csv_text, from_csv_text, read_written_landing, write_landing, write_manifest_csv
from postpulse.sources.files import finished_runs, is_complete, path_exists

INGEST_COLUMNS = (
    "feed", "country", "city", "link", "id", "date", "time", "username", "name", "tweet",
    "language", "hashtags", "replies_count", "retweets_count", "likes_count", "near",
)


def last_found() -> list[Column]:
    """Of equal links in a city file, the hit that the search finds last; the rest settles ties."""
    return [F.desc_nulls_last(c) for c in ("position", "fetched_at", "likes_count", "time", "tweet", "hashtags")]


def daily_ingest_rows(posts: DataFrame, cities: DataFrame, terms: DataFrame, day: str) -> DataFrame:
    """One row per (feed, country, city, link) for ``day``.

    Within one city file the kept hit of a link has the highest keyword
    position, then the latest fetch, then the most likes. The advert filter
    runs after dedup, so a link whose kept copy is an advert vanishes.
    """
    hits = keyword_harvest(posts, cities, terms, day)
    kept = filter_valid_time(keep_first(hits, ["feed", "country", "city", "link"], last_found()))
    return kept.withColumns({"near": F.col("country"), "date": F.lit(day)}).withColumn(
        "source_file",
        F.concat_ws("", F.lit(f"raw_tweets/{day}/"), F.col("feed"), F.lit("/"), F.col("feed"), F.lit("_"),
                    F.col("country"), F.lit(f"_{day}_tweets.csv")),
    )


@dataclass
class IngestRun:
    root: str
    rows: DataFrame

    @property
    def landing_path(self) -> str:
        return f"{self.root}/landing"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/countries"


def _mark(spark: SparkSession, path: str, state: str) -> None:
    spark.range(1).select(F.lit(state).alias("state")).write.mode("overwrite").parquet(path)


def _is_marked(spark: SparkSession, path: str, state: str) -> bool:
    return is_complete(spark, path) and spark.read.parquet(path).first()["state"] == state


def run_daily_ingest(
    posts: DataFrame, cities: DataFrame, terms: DataFrame, day: str, root: str, resume: bool = True
) -> IngestRun:
    """Build and write one day's landing feeds and the visited-country manifest.

    After a stop, the same call goes on where the last one ended: a finished search of
    the day is not repeated, and feeds that were written to their end are left alone. A
    stop while files were being put in place leaves some of them, so the day's feeds are
    then all replaced. ``resume=False`` searches again and replaces the day's feeds.
    """
    spark = posts.sparkSession
    run = IngestRun(root, None)
    found, written = f"{root}/rows/{day}", f"{root}/written/{day}"
    if resume and is_complete(spark, found):
        run.rows = spark.read.parquet(found)
    else:
        if path_exists(spark, written):
            _mark(spark, written, "started")
        run.rows = stage(daily_ingest_rows(posts, cities, terms, day), found)
    if not _is_marked(spark, written, "finished"):
        write_landing(_with_parts(run.rows), run.landing_path, sort_within=newest_first_order()[:2])
        write_manifest_csv(country_manifest(cities), run.manifest_path)
        _mark(spark, written, "finished")
    return run


def _with_parts(rows: DataFrame) -> DataFrame:
    """Day, feed and country as the folders of landing files."""
    return rows.withColumns({"part_day": F.col("date"), "part_feed": F.col("feed"), "part_country": F.col("country")})


def finished_searches(spark: SparkSession, store: str) -> DataFrame:
    """The city-days that a store's runs have finished, in the form of the collection log."""
    schema = "day date, country string, city string, status string"
    recorded = [f"{run}/finished" for run in finished_runs(spark, store)]
    return spark.read.schema(schema).parquet(*recorded) if recorded else spark.createDataFrame([], schema)


def resume_collection(
    posts: DataFrame, cities: DataFrame, terms: DataFrame, log: DataFrame, store: str, days_at_once: int = 92
) -> list[str]:
    """Search the city-days that were never finished and write their landing files.

    A city-day is finished by an entry ``done`` in ``log`` or in the store. Days are taken
    in portions, each one Spark job over all its cities. A portion writes its files to a
    folder of its own and records its city-days last, so after a stop anywhere the same
    call repeats only the portion that was cut off. Returns the folders written.
    """
    spark = posts.sparkSession
    known = log.select("day", "country", "city", "status")
    written = []
    pending = pending_city_days(known.unionByName(finished_searches(spark, store)), cities)
    days = [row["day"] for row in pending.select("day").distinct().orderBy("day").collect()]
    for k in range(0, len(days), days_at_once):
        run = f"{store}/run-{uuid.uuid4().hex[:12]}"
        searched = stage(pending.where(F.col("day").between(days[k], days[min(k + days_at_once, len(days)) - 1])), f"{run}/searched")
        hits = harvest_city_days(posts, searched, terms)
        kept = filter_valid_time(keep_first(hits, ["day", "feed", "country", "city", "link"], last_found()))
        rows = kept.withColumns({"date": F.date_format("day", "yyyy-MM-dd"), "near": F.col("country")})
        rows = as_csv_text(rows.select(*COLLECTED_POST_SCHEMA.names))
        write_landing(_with_parts(rows), f"{run}/landing", rows.columns, sort_within=newest_first_order()[:2])
        searched.withColumn("status", F.lit("done")).write.parquet(f"{run}/finished")
        written.append(run)
    return written


def read_collected(spark: SparkSession, store: str, runs: list[str] | None = None) -> DataFrame:
    """The landing rows of all finished runs of a store, or of ``runs``, with every post column."""
    out = spark.createDataFrame([], COLLECTED_POST_SCHEMA)
    for run in finished_runs(spark, store) if runs is None else runs:
        text = read_written_landing(spark, f"{run}/landing", COLLECTED_POST_SCHEMA.names)
        out = out.unionByName(from_csv_text(text, COLLECTED_POST_SCHEMA))
    return out
