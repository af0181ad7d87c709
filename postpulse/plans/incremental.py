"""The daily production run: score what landed today and renew the days it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.dates import document_day, parse_post_date
from postpulse.functions.paths import file_day_text
from postpulse.operators.scoring import kept_posts
from postpulse.plans.daily_run import daily_results, stage
from postpulse.plans.duckdb_sql import KEPT_SQL, SCORED_POSTS_CTE, STRICT_DATE_SQL
from postpulse.schemas import RESULT_COLUMNS
from postpulse.session import Tables, run_folder
from postpulse.sources.documents import read_documents, write_document_files, write_documents


def touched_days(landing: DataFrame, landed: str) -> DataFrame:
    """``day``: the landed folder's day and each day that its scored posts are dated."""
    late = kept_posts(landing).where(file_day_text("source_file") == landed).select(parse_post_date("date").alias("day"))
    return late.where("day IS NOT NULL").union(landing.sparkSession.range(1).select(F.lit(landed).cast("date"))).distinct()


def seed_store(stored: DataFrame, target: str) -> None:
    """Lay out documents of earlier runs (``scope, location, date, sentiment, count``) as a result store."""
    day = F.date_format(document_day("date"), "yyyy-MM-dd")
    docs = stored.select(F.col("scope").alias("collection"), "location", "date", "sentiment", "count", day.alias("day"))
    write_document_files(docs, target, mode="append", fmt="parquet")


def renew_results(landing: DataFrame, target: str, landed: str, root: str) -> DataFrame:
    """Bring the result store up to date after the folder of day ``landed`` has arrived.

    Touched days are computed anew from all folders up to that day and replace the
    stored documents of those days in every scope. The files of all other days are
    neither read nor written. Returns the touched days.
    """
    days = stage(touched_days(landing, landed), f"{root}/touched_days")
    so_far = landing.where(file_day_text("source_file") <= landed)
    new = daily_results(so_far.join(days, parse_post_date("date") == F.col("day"), "left_semi"))
    write_documents(stage(new, f"{root}/results"), target, fmt="parquet", days=days)
    return days


def incremental_daily_run_job(spark: SparkSession, tables_dir: str, landed: str = "2022-04-24") -> DataFrame:
    """Renew a store that holds ``sentiment_docs`` and return its documents.

    ``origin`` is ``run`` for the days that the run has computed, else ``stored``.
    """
    tables = Tables(spark, tables_dir)
    root = run_folder(spark, "incremental_daily_run")
    target = f"{root}/documents"
    seed_store(tables.sentiment_docs, target)
    days = renew_results(tables.landing_posts, target, landed, root)
    store = read_documents(spark, target, fmt="parquet").withColumnRenamed("collection", "scope")
    touched = days.select(F.col("day").alias("_day"), F.lit("run").alias("_origin"))
    origin = F.coalesce("_origin", F.lit("stored")).alias("origin")
    return store.join(touched, document_day("date") == F.col("_day"), "left").select(*RESULT_COLUMNS, origin)


INCREMENTAL_DAILY_RUN_SQL = f"""
WITH all_posts AS (SELECT *, regexp_extract(source_file, '^raw_tweets/([^/]*)/', 1) AS folder FROM main.landing_posts),
touched AS (
  SELECT DATE '2022-04-24' AS day
  UNION SELECT {STRICT_DATE_SQL.format(c='date')} FROM all_posts WHERE folder = '2022-04-24' AND {KEPT_SQL}
),
landing_posts AS (SELECT * FROM all_posts WHERE folder <= '2022-04-24'),
{SCORED_POSTS_CTE},
scoped AS (
  SELECT 'overall' AS scope, * FROM scored
  UNION ALL SELECT 'ukraine', * FROM scored WHERE topic = 1
  UNION ALL SELECT 'russia', * FROM scored WHERE topic = 2
),
stored AS (
  SELECT *, CASE WHEN length(date) = 10 OR substr(date, 11, 1) = 'T'
                 THEN {STRICT_DATE_SQL.format(c='substr(date, 1, 10)')} END AS day FROM sentiment_docs
)
SELECT scope, location, strftime(date, '%Y-%m-%d') AS date, avg(score) AS sentiment, count(*) AS count, 'run' AS origin
FROM scoped WHERE date IN (SELECT day FROM touched WHERE day IS NOT NULL) GROUP BY scope, location, scoped.date
UNION ALL
SELECT scope, location, date, sentiment, count, 'stored' FROM stored
WHERE day IS NULL OR day NOT IN (SELECT day FROM touched WHERE day IS NOT NULL)
"""
