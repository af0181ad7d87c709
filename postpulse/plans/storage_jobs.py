"""Table-level jobs that write and read back: the daily run, archive, result
stores, landing files, validation, history merges and restarts.

Every run writes below a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.paths import file_country, file_day_text
from postpulse.operators.dedup import latest_history
from postpulse.operators.dimensions import bounded_broadcast
from postpulse.operators.filters import restrict_to_manifest
from postpulse.operators.periods import daily_figures, period_figures
from postpulse.operators.scoring import SCOPES, scored_posts
from postpulse.operators.validation import landing_validation
from postpulse.plans.daily_run import daily_results, run_daily_sentiment, stage
from postpulse.schemas import DOC_COLUMNS, LANDING_COLUMNS, RESULT_COLUMNS, RESULT_SCHEMA
from postpulse.session import Tables, run_folder
from postpulse.sources.archive import archive_raw, read_archive
from postpulse.sources.csv_files import read_written_landing, write_landing
from postpulse.sources.documents import documents_as_results, read_documents, write_documents
from postpulse.sources.files import finished_runs
from postpulse.sources.sql_tables import read_sql_table, write_sql_table


def sentiment_daily_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship daily job over all landing posts; returns the published
    collections read back as ``scope, location, date, sentiment, count``."""
    run = run_daily_sentiment(Tables(spark, tables_dir).landing_posts, run_folder(spark, "sentiment_daily_run"))
    return documents_as_results(read_documents(spark, run.documents_path))


def raw_archive_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    path = f"{run_folder(spark, 'raw_archive')}/archive"
    archive_raw(Tables(spark, tables_dir).landing_posts, path, fmt)
    return read_archive(spark, path, fmt)


def write_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = Tables(spark, tables_dir).landing_posts
    p = F.col("source_file")
    parts = landing.withColumns(
        {"part_day": file_day_text(p), "part_feed": F.regexp_extract(p, r"^raw_tweets/[^/]*/([^/]*)/", 1),
         "part_country": file_country(p)}
    )
    root = f"{run_folder(spark, 'write_landing')}/landing"
    write_landing(parts, root)
    return read_written_landing(spark, root)


def publish_result_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "publish_result_documents")
    results = stage(daily_results(Tables(spark, tables_dir).landing_posts), f"{root}/results")
    target = f"{root}/documents"
    write_documents(results, target, mode="replace")
    # Publishing the same days again replaces them: still one copy of each.
    write_documents(results, target, mode="replace_dates")
    return documents_as_results(read_documents(spark, target))


def _sql_table_name(root: str, name: str) -> str:
    return f"pp_{name}_{root.rsplit('-', 1)[-1]}"


def publish_result_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "publish_result_tables")
    results = stage(daily_results(Tables(spark, tables_dir).landing_posts), f"{root}/results")
    out = None
    for scope in SCOPES:
        table = _sql_table_name(root, scope)
        rows = results.where(F.col("scope") == scope).select("location", "date", "sentiment", "count")
        write_sql_table(rows, table, "overwrite", path=f"{root}/{scope}")
        back = read_sql_table(spark, table).select(F.lit(scope).alias("scope"), *rows.columns)
        out = back if out is None else out.unionByName(back)
    return out


def read_sql_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "read_sql_table")
    docs = Tables(spark, tables_dir).sentiment_docs.where(F.col("scope") == "overall")
    table = _sql_table_name(root, "overall")
    write_sql_table(docs.select(*DOC_COLUMNS), table, "overwrite", path=f"{root}/overall")
    return read_sql_table(spark, table)


def landing_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every landing row once; clean rows and quarantined rows (with
    their reason) are written in one pass as two tables."""
    root = run_folder(spark, "landing_validation")
    checked = landing_validation(Tables(spark, tables_dir).landing_posts).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/validated")
    back = spark.read.parquet(f"{root}/validated")
    return back.select(*LANDING_COLUMNS, "reason")


def merge_result_history(batch: DataFrame, docs: DataFrame) -> DataFrame:
    """History with the batch's dates replaced by the batch rows."""
    history = latest_history(docs).select(*RESULT_COLUMNS)
    run_dates = bounded_broadcast(batch.select("date").where(F.col("date").isNotNull()).distinct())
    kept = history.join(run_dates, history["date"] == run_dates["date"], "left_anti")
    return batch.select(*RESULT_COLUMNS, F.lit("run").alias("origin")).unionByName(
        kept.select(*RESULT_COLUMNS, F.lit("history").alias("origin"))
    )


def result_history_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "result_history_upsert")
    batch = stage(daily_results(t.landing_posts), f"{root}/batch")
    merged = stage(merge_result_history(batch, t.sentiment_docs), f"{root}/merged")
    write_documents(merged.drop("origin"), f"{root}/documents", mode="replace")
    return merged


def pending_country_days(
    landing: DataFrame, manifest: DataFrame, docs: DataFrame, finished: DataFrame
) -> DataFrame:
    """``country, day`` (text) of manifest countries' landing files that have neither a
    stored overall result nor an entry in ``finished``."""
    p = F.col("source_file")
    listed = restrict_to_manifest(landing, manifest).select(
        file_country(p).alias("country"), file_day_text(p).alias("day")
    ).distinct()
    stored = docs.where(F.col("scope") == "overall").select(
        F.col("location").alias("country"), F.substring("date", 1, 10).alias("day")
    )
    return listed.join(stored.unionByName(finished).distinct(), ["country", "day"], "left_anti")


COUNTRY_DAY_SCHEMA = "country string, day string"


def run_scoring_restart(landing: DataFrame, manifest: DataFrame, docs: DataFrame, store: str) -> DataFrame:
    """Score only pending country-days, publish their documents and record them.

    Each run publishes into a folder of its own below ``store`` and records its
    country-days last. Only recorded runs count, for readers and for later restarts, so
    a run that stopped anywhere before is repeated and leaves no second copy.
    """
    spark = landing.sparkSession
    recorded = [f"{run}/finished" for run in finished_runs(spark, store)]
    finished = (
        spark.read.schema(COUNTRY_DAY_SCHEMA).parquet(*recorded)
        if recorded
        else spark.createDataFrame([], COUNTRY_DAY_SCHEMA)
    )
    root = f"{store}/run-{uuid.uuid4().hex[:12]}"
    days = stage(pending_country_days(landing, manifest, docs, finished), f"{root}/pending")
    p = F.col("source_file")
    wanted = bounded_broadcast(days)
    pending = landing.join(
        wanted, (file_country(p) == wanted["country"]) & (file_day_text(p) == wanted["day"]), "left_semi"
    )
    run = run_daily_sentiment(pending, root)
    days.write.parquet(f"{root}/finished")
    return run.results


def read_restarted_results(spark: SparkSession, store: str) -> DataFrame:
    """The published results of all recorded runs of a store."""
    out = spark.createDataFrame([], RESULT_SCHEMA)
    for run in finished_runs(spark, store):
        out = out.unionByName(documents_as_results(read_documents(spark, f"{run}/documents")))
    return out


def scoring_restart_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Score the country-days that are pending in ``store``; by default in a new one."""
    t = Tables(spark, tables_dir)
    return run_scoring_restart(
        t.landing_posts, t.country_manifest, t.sentiment_docs, store or run_folder(spark, "scoring_restart")
    )


def period_figures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one set of figures per location and day, then answer trailing weeks and months from those."""
    scored = scored_posts(Tables(spark, tables_dir).landing_posts, extra_columns=["user_id"])
    return period_figures(stage(daily_figures(scored), f"{run_folder(spark, 'period_figures')}/daily"))
