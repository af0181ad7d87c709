"""Table-level jobs over stored result documents and API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.dates import document_day, fill_sentiment
from postpulse.operators import aggregates as A
from postpulse.operators import dedup as D
from postpulse.operators import filters as P
from postpulse.plans.dashboard import dashboard_view
from postpulse.sources.documents import stored_collection
from postpulse.sources.responses import export_response, parse_response, response_pages
from postpulse.session import Tables

DEFAULT_SCOPE = "overall"
# A day picked in the chart is passed on as that day plus one minute.
DEFAULT_CUTOFF = "2022-04-24 00:01:00"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).sentiment_docs


def filter_before_job(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return P.filter_before(_docs(spark, tables_dir), cutoff)


def validate_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.validate_points(_docs(spark, tables_dir))


def country_series_job(spark: SparkSession, tables_dir: str, scope: str = DEFAULT_SCOPE,
                       cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.country_series(_docs(spark, tables_dir), scope, cutoff)


def available_dates_job(spark: SparkSession, tables_dir: str, scope: str = DEFAULT_SCOPE,
                        cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return A.available_dates(_docs(spark, tables_dir), scope, cutoff)


def dashboard_view_job(spark: SparkSession, tables_dir: str, scope: str = DEFAULT_SCOPE,
                       cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return dashboard_view(_docs(spark, tables_dir), scope, cutoff).series


def read_documents_job(spark: SparkSession, tables_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    return stored_collection(_docs(spark, tables_dir), scope)


def export_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_response(_docs(spark, tables_dir))


def response_pages_job(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    return response_pages(_docs(spark, tables_dir), size)


def parse_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_response(Tables(spark, tables_dir).api_responses)


def response_points_valid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = parse_response_job(spark, tables_dir)
    return pts.where(P.point_is_valid()).select(
        "response_id", "pos", "location", document_day("date").alias("day"), "sentiment", "count"
    )


def latest_result_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.latest_result_documents(_docs(spark, tables_dir))


def rerun_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rerun_drift(_docs(spark, tables_dir))


def date_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.document_days(_docs(spark, tables_dir))


def fill_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _docs(spark, tables_dir).select("doc_id", "sentiment", fill_sentiment("sentiment").alias("shown"))


def extract_score_job(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    from postpulse.operators.scoring import extract_score

    return extract_score(Tables(spark, tables_dir).post_annotations, key)
