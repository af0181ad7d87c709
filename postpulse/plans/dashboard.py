"""The rows behind one dashboard chart."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.dates import date_label, day_midnight_before, fill_sentiment
from postpulse.operators.aggregates import available_dates, valid_scope_points
from postpulse.operators.dedup import keep_first


@dataclass
class DashboardView:
    series: DataFrame
    dates: DataFrame


def dashboard_view(docs: DataFrame, scope: str, cutoff: str | _dt.datetime) -> DashboardView:
    """Each location's date-ordered series for one scope before ``cutoff``.

    Invalid documents are skipped rather than failing the read; among reruns of
    the same location and day the latest write wins. ``pos`` is the day's rank
    within its location; ``sentiment`` shows a missing mean as 0.0.
    """
    pts = valid_scope_points(docs, scope).where(day_midnight_before(F.col("day"), cutoff))
    latest = keep_first(
        pts, ["location", "day"], [F.col("written_at").desc_nulls_last(), F.col("doc_id").desc_nulls_last()]
    )
    w = Window.partitionBy("location").orderBy("day")
    series = latest.select(
        "location",
        F.col("day").alias("date"),
        date_label("day").alias("label"),
        fill_sentiment("sentiment").alias("sentiment"),
        "count",
        F.row_number().over(w).cast("int").alias("pos"),
    )
    return DashboardView(series, available_dates(docs, scope, cutoff))
