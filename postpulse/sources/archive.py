"""Columnar archive of the raw feeds, partitioned by day and country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.paths import file_country, file_day
from postpulse.operators.filters import EXCLUDED_DAYS, file_day_not_in
from postpulse.schemas import LANDING_SCHEMA
from postpulse.sources.files import replace_partitions


def archive_rows(landing: DataFrame, excluded_days: Sequence[str] = EXCLUDED_DAYS) -> DataFrame:
    """Landing rows of processed days with ``day`` (DATE) and ``country`` added."""
    p = F.col("source_file")
    return landing.where(file_day_not_in(excluded_days)).withColumns(
        {"day": file_day(p), "country": file_country(p)}
    )


def archive_raw(
    landing: DataFrame,
    path: str,
    fmt: str = "parquet",
    excluded_days: Sequence[str] = EXCLUDED_DAYS,
) -> None:
    """Store both raw feeds of each country-day; rewriting a country-day replaces
    only that partition (dynamic partition overwrite)."""
    rows = archive_rows(landing, excluded_days).hint("rebalance", "day", "country")
    writer = replace_partitions(rows.write.format(fmt), landing.sparkSession, path)
    writer.partitionBy("day", "country").save(path)


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    schema = T.StructType(
        LANDING_SCHEMA.fields
        + [T.StructField("day", T.DateType()), T.StructField("country", T.StringType())]
    )
    return spark.read.format(fmt).schema(schema).load(path)
