"""Result tables in a SQL store.

With a JDBC URL the tables go to that database (``location`` declared as
``VARCHAR(128)`` so string predicates can be pushed into it). Without one they
are Spark catalog tables stored at an explicit path, whose filters are pushed
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_COLUMN_TYPES = "location VARCHAR(128)"


def write_sql_table(
    df: DataFrame,
    table: str,
    mode: str = "overwrite",
    jdbc_url: str | None = None,
    path: str | None = None,
    properties: dict | None = None,
    column_types: str = DEFAULT_COLUMN_TYPES,
) -> None:
    if jdbc_url:
        (
            df.write.mode(mode)
            .option("createTableColumnTypes", column_types)
            .jdbc(jdbc_url, table, properties=properties or {})
        )
        return
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def read_sql_table(spark: SparkSession, table: str, jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    if jdbc_url:
        return spark.read.jdbc(jdbc_url, table, properties=properties or {})
    return spark.table(table)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
               column_types: str = DEFAULT_COLUMN_TYPES) -> None:
    """Write a result table through JDBC."""
    write_sql_table(df, table, mode, jdbc_url=url, properties=properties, column_types=column_types)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a result table back through JDBC; filters on it are pushed into the database."""
    return read_sql_table(spark, table, jdbc_url=url, properties=properties)
