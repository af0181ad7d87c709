"""Result documents: three collections (overall, ukraine, russia).

Files: each collection has a folder of its own, ``collection=<scope>/day=<date>/``, so
reading one lists no other, and publishing a batch replaces its days alone. A day for
which a rerun finds nothing any more gets a marker in place of its documents; readers
skip it. Other formats (a document-store connector) take one write per collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.scoring import SCOPES
from postpulse.sources.files import replace_partitions

FILE_FORMATS = ("json", "parquet", "orc")
COLLECTION_ALIASES = {"sentiments": "overall"}
#: Stands as the date of the one entry of a day without documents.
NO_DOCUMENTS = "no documents"

_DOC_FILE_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("collection", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)


def to_documents(results: DataFrame) -> DataFrame:
    """Result rows as documents: date as ``yyyy-MM-dd`` text."""
    return results.select(
        "location",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("sentiment").cast("double").alias("sentiment"),
        F.col("count").cast("bigint").alias("count"),
        F.col("scope").alias("collection"),
    )


def _with_emptied_days(docs: DataFrame, days: DataFrame | None) -> DataFrame:
    """``docs`` and a marker for each collection and day that has none.

    Days are those of ``docs`` and of ``days``. There are as many as days, so the keys
    compared are few beside the documents.
    """
    found = docs.select("collection", "day").distinct()
    every = found.select("day") if days is None else found.select("day").union(days.select(F.date_format("day", "yyyy-MM-dd")))
    wanted = every.distinct().select(F.explode(F.array(*map(F.lit, SCOPES))).alias("_scope"), F.col("day").alias("_day"))
    same = (F.col("_scope") == F.col("collection")) & F.col("_day").eqNullSafe(F.col("day"))
    empty = wanted.join(found, same, "left_anti")
    marker = empty.select(F.col("_scope").alias("collection"), F.col("_day").alias("day"), F.lit(NO_DOCUMENTS).alias("date"))
    return docs.unionByName(marker, allowMissingColumns=True)


def write_document_files(docs: DataFrame, target: str, mode: str = "replace_dates", fmt: str = "json", days: DataFrame | None = None, **options) -> None:
    """Store documents (collection, location, date, sentiment, count) by their ``day``, which is text or NULL.

    For the modes and ``days`` see ``write_documents``.
    """
    if mode not in ("replace", "append", "replace_dates"):
        raise ValueError(f"unknown mode {mode!r}")
    out = _with_emptied_days(docs, days) if mode == "replace_dates" else docs
    writer = out.hint("rebalance", "collection", "day").write.format(fmt).option("ignoreNullFields", "false").options(**options)
    if mode == "replace_dates":
        writer = replace_partitions(writer, docs.sparkSession, target)
    else:
        writer = writer.mode("overwrite" if mode == "replace" else "append")
    writer.partitionBy("collection", "day").save(target)


def write_documents(
    results: DataFrame, target: str, mode: str = "replace_dates", fmt: str = "json", days: DataFrame | None = None, **options
) -> None:
    """Publish result rows (``scope, location, date, sentiment, count``).

    ``mode``: ``replace`` overwrites the collections, ``append`` adds to them,
    ``replace_dates`` (default) replaces all documents of the batch's own dates and of
    ``days`` (``day`` DATE), in every collection, and no others. So name in ``days`` all
    days that were scored: one without results is emptied. NULL sentiments are written as
    explicit nulls.
    """
    docs = to_documents(results)
    if fmt in FILE_FORMATS:
        write_document_files(docs.withColumn("day", F.col("date")), target, mode, fmt, days, **options)
        return
    if mode == "replace_dates":
        raise ValueError(f"{fmt} can't replace single dates; choose the mode replace or append")
    # A document-store connector: one collection per scope.
    spark_mode = "append" if mode == "append" else "overwrite"
    for scope in SCOPES:
        (
            docs.where(F.col("collection") == scope)
            .drop("collection")
            .write.format(fmt)
            .mode(spark_mode)
            .option("collection", scope)
            .options(**options)
            .save(target)
        )


def read_documents(spark: SparkSession, target: str, scope: str | None = None, fmt: str = "json", **options) -> DataFrame:
    """All documents of one collection (or of all, with ``scope=None``), as the
    read API returns them: ``collection, location, date, sentiment, count``."""
    if fmt in FILE_FORMATS:
        df = spark.read.format(fmt).schema(_DOC_FILE_SCHEMA).options(**options).load(target)
        df = df.where(~F.col("date").eqNullSafe(F.lit(NO_DOCUMENTS)))
        if scope is not None:
            df = df.where(F.col("collection") == COLLECTION_ALIASES.get(scope, scope))
        return df.select("collection", "location", "date", "sentiment", "count")
    scopes = [COLLECTION_ALIASES.get(scope, scope)] if scope else list(SCOPES)
    out = None
    for s in scopes:
        part = spark.read.format(fmt).option("collection", s).options(**options).load(target).select(
            F.lit(s).alias("collection"), "location", "date", "sentiment", "count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def documents_as_results(docs: DataFrame) -> DataFrame:
    """Read-back documents as result rows with ``date`` parsed to DATE."""
    return docs.select(
        F.col("collection").alias("scope"),
        "location",
        F.try_to_date("date", "yyyy-MM-dd").alias("date"),
        "sentiment",
        "count",
    )


def stored_collection(docs: DataFrame, scope: str) -> DataFrame:
    """Rows of a stored-documents table for one collection; ``sentiments`` is
    an alias of ``overall``. Any other query argument is ignored."""
    return docs.where(F.col("scope") == F.lit(COLLECTION_ALIASES.get(scope, scope)))
