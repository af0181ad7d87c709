"""Landing files loaded as they arrive, with the daily results kept current from them.

Every batch of files gets a folder for its rows and one for its daily sums, both under
the batch's own number. A batch that is sent again after a stop finds them there, so
each file counts once. Sums of all batches add up to the results, however the files were
dealt out, and no batch reads the posts of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.sources.batches import merge_batches, read_batches, write_batch
from postpulse.sources.csv_files import POST_CSV_COLUMNS, arrived_landing, stream_landing, text_schema
from postpulse.streaming.daily import running_daily_sums

INTAKE_SCHEMA = text_schema([*POST_CSV_COLUMNS, "file_feed", "file_country"]).add("file_day", T.DateType())
SUMS_SCHEMA = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("score_sum", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)


def store_arrivals(batch: DataFrame, number: int, store: str, scorer=None) -> None:
    """Store one batch's rows, then its sums from the rows as stored."""
    write_batch(arrived_landing(batch), f"{store}/posts", number)
    posts = batch.sparkSession.read.schema(INTAKE_SCHEMA).parquet(f"{store}/posts/batch={number}")
    write_batch(running_daily_sums(posts, scorer), f"{store}/sums", number)


def start_landing_intake(
    spark: SparkSession, root: str, store: str, checkpoint: str, max_files_per_trigger: int = 1000, available_now: bool = True, scorer=None
):
    """Start loading the landing files below ``root`` into ``store``.

    By default the stream ends when all files that are there have been loaded; the next
    start goes on from there.
    """
    stream = stream_landing(spark, root, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, number: store_arrivals(batch, number, store, scorer))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_intake(spark: SparkSession, store: str) -> DataFrame:
    """All rows loaded so far, as ``read_landing`` would give them."""
    return read_batches(spark, f"{store}/posts", INTAKE_SCHEMA)


def total_sums(rows: DataFrame) -> DataFrame:
    """One row per scope, location and day from the sums of several batches."""
    return rows.groupBy("scope", "location", "date").agg(F.sum("score_sum").alias("score_sum"), F.sum("count").alias("count"))


def merge_intake_sums(spark: SparkSession, store: str) -> None:
    """Fold the sums of all batches into one base, so that reading them stays quick."""
    merge_batches(spark, f"{store}/sums", SUMS_SCHEMA, total_sums)


def read_intake_results(spark: SparkSession, store: str) -> DataFrame:
    """The daily results of all rows loaded so far: ``scope, location, date, sentiment, count``."""
    sums = total_sums(read_batches(spark, f"{store}/sums", SUMS_SCHEMA))
    return sums.select("scope", "location", "date", (F.col("score_sum") / F.col("count")).alias("sentiment"), "count")
