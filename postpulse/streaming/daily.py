"""Daily sentiment kept current while landing posts stream in.

The stream keeps, per scope, location and day, the running score sum and post
count in the state store (checkpointed, so a restart neither loses nor
double-counts rows). Each micro-batch emits the keys it touched (update mode)
with their new absolute values, and the sink stores them in a folder of the
batch's own. The current result is, per key, the row of the latest batch: a late
row -- dated days before it arrives -- simply gives its own day a newer row.
``merge_daily_results`` folds the batches into one base from time to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.dedup import keep_first
from postpulse.operators.scoring import scope_rows, scored_posts
from postpulse.schemas import LANDING_SCHEMA
from postpulse.sources.batches import merge_batches, read_batches, write_batch

STATE_SCHEMA = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("score_sum", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def running_daily_sums(stream: DataFrame, scorer=None) -> DataFrame:
    scored = scored_posts(stream, scorer)
    return scope_rows(scored).groupBy("scope", "location", "date").agg(
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("count")
    )


def write_updates(batch: DataFrame, epoch: int, result_path: str) -> None:
    """Store one micro-batch's updated keys with the number of the batch."""
    write_batch(batch.withColumn("epoch", F.lit(epoch).cast("bigint")).select(*STATE_SCHEMA.fieldNames()),
                result_path, epoch)


def start_daily_stream(
    spark: SparkSession,
    source_path: str,
    result_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1000,
    scorer=None,
    available_now: bool = True,
):
    """Start the streaming job over Parquet landing files arriving in ``source_path``."""
    stream = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        source_path
    )
    writer = (
        running_daily_sums(stream, scorer)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, epoch: write_updates(df, epoch, result_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_sums(rows: DataFrame) -> DataFrame:
    """Per scope, location and day, the row of the latest batch."""
    return keep_first(rows, ["scope", "location", "date"], [F.col("epoch").desc()])


def merge_daily_results(spark: SparkSession, result_path: str) -> None:
    """Fold all stored batches into one row per scope, location and day."""
    merge_batches(spark, result_path, STATE_SCHEMA, latest_sums)


def read_daily_results(spark: SparkSession, result_path: str) -> DataFrame:
    """The streamed results as ``scope, location, date, sentiment, count``."""
    t = latest_sums(read_batches(spark, result_path, STATE_SCHEMA))
    return t.select(
        "scope", "location", "date", (F.col("score_sum") / F.col("count")).alias("sentiment"), "count"
    )
