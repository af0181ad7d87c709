"""A table of the newest copy of each located post, kept from a stream.

Each micro-batch is reduced to its best copy per post id and stored in a folder of its
own; readers take the newest copy of each id over all folders. So a copy older than a
stored one never replaces it, no batch rewrites earlier ones, and a stop loses nothing.
``merge_post_table`` folds the batches into one base from time to time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postpulse.operators.dedup import newest_post_copies
from postpulse.sources.batches import merge_batches, read_batches, write_batch


def start_post_upsert_stream(
    spark: SparkSession,
    source_path: str,
    schema: T.StructType,
    target_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: write_batch(newest_post_copies(df), target_path, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def merge_post_table(spark: SparkSession, target_path: str, schema: T.StructType) -> None:
    """Fold all stored batches into one copy per post."""
    merge_batches(spark, target_path, schema, newest_post_copies)


def read_post_table(spark: SparkSession, target_path: str, schema: T.StructType) -> DataFrame:
    return newest_post_copies(read_batches(spark, target_path, schema))
