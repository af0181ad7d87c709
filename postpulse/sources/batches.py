"""A table kept as one folder per batch, with merged bases.

``<root>/batch=<id>/`` holds the rows of one batch, ``<root>/base=<id>/`` those of all
batches up to that id. A folder counts once its write is complete, so a stop at any
point leaves the table as it was, and a new base becomes current in one step. Folders
that a base covers are no longer read; the store's own retention rule may remove them.
Batch ids must keep growing, so a table belongs to one stream checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postpulse.sources.files import folder_names, is_complete


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Store one batch. A batch that is sent again after a stop is already there."""
    folder = f"{root}/batch={batch_id}"
    if not is_complete(rows.sparkSession, folder):
        rows.write.mode("overwrite").parquet(folder)


def _complete_ids(spark: SparkSession, root: str, kind: str, above: int = -1) -> list[int]:
    """Ids of complete folders above an id, newest first."""
    ids = [int(name.split("=")[1]) for name in folder_names(spark, root) if name.startswith(f"{kind}=")]
    return [i for i in sorted(ids, reverse=True) if i > above and is_complete(spark, f"{root}/{kind}={i}")]


def _current_folders(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    bases = _complete_ids(spark, root, "base")[:1]
    return bases, _complete_ids(spark, root, "batch", above=bases[0] if bases else -1)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the current base and of all later batches."""
    bases, batches = _current_folders(spark, root)
    folders = [f"{root}/base={i}" for i in bases] + [f"{root}/batch={i}" for i in batches]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_batches(
    spark: SparkSession, root: str, schema: T.StructType, newest: Callable[[DataFrame], DataFrame]
) -> None:
    """Write a new base from the current one and all later batches, reduced by ``newest``.

    Run it at intervals, beside the stream or between its runs: each run rewrites the
    table once, and reads stay quick between runs.
    """
    _, batches = _current_folders(spark, root)
    if batches:
        newest(read_batches(spark, root, schema)).write.mode("overwrite").parquet(f"{root}/base={batches[0]}")
