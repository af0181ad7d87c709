"""Ordering operators: newest-first ordering with a global rank, and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import reliable_checkpoint

_LOW_BITS = (1 << 33) - 1


def newest_first_order() -> list[Column]:
    """Date then time descending (as text, NULL last), then stable tie-breakers."""
    return [
        F.col("date").desc_nulls_last(),
        F.col("time").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
        F.col("collected_at").asc_nulls_last(),
        F.col("likes_count").asc_nulls_last(),
    ]


def sort_newest_first(df: DataFrame) -> DataFrame:
    """Rows ordered newest first (for writing sorted files)."""
    return df.orderBy(*newest_first_order())


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` over the whole table, without moving
    all rows into one partition.

    The rows are range-partitioned and sorted, tagged with their partition and
    position inside it, and materialised once in the checkpoint folder. Rank is
    then the row's position plus the row count of all earlier partitions; that
    offset table has one row per partition.
    """
    tagged = reliable_checkpoint(df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()))
    tagged = tagged.withColumns(
        {"_part": F.shiftright(F.col("_mono"), 33), "_idx": F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))}
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_idx") + 1).cast("bigint")).drop(
        "_mono", "_part", "_idx", "_offset"
    )


def rank_newest_first(df: DataFrame) -> DataFrame:
    return global_rank(df, newest_first_order())
