"""Writing documents in random order to shards of equal length.

Two passes, as for data larger than memory: rows are scattered over buckets by a
seeded hash, each small enough for memory, and each bucket is then shuffled
(Fisher-Yates) and written. The buckets, one after another, are cut into shards of
equal row counts, so a bucket writes to one or two shards only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets whose starts, of 12 bytes each, are sent to every executor; with more, the planner chooses the join.
MOST_BROADCAST = 1_000_000


def stored_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 plus one; null has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shuffled(docs: DataFrame, folder: str, n_shards: int, seed: int = 11, bucket_bytes: int = 16_000_000) -> DataFrame:
    """``docs`` (doc_id, text and others) in shards 0 to ``n_shards`` - 1, which differ by one row at most.

    Adds shard and slot, a row's place in its shard from 0, in place of columns of
    those names. All other columns are kept. A null text is a row like any other, with no
    bytes of its own. The order follows from the rows and ``seed`` alone. A bucket has about ``bucket_bytes`` of
    text, and more only for a longer document or for rows equal in both doc_id and
    text. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    n, size = docs.agg(F.count("*"), F.sum(stored_size(F.col("text")))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int").alias("_bucket")
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = docs.groupBy(bucket).count()
    starts = counts.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    if buckets <= MOST_BROADCAST:
        starts = F.broadcast(starts)  # A row for each bucket; without this, the join would shuffle all documents.
    scattered = docs.select(F.struct(*docs.columns).alias("_row"), bucket).join(starts, "_bucket")
    # One task a bucket, so that a task holds no more than that. The shuffle is seeded with the
    # task's number too, which is the bucket's however many partitions other steps use.
    scattered = scattered.repartitionById(buckets, "_bucket")
    # Sorted first, the order doesn't depend on which task's rows arrive first.
    gathered = scattered.groupBy("_bucket", "_start").agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    rows = gathered.select("_start", F.posexplode(F.shuffle("_rows", F.lit(seed))).alias("_place", "_row"))
    place = F.col("_start") + F.col("_place")
    placed = rows.select("_row.*", place.alias("_place")).withColumn("shard", F.expr(f"cast(_place * {n_shards} div {max(n, 1)} as int)"))
    first = F.expr(f"(shard * {n}L + {n_shards - 1}) div {n_shards}")
    placed = placed.withColumn("slot", F.col("_place") - first).drop("_place")
    placed.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)


def shard_report(docs: DataFrame, folder: str, n_shards: int = 8) -> DataFrame:
    """Per row of ``docs``, read back from its shard: doc_id, size, checksum and place.

    ``law`` names what the shards hold to (equal row counts); ``grown_shard`` belongs
    to shards that follow from a key and is null.
    """
    written = write_shuffled(docs.select("doc_id", "text"), folder, n_shards)
    return written.select(
        "doc_id",
        stored_size(F.col("text")).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
