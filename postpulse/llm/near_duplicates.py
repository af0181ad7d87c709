"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash values are cut into bands; documents that agree in all values of a band
share a bucket. The numbers of bands and rows follow from the recall wanted at the
threshold. Each bucket then compares its documents' full n-gram sets, in blocks, and
sends on how many links each has and who reaches whom, never pairs. A pair that
shares several buckets counts in the first only, and buckets with the same documents
are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import components, reached
from postpulse.llm.words import CHARS_SPLIT_AT_ONCE, WordMemory, hash_words, in_slices, mix, shingles

#: Documents and runs of words that one side of a block comparison holds on average.
BLOCK, GRAMS = 512, 1_000_000
COLUMNS_AT_ONCE = 8192


def plan_bands(threshold: float, recall: float, most_hashes: int = 200) -> tuple[int, int]:
    """(bands, rows): the most selective plan that finds a pair at the threshold with ``recall``."""
    plans = ((math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows))), rows) for rows in range(1, min(most_hashes, 50) + 1))
    return max((plan for plan in plans if plan[0] * plan[1] <= most_hashes), key=lambda plan: plan[1])


def band_hashes(hashes: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A row of band values for each text; a text without n-grams has the same as any other such text."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.zeros((bands * rows, len(counts)), np.uint64)
    full = counts > 0
    starts = (np.cumsum(counts) - counts)[full]
    if len(starts):
        product = np.empty_like(hashes)
        for k, factor in enumerate(factors):
            np.multiply(hashes, factor, out=product)
            least[k, full] = np.minimum.reduceat(product, starts)
    out = np.zeros((bands, len(counts)), np.uint64)
    for row in range(rows):
        out = mix(out * np.uint64(3) + least[row::rows])
    return np.ascontiguousarray(out.T)


def signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per document: doc_id, copy (a 128-bit hash of its words in order), its number of n-grams and its band values."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(hash_words)
        for batch in batches:
            ids, at = batch.column(0), 0
            for texts in in_slices((text.as_py() for text in batch.column(1)), CHARS_SPLIT_AT_ONCE):
                words, sizes = memory.look_up(texts)
                place = (np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.uint64)
                full = sizes > 0
                copy = np.zeros((len(texts), 2), np.uint64)
                for k in range(2 if full.any() else 0):
                    terms = mix(words + mix(place + np.uint64(k << 40)))
                    copy[full, k] = np.add.reduceat(terms, (np.cumsum(sizes) - sizes)[full])
                hashes, counts = shingles(words, sizes, width)
                found = band_hashes(hashes, counts, bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(texts)), pa.array([x.tobytes() for x in copy]), pa.array(counts), pa.array(found.view(np.int64).tolist(), pa.list_(pa.int64()))],
                    ["doc_id", "copy", "grams", "bands"],
                )
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, copy binary, grams long, bands array<long>")


def gram_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id and its distinct n-gram hashes, sorted, as binary."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(hash_words)
        for batch in batches:
            ids, at = batch.column(0), 0
            for texts in in_slices((text.as_py() for text in batch.column(1)), CHARS_SPLIT_AT_ONCE):
                hashes, counts = shingles(*memory.look_up(texts), width)
                sets = [np.unique(part).tobytes() for part in np.split(hashes, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(texts)), pa.array(sets, pa.binary())], ["doc_id", "grams"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, grams binary")


def common_grams(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each set of ``left`` shares with each of ``right`` (positions in ``sets``)."""
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.concatenate(([True], grams[1:] != grams[:-1]))[: len(grams)]
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1 if len(grams) else first
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (low, low + COLUMNS_AT_ONCE))
        has = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        out += has[left] @ has[right].T
    return out


def compare_block(rows: dict[str, list], threshold: float) -> dict[str, np.ndarray]:
    """Links between the two sides of a block pair, or within a block."""
    ids, side = np.array(rows["rep"]), np.array(rows["side"])
    left, right = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
    if rows["one"][0] != (side.min() == side.max()):
        return {"rep": ids[:0], "n": ids[:0], "reaches": ids[:0]}
    sets = [np.frombuffer(x, np.uint64) for x in rows["grams"]]
    sizes, copies = np.array([len(x) for x in sets]), np.array(rows["copies"])
    common = common_grams(sets, left, right)
    linked = common >= threshold * (sizes[left][:, None] + sizes[right] - common) - 1e-6
    bands = np.array(rows["bands"])[:, : rows["band"][0]]
    for k in range(bands.shape[1]):
        linked &= bands[left, k][:, None] != bands[right, k]
    linked &= ids[left][:, None] != ids[right]
    n = np.zeros(len(ids), np.int64)
    n[left] = linked @ copies[right]
    if rows["one"][0] is False:
        n[right] = linked.T @ copies[left]
    low, least = reached(linked, ids[left], ids[right])
    some = n > 0
    return {
        "rep": np.concatenate((ids[some], low)),
        "n": np.concatenate((n[some], np.zeros(len(low), np.int64))),
        "reaches": np.concatenate((ids[some], least)),
    }


def block_count(size: Column, grams: Column) -> Column:
    """How many blocks a bucket is cut into, so that neither many documents nor long ones fill a task's memory."""
    return F.least(size, F.greatest(F.ceil(size / BLOCK), F.ceil(grams / GRAMS))).cast("int")


def bucket_links(classes: DataFrame, docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links between ``classes`` (rep, copies, grams, bands), found bucket by bucket.

    Rows are (rep, n, reaches): documents linked to within one block, and an id that
    ``rep`` reaches there.
    """
    members = classes.select("rep", "grams", F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(
        F.count("*").alias("size"), F.sum("grams").alias("grams"), F.min("rep").alias("least"), F.sum(F.xxhash64("rep").cast("decimal(20,0)")).alias("who")
    )
    once = buckets.filter("size > 1").groupBy("size", "grams", "least", "who").agg(F.min(F.struct("band", "value")).alias("b"))
    blocks = block_count(F.col("size"), F.col("grams"))
    met = members.drop("grams").join(once.select("b.*", blocks.alias("blocks")), ["band", "value"])
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    met = met.withColumn("side", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = F.xxhash64("band", "value", F.least("side", "other"), F.greatest("side", "other"))
    met = met.select("rep", "band", "side", (F.col("side") == F.col("other")).alias("one"), unit.alias("unit"))
    wanted = met.select(F.col("rep").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    sets = gram_sets(texts, width).withColumnRenamed("doc_id", "rep").join(classes.drop("grams"), "rep")
    rows = met.join(sets, "rep").repartition("unit").sortWithinPartitions("unit")
    names = ["unit", "rep", "band", "side", "one", "copies", "bands", "grams"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held = None, {name: [] for name in names}

        def finish() -> Iterator[pa.RecordBatch]:
            if len(held["rep"]) > 1:
                found = compare_block(held, threshold)
                if len(found["rep"]):
                    yield pa.RecordBatch.from_pydict(found)

        for batch in batches:
            units = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
            columns = batch.to_pydict()
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if units[a] != unit:
                    yield from finish()
                    unit, held = units[a], {name: [] for name in names}
                for name in names:
                    held[name] += columns[name][a:b]
        yield from finish()

    return rows.select(*names).mapInArrow(compare, "rep long, n long, reaches long")


def near_duplicates(
    docs: DataFrame, folder: str, threshold: float = 0.8, width: int = 5, recall: float = 0.9999
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, copy_of, n_links and class_id.

    Documents link when the sets of their runs of ``width`` words have a Jaccard
    similarity of at least ``threshold``; a shorter text is one run. ``copy_of`` is the
    smallest doc_id with the same words in the same order, ``n_links`` the number of
    other documents linked directly, ``class_id`` the smallest doc_id reached by links.
    Null, empty and blank texts are copies of each other. Rows that share a doc_id are
    one document with regard to links; a null doc_id has the class of its copies, or
    none.
    """
    spark = docs.sparkSession
    bands, rows = plan_bands(threshold, recall)
    signatures(docs, width, bands, rows).write.parquet(f"{folder}/signatures.parquet")
    signed = spark.read.parquet(f"{folder}/signatures.parquet")
    classes = signed.groupBy("copy").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("bands").alias("bands"))
    classes.write.parquet(f"{folder}/classes.parquet")
    classes = spark.read.parquet(f"{folder}/classes.parquet")
    known = classes.filter("rep is not null").select("rep", "copies", "grams", "bands")
    bucket_links(known, docs, width, threshold).write.parquet(f"{folder}/links.parquet")
    links = spark.read.parquet(f"{folder}/links.parquet")
    counts = links.groupBy("rep").agg(F.sum("n").alias("n"))
    groups = components(links.select(F.col("rep").alias("a"), F.col("reaches").alias("b")), f"{folder}/components")
    classes = (
        classes.select("copy", "rep", "copies")
        .join(counts, "rep", "left")
        .join(groups.withColumnRenamed("id", "rep"), "rep", "left")
        .select("copy", F.col("rep").alias("copy_of"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("class_id"))
    )
    return signed.select("doc_id", "copy").join(classes, "copy").select("doc_id", "copy_of", "n_links", "class_id")


def keep_one_of_each(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without near duplicates: of each class the document with the smallest id stays.

    Rows without a doc_id stay. Where different texts share a doc_id, links can't tell them
    apart, so each of them stays once.
    """
    text = F.xxhash64("text")
    first = near_duplicates(docs, folder).filter("doc_id = class_id").select("doc_id")
    shared = docs.groupBy("doc_id").agg((F.min(text) < F.max(text)).alias("several")).filter("several").select("doc_id")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", text.alias("text_key"))
    kept = rows.join(first.union(shared).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "text_key"])
    return kept.select("row.*").union(docs.filter("doc_id is null"))
