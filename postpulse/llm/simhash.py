"""SimHash fingerprints of documents, and finding those that differ in few bits.

Every run of two words votes, as often as it occurs, on each of 128 bits; a bit is
set where the votes for it win. The share of differing bits estimates the angle
between two texts' term vectors.

How far two fingerprints may differ follows from the likeness of the texts to be
found. To find all within a radius r, fingerprints are cut into r + n blocks. Two
that differ in at most r bits agree in at least n blocks. They meet in the bucket of
the first such block, and there in a table for the others. The more fingerprints
there are, the larger n is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import CHARS_AT_ONCE, WordMemory, hash_words, mix, shingles

BITS = 128
TERM_WORDS = 2
TERMS_AT_ONCE = 1 << 16
#: Comparisons that take as long as sorting one fingerprint into a table.
SORTING = 300
COMPARED_AT_ONCE = 1 << 18
#: What a text weighs besides its characters, so that portions of empty texts end too.
CHARS_A_TEXT = 200


def fingerprints(texts: list[str], memory: WordMemory) -> np.ndarray:
    """A row of 16 bytes for each text; a text without words has no bit set."""
    hashes, counts = shingles(*memory.look_up(texts), TERM_WORDS)
    votes = np.zeros((len(texts), BITS), np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    for at in range(0, len(hashes), TERMS_AT_ONCE):
        part, own = hashes[at : at + TERMS_AT_ONCE], owner[at : at + TERMS_AT_ONCE]
        both = np.stack((part, mix(part + np.uint64(1))), axis=1)
        bits = np.unpackbits(both.view(np.uint8), axis=1)
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        votes[own[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    return np.packbits(2 * votes > counts[:, None], axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine, 0 to 1, of rows of fingerprints; 1 where they are equal."""
    differing = np.bitwise_count(a ^ b).sum(axis=1)
    return np.clip(np.cos(np.pi * differing / BITS), 0, 1)


def edit(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_order_with_next(docs: DataFrame, key: Column, parts: int) -> DataFrame:
    """Deal ``docs`` out in ranges of ``key``, each with the first row of the range after it.

    Adds part, guest (1 for a row that only follows the others) and key. Rows go down
    by key; the last range is followed by the very first row. Only the ranges' bounds
    and first keys reach the driver, ``parts`` numbers each.
    """
    docs = docs.withColumn("key", key)
    bounds = sorted(set(docs.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts)))
    bounds = F.array(*(F.lit(int(b)) for b in bounds)).cast("array<long>")
    docs = docs.withColumn("part", F.size(F.filter(bounds, lambda bound: bound < F.col("key"))))
    firsts = [tuple(r) for r in docs.groupBy("part").agg(F.max("key")).orderBy("part").collect()]
    follows = {first: part for (_, first), (part, _) in zip(firsts, firsts[1:] + firsts[:1], strict=True)}
    if not follows:
        return docs.withColumn("guest", F.lit(0))
    places = F.create_map(*(F.lit(x) for pair in follows.items() for x in pair))
    own, guest = F.struct("part", F.lit(0).alias("guest")), lambda part: F.struct(part.alias("part"), F.lit(1).alias("guest"))
    placed = docs.withColumn(
        "place", F.explode(F.when(places[F.col("key")].isNull(), F.array(own)).otherwise(F.array(own, guest(places[F.col("key")]))))
    )
    return placed.drop("part").select("*", "place.part", "place.guest").drop("place")


def edited_fingerprints(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of each document and of its text after an edit.

    The edit replaces the last half of the characters by the start of the next
    document in descending order of doc_id (after the last: the first). Null texts
    are empty. Rows with a null doc_id come last; rows with the same doc_id follow
    each other in the order of their texts' hashes.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    ordered = in_order_with_next(docs.select("doc_id", "text"), F.coalesce("doc_id", F.lit(lowest)), parts)
    ordered = ordered.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "guest", F.desc("key"), F.xxhash64("text"))
    schema = pa.schema(
        [
            ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
            ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
        ]
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(lambda words: hash_words(words))

        def finish(ids: list, texts: list[str]) -> pa.RecordBatch:
            """``texts`` has one more than ``ids``: the text after the last."""
            edited = [edit(a, b) for a, b in zip(texts, texts[1:], strict=False)]
            own, new = fingerprints(texts, memory), fingerprints(edited, memory)
            columns = [
                ids,
                [len(text) for text in texts[:-1]],
                [hashlib.sha256(text.encode()).hexdigest() for text in edited],
                [row.tobytes().hex() for row in own[:-1]],
                [row.tobytes().hex() for row in new],
                likeness(own[:-1], new),
                likeness(own[:-1], own[1:]),
            ]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        part, ids, texts, size = None, [], [], 0
        for batch in batches:
            for doc_id, text, own_part, guest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own_part != part:
                    part, ids, texts, size = own_part, [], [], 0
                if guest and not texts:
                    continue
                texts.append(text or "")
                size += len(texts[-1]) + CHARS_A_TEXT
                if guest or size >= CHARS_AT_ONCE and ids:
                    yield finish(ids, texts)
                    ids, texts, size = [], texts[-1:] * (not guest), 0
                if not guest:
                    ids.append(doc_id)

    columns = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'double' if f.type == pa.float64() else 'string'}" for f in schema)
    return ordered.select("doc_id", "text", "part", "guest").mapInArrow(describe, columns)


def radius_for(likeness: float, recall: float = 0.99) -> int:
    """The bits within which fingerprints of texts with that cosine lie with a chance of ``recall``."""
    share = math.acos(likeness) / math.pi
    radius, chance = 0, (1 - share) ** BITS
    while chance < recall:
        radius += 1
        chance += math.comb(BITS, radius) * share**radius * (1 - share) ** (BITS - radius)
    return radius


def plan_agreeing(radius: int, n: int) -> int:
    """In how many blocks ``n`` fingerprints are to agree before they are compared, for the least work."""

    def work(agreeing: int) -> float:
        blocks = radius + agreeing
        return math.comb(blocks, agreeing) * (SORTING + n / 2 ** (BITS * agreeing / blocks + 1))

    # With three blocks or more, a block and its number fit into 64 bits.
    return min(range(max(1, 3 - radius), 6), key=work)


def cut(values: np.ndarray, blocks: int) -> np.ndarray:
    """The numbers that the bits of each row of 16 bytes make, a column for each block."""
    starts = np.arange(blocks) * BITS // blocks
    place = np.arange(BITS) - np.repeat(starts, np.diff(starts, append=BITS))
    return np.add.reduceat(np.unpackbits(values, axis=1) * (np.uint64(1) << place.astype(np.uint64)), starts, axis=1)


def close_pairs(values: np.ndarray, first: int, radius: int, agreeing: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows within ``radius`` bits, and their differing bits, among rows that agree in block ``first``.

    Pairs that agree in an earlier block are left out, and each other pair comes once:
    from the table of the first blocks in which it agrees.
    """
    blocks = cut(values, radius + agreeing)
    for others in combinations(range(first + 1, radius + agreeing), agreeing - 1):
        key = np.zeros(len(values), np.uint64)
        for k in others:
            key = mix(key + blocks[:, k])
        order = np.argsort(key) if others else np.arange(len(key))
        low, high = values.view(np.uint64)[order].T.copy()
        passed = [k for k in range(max(others, default=first)) if k != first and k not in others]
        ends = [*(np.flatnonzero(np.diff(key[order])) + 1).tolist(), len(key)]
        for start, end in zip([0, *ends], ends, strict=False):
            rows = max(1, COMPARED_AT_ONCE // max(1, end - start))
            for at in range(start, end - 1, rows):
                side = slice(at, min(at + rows, end))
                # Hardly any pair that is too far apart passes with one half of the bits.
                i, j = np.divmod(np.flatnonzero(np.bitwise_count(low[side, None] ^ low[at:end]) <= radius), end - at)
                i, j = at + i[i < j], at + j[i < j]
                differing = np.bitwise_count(low[i] ^ low[j]) + np.bitwise_count(high[i] ^ high[j])
                near = differing <= radius
                a, b = order[i[near]], order[j[near]]
                new = (blocks[a][:, passed] != blocks[b][:, passed]).all(axis=1)
                if new.any():
                    yield a[new], b[new], differing[near][new]


def compare_buckets(sizes: DataFrame, radius: int, n: int, report: Callable[..., dict[str, list]], columns: str) -> DataFrame:
    """What ``report`` makes of the close pairs of each bucket of ``sizes`` (fingerprint, copies).

    It gets the bucket's fingerprints, their copies and the pairs. ``n`` is about the number of rows.
    """
    agreeing = plan_agreeing(radius, n)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(bytes.fromhex("".join(batch.column(0).to_pylist())), np.uint8).reshape(-1, BITS // 8)
            blocks, rows = cut(values, radius + agreeing), pa.array([x.tobytes() for x in values], pa.binary())
            for k in range(radius + 1):
                bucket = (blocks[:, k] * np.uint64(BITS) + np.uint64(k)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bucket), rows, batch.column(1)], ["bucket", "value", "copies"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def finish() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held)
            if len(rows) > 1:
                values = np.frombuffer(b"".join(rows["value"].to_pylist()), np.uint8).reshape(-1, BITS // 8)
                found = report(values, rows["copies"].to_numpy(), close_pairs(values, bucket % BITS, radius, agreeing))
                yield pa.RecordBatch.from_pydict(found)

        for batch in batches:
            buckets = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist(), len(buckets)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b and int(buckets[a]) != bucket:
                    if held:
                        yield from finish()
                    bucket, held = int(buckets[a]), []
                if a < b:
                    held.append(batch.slice(a, b - a))
        if held:
            yield from finish()

    dealt = sizes.select("fingerprint", "copies").mapInArrow(deal, "bucket long, value binary, copies long")
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, columns)


def near_fingerprints(found: DataFrame, radius: int) -> DataFrame:
    """All pairs of different values of ``fingerprint`` (hex) that differ in at most ``radius`` bits.

    Equal fingerprints are one value, so copies make no pairs. Nulls pair with nothing.
    """

    def pairs(values: np.ndarray, copies: np.ndarray, close: Iterator) -> dict[str, list]:
        names = [x.tobytes().hex() for x in values]
        rows = [(*sorted((names[a], names[b])), int(d)) for part in close for a, b, d in zip(*part, strict=True)]
        return {name: pa.array([row[k] for row in rows], kind) for k, (name, kind) in enumerate((("fingerprint", pa.string()), ("other", pa.string()), ("differing", pa.int64())))}

    sizes = found.select("fingerprint").dropna().distinct().withColumn("copies", F.lit(1).cast("long"))
    return compare_buckets(sizes, radius, found.count(), pairs, "fingerprint string, other string, differing long")


def near_counts(sizes: DataFrame, radius: int, n: int) -> DataFrame:
    """For ``sizes`` (fingerprint, copies): the copies of other fingerprints within ``radius`` bits, as ``others``.

    A fingerprint has a row for each bucket in which it is close to another.
    """

    def count(values: np.ndarray, copies: np.ndarray, close: Iterator) -> dict[str, list]:
        others = np.zeros(len(values), np.int64)
        for a, b, _ in close:
            np.add.at(others, a, copies[b])
            np.add.at(others, b, copies[a])
        some = np.flatnonzero(others)
        return {"fingerprint": pa.array([values[i].tobytes().hex() for i in some], pa.string()), "others": pa.array(others[some])}

    return compare_buckets(sizes, radius, n, count, "fingerprint string, others long")


def fingerprint_report(docs: DataFrame, folder: str, likeness: float = 0.955) -> DataFrame:
    """``edited_fingerprints`` with n_near: other documents that are near copies, themselves copied or not.

    Of the pairs whose word pairs have a cosine of ``likeness``, 99% are counted, and of
    closer ones more. The default is that of texts whose runs of five words have a
    Jaccard similarity of 0.8, as when one word in 45 is replaced.
    """
    edited_fingerprints(docs).write.parquet(f"{folder}/fingerprints.parquet")
    found = docs.sparkSession.read.parquet(f"{folder}/fingerprints.parquet")
    sizes = found.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    near = near_counts(sizes, radius_for(likeness), found.count()).groupBy("fingerprint").agg(F.sum("others").alias("others"))
    near = sizes.join(near, "fingerprint", "left").select("fingerprint", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_near"))
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "n_near"]
    return found.join(near, "fingerprint").select(*columns)
