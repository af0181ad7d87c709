"""Removing passages that an earlier document already has, by recompression.

Rounds of naming turn each text into fewer, longer symbols. Every symbol is put on one
of two sides by its name; in a round, a run of equal symbols and a run from the first
side followed by one from the second get one name, a hash of what they hold. So names
are the same in all texts and tasks, and whether a symbol arises depends on the words
near it alone. Texts that share a passage share all symbols inside it but for its ends.

Each window of so many words is represented by one symbol whose surroundings lie inside
it, the one whose surroundings have the least hash. Spark then looks for shared symbols, compares what surrounds them as a
whole, and only where that differs compares single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import in_slices, mix

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts, and their numbers of words; ASCII white space parts words."""
    split = [text.encode().split() for text in texts]
    sizes = np.array([len(x) for x in split], np.int64)
    words = pa.array([*chain.from_iterable(split)], pa.large_binary()).dictionary_encode()
    if not len(words):
        return np.zeros(0, np.uint64), sizes
    known = words.dictionary
    ends = np.frombuffer(known.buffers()[1], np.int64, len(known) + 1)
    letters = np.frombuffer(known.buffers()[2], np.uint8, ends[-1]).astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(ends[:-1], np.diff(ends))
    hashes = mix(np.add.reduceat(mix((letters << np.uint64(32)) + place.astype(np.uint64)), ends[:-1]))
    return hashes[words.indices.to_numpy()], sizes


class RangeHashes:
    """Hashes of any stretches of a list of hashed words."""

    def __init__(self, words: np.ndarray):
        power = np.full(len(words) + 1, BASE, np.uint64)
        back = np.full(len(words) + 1, BASE_INVERSE, np.uint64)
        power[0] = back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(power)[:-1])))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


@dataclass
class Symbols:
    """Symbols in text order. Each arises wherever the words from ``low`` to ``high`` stand.

    ``text_ends`` holds the texts' ends in words, with a zero before them.
    """

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text_ends: np.ndarray


def recompress(symbols: Symbols, turn: int) -> Symbols:
    """One round of naming runs and pairs of runs."""
    name, text = symbols.name, symbols.text
    second = mix(name + np.uint64(turn)) & np.uint64(1) == 1
    same_text = text[1:] == text[:-1]
    joined = same_text & ((name[1:] == name[:-1]) | (~second[:-1] & second[1:]))
    first = np.concatenate(([True], ~joined))
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(name))
    place = np.arange(len(name)) - np.repeat(starts, ends - starts)
    named = mix(np.add.reduceat(mix(name + mix(place.astype(np.uint64))), starts))
    # A block ends where it does because of its neighbours. Next to a text's ends, nothing is sure.
    left, right = np.maximum(starts - 1, 0), np.minimum(ends, len(name) - 1)
    text, text_ends = text[starts], symbols.text_ends
    low = np.where((starts > 0) & (symbols.text[left] == text), symbols.low[left], text_ends[text] - 1)
    high = np.where((ends < len(name)) & (symbols.text[right] == text), symbols.high[right], text_ends[text + 1] + 1)
    return Symbols(np.where(ends - starts > 1, named, name[starts]), text, low, high, text_ends)


def least_in(order: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``order`` from each start up to its end, which lies behind it."""
    minima = [order]
    widest = int((end - start).max(initial=1))
    while 2 << len(minima) - 1 <= widest:
        size = 1 << len(minima) - 1
        minima.append(np.minimum(minima[-1][:-size], minima[-1][size:]))
    level = np.log2(end - start).astype(np.int64)
    out = np.empty(len(start), order.dtype)
    for k, least in enumerate(minima):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(least[start[at]], least[end[at] - (1 << k)])
    return out


def spans(words: np.ndarray, sizes: np.ndarray, window: int, rounds: int) -> dict[str, np.ndarray]:
    """Stretches of successive windows with the same symbol.

    text and start tell where the first window of n begins, name is the symbol's and
    content a hash of all words of the windows. A window without a sure symbol, as in a
    long run, stands alone under its own hash.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words))
    symbols = Symbols(words, text, place, place + 1, np.concatenate(([0], np.cumsum(sizes))))
    for turn in range(rounds):
        symbols = recompress(symbols, turn)
    begins = np.flatnonzero(text[: len(words) - window + 1] == text[window - 1 :])
    # Both bounds grow along a text, also over its ends, so a window's sure symbols lie side by side.
    from_symbol = np.searchsorted(symbols.low, begins)
    to_symbol = np.searchsorted(symbols.high, begins + window, "right")
    sure = np.flatnonzero(from_symbol < to_symbol)
    # Frequent words are symbols too. Named with its surroundings, a symbol is as rare as those.
    hashes = RangeHashes(words)
    name = hashes(np.maximum(symbols.low, 0), np.minimum(symbols.high, len(words)))
    by_name = np.argsort(name, kind="stable")
    order = np.empty_like(by_name)
    order[by_name] = np.arange(len(by_name))
    chosen = -1 - begins
    chosen[sure] = by_name[least_in(order, from_symbol[sure], to_symbol[sure])]
    new = np.ones(len(begins), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (begins[1:] != begins[:-1] + 1)
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(begins)))
    start = begins[first]
    content = hashes(start, start + n - 1 + window)
    name = np.where(chosen[first] >= 0, name[np.maximum(chosen[first], 0)], content)
    offset = (np.cumsum(sizes) - sizes)[text[start]]
    return {"text": text[start], "start": start - offset, "n": n, "name": name.view(np.int64), "content": content.view(np.int64)}


def text_spans(texts: DataFrame, window: int, rounds: int) -> DataFrame:
    """The spans of all texts (doc_id, text_key, text) of ``window`` words or more."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in in_slices(batch.column(2).to_pylist()):
                words, sizes = split_words(part)
                long = sizes >= window
                if long.any():
                    found = spans(words[np.repeat(long, sizes)], sizes[long], window, rounds)
                    rows = pa.array(np.flatnonzero(long)[found.pop("text")] + at)
                    keys = {name: batch.column(k).take(rows) for k, name in enumerate(("doc_id", "text_key"))}
                    yield pa.RecordBatch.from_pydict({**keys, **{k: pa.array(v.astype(np.int32) if k in ("start", "n") else v) for k, v in found.items()}})
                at += len(part)

    return texts.mapInArrow(find, "doc_id long, text_key long, start int, n int, name long, content long")


def window_hashes(texts: DataFrame, window: int) -> DataFrame:
    """A row for each single window of the spans listed in ``open`` (start, n, name)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = np.flatnonzero(batch.column("open").is_valid().to_numpy(zero_copy_only=False))
            some = batch.take(pa.array(listed))
            at = 0
            for part in in_slices(some.column("text").to_pylist()):
                words, sizes = split_words(part)
                open_ = some.column("open").slice(at, len(part))
                counts = np.array([len(x) for x in open_], np.int64)
                start, n, name = (x.to_numpy() for x in open_.flatten().flatten())
                text = np.repeat(np.arange(len(part)), counts)
                span = np.repeat(np.arange(len(n)), n)
                inner = start[span] + np.arange(len(span)) - np.repeat(np.cumsum(n) - n, n)
                first = (np.cumsum(sizes) - sizes)[text[span]] + inner
                rows = pa.array(text[span] + at)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id").take(rows),
                        some.column("text_key").take(rows),
                        pa.array(inner.astype(np.int32)),
                        pa.array(name[span]),
                        pa.array(RangeHashes(words)(first, first + window).view(np.int64)),
                    ],
                    ["doc_id", "text_key", "start", "name", "content"],
                )
                at += len(part)

    return texts.mapInArrow(find, "doc_id long, text_key long, start int, name long, content long")


def without_stretches(texts: DataFrame) -> DataFrame:
    """Each text's words but for the stretches listed in ``gone`` (start, length), joined by one space."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone"), strict=True):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if gone.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    start, length = (x.to_numpy() for x in gone.values.flatten())
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return texts.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def drop_repeated_passages(docs: DataFrame, folder: str, window: int = 50, rounds: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and the text ``kept``.

    A word goes if it lies in ``window`` successive words that also stand in a document
    with a smaller doc_id. All documents are compared as they came, not as cut. Words are
    what ASCII white space separates; ``kept`` joins them by one space. Null and empty
    texts have none. Rows that share a doc_id don't count as smaller than each other. A
    row without a doc_id loses nothing and takes nothing from others.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    text_spans(texts.filter("doc_id is not null"), window, rounds).write.parquet(f"{folder}/spans.parquet")
    found = spark.read.parquet(f"{folder}/spans.parquet")

    contents = found.groupBy("name", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    several = contents.groupBy("name").agg((F.min("content") < F.max("content")).alias("several"))
    contents = contents.join(several, "name").filter("first < last or several").select("name", "content", "first", "several")
    met = found.join(contents, ["name", "content"]).filter("doc_id > first or several")
    met.select("doc_id", "text_key", "start", "n", "name", (F.col("doc_id") > F.col("first")).alias("known")).write.parquet(f"{folder}/met.parquet")
    met = spark.read.parquet(f"{folder}/met.parquet")

    keys = ["doc_id", "text_key"]
    open_ = met.filter("not known").groupBy(*keys).agg(F.collect_list(F.struct("start", "n", "name")).alias("open"))
    # Both joins take all texts, so their plans share one shuffle of them.
    windows = window_hashes(texts.join(open_, keys, "left"), window)
    firsts = windows.groupBy("name", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    single = windows.join(firsts, ["name", "content"]).filter("doc_id > first").select(*keys, "start", F.lit(window).alias("length"))
    gone = met.filter("known").select(*keys, "start", (F.col("n") + window - 1).alias("length")).union(single)
    gone = gone.groupBy(*keys).agg(F.collect_list(F.struct("start", "length")).alias("gone"))
    return without_stretches(texts.join(gone, keys, "left"))


def kept_digests(docs: DataFrame, folder: str) -> DataFrame:
    """``drop_repeated_passages`` with a digest in place of the text kept."""
    kept = drop_repeated_passages(docs, folder)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
