"""Stretches of text that repeat themselves: maximal runs of words with a short period.

Suffixes of the texts' words are sorted, and the numbers of words that neighbours in
that order share form nested intervals. A square (a stretch followed by itself) of
2 d words that the next word breaks starts at two suffixes in different children of an
interval of depth d. So for each suffix i of all children but the largest, the inverse
suffix array tells whether i + d and i - d lie in the same interval. Turning such a
square to the left as far as it goes gives its run, and squares of one run merge. The
intervals are arrays of bounds; no tree is built.

Only stretches whose word triples recur often enough for a run are sorted. They are a
small part of most texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import in_slices, mix

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def stretches(words: np.ndarray, group: np.ndarray, times: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches within a group whose triples all occur ``times`` times in it.

    ``least`` is the shortest stretch of interest. A few triples may pass that are rarer.
    """
    if len(words) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = mix(words[:-2] + mix(words[1:-1] + mix(words[2:] + mix(group[2:].astype(np.uint64)))))
    bits = max(10, int(len(words)).bit_length() + 2)
    key = (key >> np.uint64(64 - bits)).astype(np.int64)
    common = (np.bincount(key, minlength=1 << bits)[key] >= times) & (group[2:] == group[:-2])
    edges = np.diff(np.concatenate(([False], common, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + 2
    long = ends - starts >= least
    return starts[long], ends[long]


def block_ranks(x: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest`` and beyond, the ranks of all blocks of so many words."""
    ranks, size = [np.unique(x, return_inverse=True)[1].astype(np.int64)], 1
    while size <= longest:
        following = np.zeros(len(x), np.int64)
        following[:-size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1] * (len(x) + 2) + following, return_inverse=True)[1].astype(np.int64))
        size *= 2
    return ranks


def shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
    """How many words are equal from ``a`` and ``b`` on, or up to them."""
    out, n = np.zeros(len(a), np.int64), len(ranks[0])
    for k in reversed(range(len(ranks))):
        size = 1 << k
        at, to = (a - out - size, b - out - size) if backward else (a + out, b + out)
        inside = (np.minimum(at, to) >= 0) & (np.maximum(at, to) < n)
        out += np.where(inside & (ranks[k][at * inside] == ranks[k][to * inside]), size, 0)
    return out


def bounds(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest smaller value on each side of ``at``, and the nearest not larger one."""
    minima = [common]
    while 2 << len(minima) - 1 <= len(common):
        size = 1 << len(minima) - 1
        wider = minima[-1].copy()
        wider[size:] = np.minimum(wider[size:], minima[-1][:-size])
        minima.append(wider)
    found = []
    for step in (-1, 1):
        for reach in (0, 1):
            value, place = common[at] + 1 - reach, at + step
            for k in reversed(range(len(minima))):
                size = 1 << k
                last = place if step < 0 else place + size - 1
                inside = (last - size + 1 >= 0) & (last < len(common))
                place = place + np.where(inside & (minima[k][last * inside] >= value), step * size, 0)
            found.append(place)
    return found[1], found[3], found[0], found[2]


def find_runs(x: np.ndarray, longest: int, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs of ``x`` with ``repeats`` periods and ``least`` values.

    Stretches of ``x``, of at most ``longest`` values, end with a value of their own.
    """
    ranks = block_ranks(x, longest)
    inverse = ranks[-1]
    suffixes = np.empty_like(inverse)
    suffixes[inverse] = np.arange(len(x))
    common = np.full(len(x) + 1, -1)
    common[1:-1] = shared(ranks, suffixes[:-1], suffixes[1:])
    at = np.flatnonzero((common > 0) & (common <= longest // repeats))
    low, high, before, after = bounds(common, at)
    # A child lies between two places where its interval's depth is met, or at an end of the interval.
    last = after == high
    child_from, child_to = np.concatenate((before, at[last])), np.concatenate((at, high[last]))
    low, high, depth = (np.concatenate((v, v[last])) for v in (low, high, common[at]))
    large = high - low >= repeats
    child_from, child_to, low, high, depth = (v[large] for v in (child_from, child_to, low, high, depth))
    size = child_to - child_from
    order = np.lexsort((size, high, low))
    largest = np.ones(len(order), bool)
    largest[:-1] = (low[order][1:] != low[order][:-1]) | (high[order][1:] != high[order][:-1])
    small = order[~largest]
    child = np.repeat(small, size[small])
    rank = np.arange(len(child)) - np.repeat(np.cumsum(size[small]) - size[small], size[small]) + child_from[child]
    starts, periods = [], []
    for sign in (1, -1):
        i = suffixes[rank]
        partner = i + sign * depth[child]
        inside = (partner >= 0) & (partner < len(x))
        other = inverse[partner * inside]
        inside &= (other >= low[child]) & (other < high[child]) & ((other < child_from[child]) | (other >= child_to[child]))
        starts.append(np.minimum(i, partner)[inside])
        periods.append(depth[child][inside])
    start, period = np.concatenate(starts), np.concatenate(periods)
    end = start + 2 * period
    start = start - shared(ranks, start, start + period, backward=True)
    kept = end - start >= np.maximum(least, repeats * period)
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[first], end[first], period[first]


def runs_of_texts(words: np.ndarray, sizes: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, ...]:
    """Text number, start, end and period of all runs, by text, start and period."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    place, group, rounds = np.arange(len(words)), text, 0
    values = words.astype(np.uint64)
    while True:
        # In a run of period 2 or more each triple occurs repeats - 1 times, in one of period 1 least - 2 times.
        starts, ends = stretches(values[place], group, min(repeats - 1, least - 2), least)
        lengths = ends - starts
        # Stretches overlap by two words at most; each gets a copy of its own.
        inner = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        kept = place[np.repeat(starts, lengths) + inner]
        done = len(kept) > 0.9 * len(place) or rounds > 5
        place, group, rounds = kept, np.repeat(np.arange(len(starts)), lengths), rounds + 1
        if done or not len(place):
            break
    if not len(place):
        return (np.zeros(0, np.int64),) * 4
    n = len(lengths)
    x = np.insert(words[place].astype(np.int64), np.cumsum(lengths), int(words.max()) + 1 + np.arange(n))
    origin = np.insert(place, np.cumsum(lengths), -1)
    start, end, period = find_runs(x, int(lengths.max()), least, repeats)
    start, end = origin[start], origin[end - 1] + 1
    found = np.unique(np.stack((text[start], start, end, period), axis=1), axis=0) if len(start) else np.zeros((0, 4), np.int64)
    offset = (np.cumsum(sizes) - sizes)[found[:, 0]]
    found = found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]
    return found[:, 0], found[:, 1] - offset, found[:, 2] - offset, found[:, 3]


def collapse_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its periodic runs, and its text with one period of each.

    Words are what ASCII white space separates. A run is as long as its smallest period
    allows, has ``repeats`` periods or more and ``least`` words or more. ``runs`` holds
    (start, length, period) by start and period. ``collapsed`` joins by one space the
    words that no run has after its first period. Null, empty and blank texts have no
    runs and an empty ``collapsed``. Repeated rows and rows without a doc_id stay.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in in_slices(batch.column(1).to_pylist()):
                split = [text.encode().split() for text in texts]
                sizes = np.array([len(x) for x in split], np.int64)
                words = pa.array([*chain.from_iterable(split)], pa.large_binary()).dictionary_encode().indices.to_numpy()
                text, start, end, period = runs_of_texts(words, sizes, least, repeats)
                for k in np.unique(text).tolist():
                    kept = np.ones(len(split[k]), bool)
                    for a, b, q in zip(*(v[text == k].tolist() for v in (start, end, period)), strict=True):
                        kept[a + q : b] = False
                    split[k] = [split[k][i] for i in np.flatnonzero(kept).tolist()]
                fields = {"start": start, "length": end - start, "period": period}
                runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], [*fields])
                offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
                columns = {
                    "doc_id": batch.column(0).slice(at, len(texts)),
                    "n_words": sizes,
                    "runs": pa.ListArray.from_arrays(offsets, runs),
                    "collapsed": pa.array([b" ".join(x) for x in split], pa.binary()).cast(pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns)
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Of each row of ``collapse_runs``: its longest run and digests of all runs and of the text left.

    Among equally long runs the first counts, then the one with the shorter period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("n"), (-r.start).alias("at"), (-r.period).alias("every"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    every: Column = -F.col("longest.every")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.at")).alias("start"),
        F.col("longest.n").alias("length"),
        every.alias("period"),
        F.expr("1000 * longest.n div -longest.every").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
