"""Aligning the tokens of two tokenizers that cut the same text differently.

Both tokenizers end a token wherever a word ends and the next begins with a space,
so a text's alignment is that of its words, one after another, and each distinct
word is aligned once. Within a word, the shorter list of token ends is searched for
in the longer one by galloping: steps double until they pass the end wanted, and a
binary search follows in the last step. Ends that both lists hold cut the tokens into
groups, whose ranges follow from the differences between the ends' ranks.

Two tokens that end together are suffixes of one another, so the pairs that can ever
be linked follow from the vocabularies. Their corpus-wide counts therefore fit in
memory, however large the corpus is.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import in_slices, sums_by_text
from postpulse.llm.wordwise import read_tokenizer, vocabulary

#: White space and what follows it up to the next space behind a letter or sign. Neither
#: tokenizer has tokens that reach over such a place.
WORDS = re.compile(r"\s+(?:\S+(?:[^\S ]\s*)?)*")
REMEMBERED = 250_000
ALIGNED_AT_ONCE = 16_000
CHARS_AT_ONCE = 1_000_000


def gallop(wanted: np.ndarray, within: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Where each value stands in its own sorted stretch of ``within``, from start to stop; -1 if it isn't there."""
    low, step = start.copy(), np.ones(len(wanted), np.int64)
    going = np.arange(len(wanted))
    while len(going):
        reach = low[going] + step[going]
        inside = reach < stop[going]
        going, reach = going[inside], reach[inside]
        short = within[reach] < wanted[going]
        going = going[short]
        low[going] = reach[short]
        step[going] *= 2
    high = np.minimum(low + step, stop)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = within[middle] < wanted[open_]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    found = low < stop
    found[found] = within[low[found]] == wanted[found]
    return np.where(found, low, -1)


def common_ends(a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in ``a`` and in ``b`` of the ends that both hold, word by word.

    ``a`` and ``b`` hold the words' sorted lists of ends one after another. For each
    word, the shorter list drives the search through the longer one.
    """
    a_stops, b_stops = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_drives = a_sizes <= b_sizes
    ranks = []
    for drives, short, sizes, long, stops, long_sizes in (
        (a_drives, a, a_sizes, b, b_stops, b_sizes),
        (~a_drives, b, b_sizes, a, a_stops, a_sizes),
    ):
        rank = np.flatnonzero(np.repeat(drives, sizes))
        word = np.repeat(np.flatnonzero(drives), sizes[drives])
        place = gallop(short[rank], long, (stops - long_sizes)[word], stops[word])
        ranks.append((rank[place >= 0], place[place >= 0]))
    left = np.concatenate((ranks[0][0], ranks[1][1]))
    right = np.concatenate((ranks[0][1], ranks[1][0]))
    order = np.argsort(left)
    return left[order], right[order]


class ByteTokenizer:
    """A byte-level BPE file of the tokenizers library; names of special tokens are ordinary text."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        known = vocabulary(tokenizer_json).ids
        self.bytes_of = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            self.bytes_of[i] = token

    def encode(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class PieceTokenizer:
    """A sentencepiece model. Words come with the space that the model would put before a text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("pieces of this model reach over the end of a word")
        self.bytes_of = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        # A text of spaces alone gets no space of its own, so each word follows a letter.
        self.letter = "a"
        self.skipped = len(self.model.encode(self.letter))

    def encode(self, words: list[str]) -> list[list[int]]:
        found = self.model.encode([self.letter + word for word in words], num_threads=1)
        return [ids[self.skipped :] for ids in found]


def pairs_ending_together(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of tokens one of which ends with the other, as sorted codes ``id in a * len(b) + id in b``."""
    found = set()
    for longer, shorter, code in ((a, b, lambda x, y: x * len(b) + y), (b, a, lambda x, y: y * len(b) + x)):
        by_bytes = defaultdict(list)
        for i, token in enumerate(shorter):
            by_bytes[token].append(i)
        for i, token in enumerate(longer):
            for k in range(len(token)):
                found.update(code(i, j) for j in by_bytes.get(token[k:], ()))
    return np.array(sorted(found), np.int64)


class Aligner:
    """Aligns texts word by word, remembering words; those not met for a while are forgotten.

    A word is kept as (links, groups, tokens of a, tokens of b): its linked pairs as
    32-bit positions in ``pairs`` and its groups as text. A word whose bytes a tokenizer
    doesn't give back has no tokens.
    """

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.pairs = pairs_ending_together(a.bytes_of, b.bytes_of)
        signs = (b",", b"|"), (b",", b";")
        self.names = pa.array([b"%d%s" % (i, sign) for x, after in zip((a, b), signs, strict=True) for i in range(len(x.bytes_of)) for sign in after])
        self.a_lengths, self.b_lengths = (np.array([*map(len, x.bytes_of)]) for x in (a, b))
        self.forget()

    def forget(self) -> None:
        self.recent: dict[str, tuple[bytes, bytes, int, int]] = {}
        self.older: dict[str, tuple[bytes, bytes, int, int]] = {}

    def align(self, words: list[str]) -> list[tuple[bytes, bytes, int, int]]:
        a_ids, b_ids = self.a.encode(words), self.b.encode(words)
        a_bytes, b_bytes = self.a.bytes_of, self.b.bytes_of
        out = [(b"", b"", 0, 0)] * len(words)
        whole = [
            k
            for k, word in enumerate(words)
            if word.encode() == b"".join([a_bytes[i] for i in a_ids[k]]) == b"".join([b_bytes[i] for i in b_ids[k]])
        ]
        if not whole:
            return out
        sizes, flat, ends = [], [], []
        for ids, lengths in ((a_ids, self.a_lengths), (b_ids, self.b_lengths)):
            sizes.append(np.array([len(ids[k]) for k in whole]))
            flat.append(np.fromiter(chain.from_iterable(ids[k] for k in whole), np.int64, int(sizes[-1].sum())))
            ends.append(np.cumsum(lengths[flat[-1]]))
        left, right = common_ends(ends[0], sizes[0], ends[1], sizes[1])
        links = np.searchsorted(self.pairs, flat[0][left] * len(b_bytes) + flat[1][right]).astype("<u4").tobytes()
        # Each token's name is followed by what comes after it: the next token, the other side or the next group.
        a_after, b_after = np.zeros(len(flat[0]), np.int64), np.zeros(len(flat[1]), np.int64)
        a_after[left] = b_after[right] = 1
        names = np.empty(len(flat[0]) + len(flat[1]), np.int64)
        b_before = np.concatenate(([0], right + 1))[np.cumsum(a_after) - a_after]
        a_before = (left + 1)[np.cumsum(b_after) - b_after]
        names[np.arange(len(flat[0])) + b_before] = 2 * flat[0] + a_after
        names[np.arange(len(flat[1])) + a_before] = 2 * (flat[1] + len(self.a_lengths)) + b_after
        text = self.names.take(pa.array(names))
        bounds = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1)
        written = text.buffers()[2].to_pybytes()
        cuts = np.searchsorted(left, np.cumsum(sizes[0])).tolist()
        stops = bounds[np.cumsum(sizes[0] + sizes[1])].tolist()
        first = start = 0
        for k, last, stop in zip(whole, cuts, stops, strict=True):
            out[k] = links[4 * first : 4 * last], written[start:stop], len(a_ids[k]), len(b_ids[k])
            first, start = last, stop
        return out

    def look_up(self, texts: list[str]) -> dict[str, list]:
        """Per text, the numbers of tokens and groups, the groups' text and the linked pairs."""
        split = [WORDS.findall(f" {text}") if text else [] for text in texts]
        numbered = pa.array([*chain.from_iterable(split)], pa.large_string()).dictionary_encode()
        words = numbered.dictionary.to_pylist()
        if len(self.recent) > REMEMBERED // 2:
            self.recent, self.older = {}, self.recent
        self.recent.update([(word, self.older[word]) for word in words if word in self.older])
        new = [word for word in words if word not in self.recent]
        for k in range(0, len(new), ALIGNED_AT_ONCE):
            some = new[k : k + ALIGNED_AT_ONCE]
            self.recent.update(zip(some, self.align(some), strict=True))
        found = [self.recent[word] for word in words]
        at = numbered.indices.to_numpy()
        counts = np.array([len(x) for x in split], np.int64)
        links, groups, n_a, n_b = zip(*found, strict=True) if found else ((), (), (), ())
        table = np.array((n_a, n_b), np.int64).T
        totals = sums_by_text(np.column_stack((table, table[:, 0] == 0))[at], counts).astype(np.int64)
        unlike = totals[:, 2] > 0
        totals[unlike] = 0
        ends = np.concatenate(([0], np.cumsum(counts)))
        columns = []
        for parts, separator in ((links, 0), (groups, 1)):
            joined = pa.array(parts, pa.large_binary()).take(numbered.indices)
            _, offsets, data = joined.buffers()
            bounds = np.frombuffer(offsets, np.int64, len(joined) + 1)[ends].tolist()
            data = memoryview(data) if data is not None else b""
            stretches = zip(bounds, bounds[1:], unlike.tolist(), strict=False)
            columns.append([b"" if x == y or odd else bytes(data[x : y - separator]) for x, y, odd in stretches])
        columns = [totals[:, 0], totals[:, 1], np.array([len(x) // 4 for x in columns[0]], np.int64), *columns]
        return dict(zip(("n_a", "n_b", "n_groups", "links", "groups"), columns, strict=True))


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One per Python worker, as the vocabularies take a while to read."""
    return Aligner(ByteTokenizer(tokenizer_json), PieceTokenizer(piece_model))


def align_documents(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_a, n_b, n_groups, links and groups.

    ``a`` are the byte-level tokens of the text with a space before it, ``b`` the
    sentencepiece ones. ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``links`` holds, as 32-bit
    positions in ``Aligner.pairs``, the pair of tokens at each common end. Null and empty
    texts and those whose bytes a tokenizer doesn't give back have no tokens. Repeated
    rows and rows without a doc_id stay as they are.
    """
    sc = docs.sparkSession.sparkContext
    with open(piece_model_path, "rb") as file:
        shipped = sc.broadcast((read_tokenizer(byte_tokenizer_path), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*shipped.value)
        for batch in batches:
            at = 0
            for texts in in_slices(batch.column(1).to_pylist(), CHARS_AT_ONCE):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).slice(at, len(texts)), **known.look_up(texts)})
                at += len(texts)
        known.forget()  # Workers outlive their tasks; the words of one shouldn't pile up.

    schema = "doc_id long, n_a long, n_b long, n_groups long, links binary, groups binary"
    return docs.select("doc_id", "text").mapInArrow(align, schema).withColumn("groups", F.col("groups").cast("string"))


def count_links(aligned: DataFrame, n_pairs: int) -> np.ndarray:
    """How often each pair is linked in all of ``aligned``; a task sends one sum for each pair it has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_pairs, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=n_pairs)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    sums = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(n_pairs, np.int64)
    out[sums["pair"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return out


def alignment_report(docs: DataFrame, folder: str, byte_tokenizer_path: str, piece_model_path: str) -> DataFrame:
    """Per row of ``docs``: how its two token lists align and how common its links are.

    ``n_best`` counts the links whose pair is linked most often among all pairs of its
    ``b`` token, ties included; ``count_sum`` adds up the links' corpus-wide counts.
    ``groups_sha256`` is empty for a text without tokens. The aligned documents are kept
    as a table in ``folder``.
    """
    spark = docs.sparkSession
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_documents(docs, byte_tokenizer_path, piece_model_path)
    aligned = aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", digest)
    aligned.write.option("compression", "zstd").parquet(f"{folder}/aligned.parquet")
    aligned = spark.read.parquet(f"{folder}/aligned.parquet")

    with open(piece_model_path, "rb") as file:
        known = aligner(read_tokenizer(byte_tokenizer_path), file.read())
    counts = count_links(aligned, len(known.pairs))
    target = known.pairs % len(known.b.bytes_of)
    highest = np.zeros(len(known.b.bytes_of), np.int64)
    np.maximum.at(highest, target, counts)
    shipped = spark.sparkContext.broadcast(np.stack((counts == highest[target], counts), axis=1).astype(np.int64))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links").to_pylist()
            sizes = np.array([len(x) // 4 for x in links], np.int64)
            sums = sums_by_text(shipped.value[np.frombuffer(b"".join(links), "<u4")], sizes)
            sums = [pa.array(x) for x in (sizes, *sums.astype(np.int64).T)]
            kept = [batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.RecordBatch.from_arrays([*kept, *sums, batch.column("groups_sha256")], names)

    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return aligned.mapInArrow(weigh, f"doc_id long, {numbers}, groups_sha256 string")
