"""Token ids in binary files that give any token without decoding a block.

Directly addressable codes: an id's lowest 8 bits go to level 0, the next 8 to
level 1, and so on while anything is left. Each level has a bitmap that marks the
entries that go on, and a directory with the number of marks before every 512
bits. The entry of token i on the next level is the number of marks before i.

File layout, little-endian: 8 bytes of magic; the numbers of tokens, documents and
levels and each level's number of entries (uint64); document ids (int64), whether
each is known (uint8), the end of each document in tokens (uint64); then for each
level its chunks (uint8), bitmap (uint8) and directory (uint64).
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.shared_files import locate, one_task_each, put
from postpulse.llm.wordwise import WordwiseEncoder, library_splitter, read_tokenizer, vocabulary

MAGIC = b"DACTOKN1"
BLOCK = 512


def pack(ids: np.ndarray, doc_ids: list[int | None], ends: list[int]) -> bytes:
    """A file's bytes for the concatenated ids of some documents."""
    levels, rest = [], ids.astype("<u4")
    while rest.size or not levels:
        more = rest >> 8
        goes_on = more > 0
        marks = np.packbits(goes_on, bitorder="little")
        marks = np.pad(marks, (0, -len(marks) % (BLOCK // 8)))
        counts = np.bitwise_count(marks).reshape(-1, BLOCK // 8).sum(axis=1, dtype="<u8")
        before = np.concatenate(([0], np.cumsum(counts)))[: len(counts)].astype("<u8")
        levels.append((len(rest), (rest & 255).astype("u1"), marks, before))
        rest = more[goes_on]
    sizes = [len(ids), len(doc_ids), len(levels), *(level[0] for level in levels)]
    known = [i is not None for i in doc_ids]
    parts = [np.array(sizes, "<u8"), np.array([i or 0 for i in doc_ids], "<i8"), np.array(known, "u1"), np.array(ends, "<u8")]
    return b"".join([MAGIC, *(part.tobytes() for part in (*parts, *(x for level in levels for x in level[1:])))])


class TokenFile:
    """Reads single tokens or ranges of an open token file."""

    def __init__(self, file):
        self.file = file
        if bytes(file.read_at(8, 0)) != MAGIC:
            raise ValueError("not a token file")
        self.n_tokens, n_docs, n_levels = map(int, self._array("<u8", 8, 3))
        entries = self._array("<u8", 32, n_levels).tolist()
        at = 32 + 8 * n_levels
        self.doc_ids = self._array("<i8", at, n_docs)
        self.known = self._array("u1", at + 8 * n_docs, n_docs)
        self.ends = self._array("<u8", at + 9 * n_docs, n_docs)
        at += 17 * n_docs
        self.levels = []
        for n in entries:
            marks = at + n
            directory = marks + -(-n // BLOCK) * (BLOCK // 8)
            self.levels.append((at, marks, directory))
            at = directory + -(-n // BLOCK) * 8

    def _array(self, kind: str, at: int, n: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(np.dtype(kind).itemsize * n, at), kind)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids of tokens start to stop, from the bytes that hold them and one directory entry a level."""
        out = np.zeros(max(0, stop - start), "<u4")
        where = np.arange(len(out))
        for shift, (chunks, marks, directory) in enumerate(self.levels):
            if not len(where):
                break
            out[where] |= self._array("u1", chunks + start, stop - start).astype("<u4") << (8 * shift)
            block = start // BLOCK
            bits = np.unpackbits(
                self._array("u1", marks + block * (BLOCK // 8), -(-stop // 8) - block * (BLOCK // 8)), bitorder="little"
            )
            before = int(self._array("<u8", directory + 8 * block, 1)[0]) + int(bits[: start - block * BLOCK].sum())
            goes_on = bits[start - block * BLOCK : stop - block * BLOCK].astype(bool)
            where = where[goes_on]
            start, stop = before, before + len(where)
        return out

    def token(self, i: int) -> int:
        return int(self.tokens(i, i + 1)[0])


@lru_cache(maxsize=2)
def library_encoder(tokenizer_json: str) -> WordwiseEncoder:
    """The tokenizers library, called once for each distinct word."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    return WordwiseEncoder(encode, vocabulary(tokenizer_json).special, library_splitter(tokenizer_json))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, tokens_per_file: int = 4_000_000
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files in ascending order of doc_id.

    Each document is followed by ``end_id``; a null text has that id alone. Rows
    with a null doc_id come first, repeated ids lie side by side in the order of
    their texts' hashes. A file ends with the document that fills it. Returns the
    list of files, also kept as a table in ``folder``.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shipped.value)
        part = TaskContext.get().partitionId()
        number, doc_ids, ends, held, size = 0, [], [], [], 0

        def finish() -> pa.RecordBatch:
            name = f"{folder}/{part:07d}-{number:05d}.tokens"
            put(name, pack(np.frombuffer(b"".join(held), "<u4"), doc_ids, ends))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "file": name, "n_docs": len(ends), "n_tokens": size}]
            )

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for doc_id, tokens in zip(ids, encoder.encode_all(texts), strict=True):
                held += tokens, end
                size += len(tokens) // 4 + 1
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= tokens_per_file:
                    yield finish()
                    number, doc_ids, ends, held, size = number + 1, [], [], [], 0
        if ends:
            yield finish()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = ordered.mapInArrow(write, "part long, number long, file string, n_docs long, n_tokens long")
    files.write.parquet(f"{folder}/files.parquet")
    return spark.read.parquet(f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (tokens of all documents before it) and token_ids (binary)."""
    files = spark.read.parquet(f"{folder}/files.parquet")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = locate(row["file"])
            with store.open_input_file(path) as opened:
                file, start = TokenFile(opened), 0
                while start < len(file.ends):
                    first = int(file.ends[start - 1]) if start else 0
                    stop = max(start + 1, int(np.searchsorted(file.ends, first + 1_000_000)))
                    ends = file.ends[start:stop].astype("i8")
                    starts = np.concatenate(([first], ends[:-1]))
                    ids = file.tokens(first, int(ends[-1])).tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.doc_ids[start:stop], mask=file.known[start:stop] == 0),
                            pa.array(starts + row["start"]),
                            pa.array([ids[4 * (a - first) : 4 * (b - first)] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                        ],
                        ["doc_id", "start", "token_ids"],
                    )
                    start = stop

    return one_task_each(files).mapInArrow(read, "doc_id long, start long, token_ids binary")


def stored_token_digests(docs: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` to token files in ``folder`` and sum up what they hold per document."""
    write_token_files(docs, folder, tokenizer_path)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
