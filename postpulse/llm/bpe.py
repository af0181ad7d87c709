"""BPE encoding by walking a trie of distinct words, and decoding.

The words of a batch are sorted, which lays their trie out in depth-first order.
Each trie node is a prefix, and its state is the last token of the prefix's
encoding. BPE encodings are closed under dropping the last token: the encoding of
a prefix is the encoding of a shorter prefix plus one token that may follow that
prefix's last token. So a node's state follows from its ancestors' states, and a
prefix that many words share is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.words import CHARS_SPLIT_AT_ONCE, in_slices
from postpulse.llm.wordwise import Vocabulary, WordwiseEncoder, library_splitter, read_tokenizer, vocabulary


class TrieEncoder:
    """Encodes distinct byte strings with a vocabulary and its ordered merges."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.rank = {}
        # The two tokens that a token is merged from, and that merge.
        self.parts = parts = {}
        for order, (left, right) in enumerate(vocabulary.merges):
            pair = (ids[left], ids[right])
            self.rank[pair] = order
            parts.setdefault(ids[left + right], (*pair, order))
        usable = {}
        for token, i in sorted(ids.items(), key=lambda entry: parts.get(entry[1], (0, 0, -1))[2]):
            if i not in parts:
                if len(token) == 1:
                    usable[i] = token
                continue
            left, right, order = parts[i]
            if left in usable and right in usable and self._stay_apart(left, right, order):
                usable[i] = token
        self.code = {i: i.to_bytes(4, "little") for i in usable}
        self.follows: dict[tuple[int, int], bool] = {}
        # A state stands for the longest end of a prefix with which some token begins.
        # endings: the tokens that end there, longest first, with their lengths.
        self.tokens = {token: i for i, token in usable.items()}
        self.states = {b"": 0}
        for token in self.tokens:
            for end in range(1, len(token) + 1):
                self.states.setdefault(token[:end], len(self.states))
        self.text_of = list(self.states)
        self.steps: list[dict[int, int]] = [{} for _ in self.states]
        self.endings: list[list[tuple[int, int]] | None] = [None] * len(self.states)

    def _step(self, state: int, byte: int) -> int:
        """The state after one more byte."""
        text = self.text_of[state] + bytes((byte,))
        found = next(self.states[text[k:]] for k in range(len(text) + 1) if text[k:] in self.states)
        self.steps[state][byte] = found
        if self.endings[found] is None:
            text = self.text_of[found]
            ends = ((len(text) - k, self.tokens.get(text[k:])) for k in range(len(text)))
            self.endings[found] = [(n, i) for n, i in ends if i is not None]
        return found

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The tokens at a token's left (0) or right (1) edge, from itself down to one byte, each with the merge that ends it."""
        ends = len(self.rank)
        while True:
            yield token, ends
            if token not in self.parts:
                return
            ends, token = self.parts[token][2], self.parts[token][side]

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge before ``until`` joins the facing edges of two neighbours.

        Equal merges run from the left, so one that ends the left edge comes first.
        """
        rank, right_side = self.rank, [*self._edge(right, 0)]
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in right_side:
                merge = rank.get((a, b))
                if merge is not None and merge < until and merge < a_ends and merge <= b_ends:
                    return False
        return True

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers, in the order given."""
        steps, endings, code, follows = self.steps, self.endings, self.code, self.follows
        never = len(self.rank)
        if len(follows) > 300_000:
            follows.clear()
        out = [b""] * len(words)
        # By prefix length: the automaton's state, the last token, all ids.
        states, last, encoded, before = [0], [-1], [b""], b""
        for k in sorted(range(len(words)), key=words.__getitem__):
            word = words[k]
            shared = len(commonprefix((before, word)))
            del states[shared + 1 :], last[shared + 1 :], encoded[shared + 1 :]
            state = states[-1]
            for end, byte in enumerate(word[shared:], shared + 1):
                following = steps[state].get(byte)
                state = self._step(state, byte) if following is None else following
                for length, token in endings[state]:
                    if length == end:
                        break
                    pair = (last[end - length], token)
                    fits = follows.get(pair)
                    if fits is None:
                        fits = follows[pair] = self._stay_apart(*pair, never)
                    if fits:
                        break
                states.append(state)
                last.append(token)
                encoded.append(encoded[end - length] + code[token])
            out[k] = encoded[-1]
            before = word
        return out


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> WordwiseEncoder:
    """One encoder per Python worker, as its trie takes a while to build."""
    known = Vocabulary(tokenizer_json)  # Not the kept one: the encoder needs few of its parts later on.
    trie = TrieEncoder(known)
    return WordwiseEncoder(
        lambda pieces: trie.encode([p.encode() for p in pieces]),
        known.special,
        library_splitter(tokenizer_json),
        remembered=300_000,
        chars_at_once=CHARS_SPLIT_AT_ONCE,
    )


def encode_portions(texts: pa.Array, encoder: WordwiseEncoder) -> Iterator[pa.Array]:
    """The ids of each text, in arrays for a bounded number of characters, so that no more of them are held at once."""
    for some in in_slices((text.as_py() for text in texts), CHARS_SPLIT_AT_ONCE):
        yield pa.array(encoder.encode(some), pa.binary())


def encode_column(spark: SparkSession, text: Column, tokenizer_json: str) -> Column:
    """Token ids of a text as binary: little-endian unsigned 32-bit integers.

    A null or empty text has no ids. A special token's name inside a text gives
    that token's id.
    """
    shipped = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(shipped.value)
        for texts in batches:
            yield from encode_portions(texts, encoder)
        encoder.pieces = {}  # Workers outlive their tasks; the words of one shouldn't pile up.

    return encode(text)


@lru_cache(maxsize=2)
def token_texts(tokenizer_json: str) -> pa.Array:
    """Each token's bytes, by id."""
    names = vocabulary(tokenizer_json).bytes_of
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.binary())


def decode_ids(ids: bytes, tokens: pa.Array) -> str:
    """The text of binary token ids. The chosen tokens lie one after another in one buffer, which is the text."""
    data = tokens.take(pa.array(np.frombuffer(ids, "<u4"))).buffers()[2]
    return str(data, "utf-8", "replace") if ids else ""


def decode_column(spark: SparkSession, ids: Column, tokenizer_json: str) -> Column:
    """The text of binary token ids; bytes that aren't UTF-8 become U+FFFD, null stays null."""
    shipped = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_texts(shipped.value)
        for batch in batches:
            yield pa.array([decode_ids(x.as_py(), tokens) if x.is_valid else None for x in batch], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (binary) and ``n_tokens`` in place of columns of those names.

    Every row stays, repeated rows included; an empty table gives an empty table.
    """
    ids = encode_column(docs.sparkSession, F.col(text), read_tokenizer(tokenizer_path))
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``decoded``, the text of ``token_ids``."""
    ids = decode_column(docs.sparkSession, F.col("token_ids"), read_tokenizer(tokenizer_path))
    return docs.withColumn("decoded", ids)


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document, the SHA-256 of its ids and of the text decoded from them.

    Ids and texts are hashed where they arise, in one pass with one vocabulary in memory.
    Null and empty texts have no ids; every row stays, and an empty table gives an empty one.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = text_encoder(shipped.value), token_texts(shipped.value)
        for batch in batches:
            sizes, ids_digests, text_digests = [], [], []
            for ids in encoder.encode_all(text.as_py() for text in batch.column(1)):
                sizes.append(len(ids) // 4)
                ids_digests.append(sha256(ids).hexdigest())
                text_digests.append(sha256(decode_ids(ids, tokens).encode()).hexdigest())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        encoder.pieces = {}  # Workers outlive their tasks; the words of one shouldn't pile up.

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
