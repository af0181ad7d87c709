"""Byte-level BPE over whole texts, with every distinct word encoded once.

A byte-level tokenizer first splits a text into pieces (a word with the space
before it, a run of digits, a run of signs, white space) and then merges bytes
inside each piece only. A text's ids are therefore the concatenation of its
pieces' ids. The ids of each piece are remembered, so only words not seen before
reach the encoder.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

#: Letters, digits and marks whose class differs between Unicode versions lie outside these ranges.
SETTLED = r"\x00-՗‐-⁯₠-₿　-ゖァ-ヺ一-龥가-힣\U0001F300-\U0001F64F"
SPACES = r"\t-\r \x85\xa0\u2028\u2029\u202f\u205f\u3000"


def settled_of_kind(kind: str) -> str:
    """Ranges, for a pattern, of the settled characters in a general category such as L."""
    known = re.findall(f"[{SETTLED}]", "".join(map(chr, range(0x20000))))
    codes = np.array([ord(c) for c in known if unicodedata.category(c)[0] == kind])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


@lru_cache(maxsize=1)
def piece_patterns() -> tuple[re.Pattern, re.Pattern]:
    """How a byte-level tokenizer splits a text into pieces, and the texts for which that pattern is right."""
    letters, digits = settled_of_kind("L"), settled_of_kind("N")
    pieces = (
        rf" ?[{letters}]+|'(?:[stmd]|re|ve|ll)| ?[{digits}]+| ?[^{SPACES}{letters}{digits}]+"
        rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )
    return re.compile(pieces), re.compile(f"[{SETTLED}]*")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255}
    rest = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token bytes by id, merges and special tokens of a byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = [(to_bytes(a), to_bytes(b)) for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: token for token, i in self.ids.items()}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}


class WordwiseEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering words it has seen.

    ``encode_pieces`` gives the ids, as bytes, of each of a list of distinct
    pieces. ``split_rare`` splits a text that holds characters on whose class
    Unicode versions disagree. Once more than ``remembered`` words are kept, those
    that the next texts don't use again are forgotten, which changes no result.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], list[bytes]],
        special: dict[str, int],
        split_rare: Callable[[str], list[str]],
        remembered: int = 600_000,
        chars_at_once: int = 4_000_000,
    ):
        self.encode_pieces = encode_pieces
        self.split_rare = split_rare
        self.special = special
        names = sorted(special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.remembered = remembered
        self.chars_at_once = chars_at_once
        self.pieces: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        pieces, settled = piece_patterns()
        return pieces.findall(text) if settled.fullmatch(text) else self.split_rare(text)

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces; only those not remembered are encoded."""
        known = self.pieces
        if len(known) > self.remembered:
            known = self.pieces = {piece: known[piece] for piece in pieces if piece in known}
        new = [piece for piece in pieces if piece not in known]
        if new:
            known.update(zip(new, self.encode_pieces(new), strict=True))
        return [*map(known.__getitem__, pieces)]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Texts without special tokens.

        Arrow numbers the distinct pieces, so Python looks up each of those once. The ids
        of all pieces in a row are then one buffer, and a text's ids a slice of it.
        """
        split = [self._split(text) for text in texts]
        numbered = pa.array([*chain.from_iterable(split)], pa.large_string()).dictionary_encode()
        ids = pa.array(self._ids_of(numbered.dictionary.to_pylist()), pa.large_binary()).take(numbered.indices)
        _, offsets, data = ids.buffers()
        ends = np.cumsum([0, *map(len, split)])
        bounds = np.frombuffer(offsets, np.int64, len(ids) + 1)[ends].tolist()
        data = memoryview(data) if data is not None else b""
        return [bytes(data[a:b]) for a, b in pairwise(bounds)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.special_pattern is None or not any(name in text for name in self.special for text in texts):
            return self._encode_plain(texts)
        split = [self.special_pattern.split(text) for text in texts]
        plain = iter(self._encode_plain([part for parts in split for part in parts[::2]]))
        return [
            b"".join(self.special[p].to_bytes(4, "little") if k % 2 else next(plain) for k, p in enumerate(parts))
            for parts in split
        ]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """As ``encode``, a bounded number of characters at a time; null is the empty text."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= self.chars_at_once:
                yield from self.encode(held)
                held, size = [], 0
        yield from self.encode(held)


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    return Vocabulary(tokenizer_json)


@lru_cache(maxsize=2)
def library_splitter(tokenizer_json: str) -> Callable[[str], list[str]]:
    """The tokenizers library's own split of a text into pieces; few texts need it, so it loads when one does."""

    @lru_cache(maxsize=1)
    def pre_tokenizer():
        from tokenizers import Tokenizer

        return Tokenizer.from_str(tokenizer_json).pre_tokenizer

    return lambda text: [text[a:b] for _, (a, b) in pre_tokenizer().pre_tokenize_str(text)]


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text; it is small and travels to the workers with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()
