"""BPE and token files against the tokenizers library."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postpulse.llm import bpe, token_files, wordwise
from postpulse.session import run_folder

TEXTS = [
    None, "", " ", "plain words, and more.", "plain words, and more.", "two  spaces \n\n and\tlines \r\n", "it's we'll THE'RE 12½ ³",
    "naïve 文字 🙂‍ ꟎ x", "a <|endoftext|>b<|endoftext|>", "\x1c\x85 odd　white", "x" * 5000, "ab " * 3000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def raw(library, text):
    return np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_trie_equals_library_on_random_text(path, library):
    rng = random.Random(4)
    signs = [*" \n\t'stredlvma1.,!É中🙂", " the", "ing", "  ", "\x1c", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    encoder = bpe.text_encoder(wordwise.read_tokenizer(path))
    assert list(encoder.encode_all(texts)) == [raw(library, text) for text in texts]


def test_forgetting_words_changes_nothing(path, library):
    text = wordwise.read_tokenizer(path)
    trie = bpe.TrieEncoder(wordwise.vocabulary(text))
    small = wordwise.WordwiseEncoder(lambda p: trie.encode([x.encode() for x in p]), {}, wordwise.library_splitter(text), 3)
    for _ in range(3):
        assert small.encode(["one two three four five", "one six"]) == [raw(library, t) for t in ("one two three four five", "one six")]


def test_round_trip_and_odd_rows(spark, path, library):
    rows = [(i, text, "kept", 7) for i, text in enumerate(TEXTS)] + [(None, "no id", None, 7)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens long")
    found = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row.token_ids) == raw(library, row.text)
        assert row.n_tokens == len(row.token_ids) // 4
        assert row.decoded == (row.text or "")
    digest = {r.doc_id: r for r in bpe.encoding_digests(docs, path).collect()}[3]
    assert digest.ids_sha256 == hashlib.sha256(raw(library, TEXTS[3])).hexdigest()
    assert bpe.encoding_digests(docs.limit(0), path).count() == 0


def test_encoding_many_texts_takes_bounded_memory():
    """Four times the texts need hardly more memory, as ids leave in portions. The words and their ids are made up."""
    rng = random.Random(4)
    texts = pa.array([" ".join(40 * chr(rng.randrange(97, 123)) for _ in range(120)) for _ in range(2000)])
    encoder = wordwise.WordwiseEncoder(lambda pieces: [piece.encode("utf-32-le") for piece in pieces], {}, str.split)
    peaks = []
    for some in (texts[:500], texts):
        tracemalloc.start()
        sizes = [len(ids) for part in bpe.encode_portions(some, encoder) for ids in part.to_pylist()]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert sizes == [4 * len(text) for text in some.to_pylist()]
    assert peaks[1] < 1.3 * peaks[0]


def test_token_file_gives_any_token():
    rng = np.random.default_rng(1)
    ids = np.where(rng.random(5000) < 0.3, rng.integers(0, 256, 5000), rng.integers(0, 1 << 20, 5000)).astype("<u4")
    file = token_files.TokenFile(pa.BufferReader(token_files.pack(ids, [5, None], [10, 5000])))
    assert len(file.levels) == 3 and file.ends.tolist() == [10, 5000] and file.known.tolist() == [1, 0]
    assert all(file.token(i) == ids[i] for i in range(0, 5000, 7))
    for start, stop in [(0, 5000), (511, 513), (512, 1024), (4999, 5000), (9, 9)]:
        assert np.array_equal(file.tokens(start, stop), ids[start:stop])
    with pytest.raises(ValueError):
        token_files.TokenFile(pa.BufferReader(b"something else"))


def test_token_files_keep_order_and_offsets(spark, path, library):
    rows = [(5 * i, text) for i, text in enumerate(TEXTS)] + [(10, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = run_folder(spark, "tokens")
    token_files.write_token_files(docs, folder, path, tokens_per_file=50)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    start = 0
    for row in found:
        assert row.start == start
        start += len(row.token_ids) // 4
    end = (2).to_bytes(4, "little")
    assert {bytes(r.token_ids) for r in found} == {raw(library, text) + end for _, text in rows}
    empty = token_files.stored_token_digests(docs.limit(0), run_folder(spark, "tokens"), path)
    assert empty.count() == 0
    digests = token_files.stored_token_digests(docs, run_folder(spark, "tokens"), path).collect()
    assert {r.ids_crc32 for r in digests} == {zlib.crc32(raw(library, text) + end) for _, text in rows}
