"""Token alignment against whole-text encodings by the libraries and a search of all pairs."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postpulse.llm import token_alignment
from postpulse.llm.wordwise import byte_letters
from postpulse.session import run_folder

TEXTS = [
    None, "", " ", "plain words, and more.", "plain words, and more.", "two  spaces \n\n and\tlines \r\n x", "it's we'll 12½ ³",
    "naïve 文字文字 🙂‍ ꟎ x", "a <|endoftext|>b<s> c</s>", "holds ▁ a space mark", "\x1c\x85 odd　white ", "x" * 3000, "ab " * 2000, "   lead",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected(texts, paths):
    """Groups, links and their counts from encodings of whole texts."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = byte_letters()

    def ends(tokens):
        at, out = 0, []
        for i, token in tokens:
            at += len(token)
            out.append((at, i))
        return out, b"".join(token for _, token in tokens)

    rows = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        (a_ends, a_bytes), (b_ends, b_bytes) = ends(a), ends(b)
        if not text or not a_bytes == b_bytes == (" " + text).encode():
            rows.append((0, 0, [], ""))
            continue
        b_at = dict(b_ends)
        links = [(i, b_at[end]) for end, i in a_ends if end in b_at]
        groups, before = [], 0
        for end in sorted(b_at.keys() & dict(a_ends)):
            sides = [",".join(str(i) for e, i in side if before < e <= end) for side in (a_ends, b_ends)]
            groups.append("|".join(sides))
            before = end
        rows.append((len(a), len(b), links, ";".join(groups)))
    counts = Counter(pair for row in rows for pair in row[2])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for n_a, n_b, links, groups in rows
    ]


def test_report_equals_whole_text_encodings(spark, paths):
    rng = random.Random(2)
    signs = [*" \n\tstredl1.,!É中🙂▁", " the", "ing", "  ", " tion", "<s>", "\r"]
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(1500)]
    rows = [(k, text, "clash", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int").repartition(5)
    found = token_alignment.alignment_report(docs, run_folder(spark, "test"), *paths).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == expected(texts, paths)


def test_empty_table_and_null_ids(spark, paths):
    schema = "doc_id long, text string"
    assert token_alignment.alignment_report(spark.createDataFrame([], schema), run_folder(spark, "test"), *paths).count() == 0
    rows = token_alignment.alignment_report(
        spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None)], schema), run_folder(spark, "test"), *paths
    ).collect()
    assert sorted((row.doc_id is None, row.n_groups > 0) for row in rows) == [(False, False), (True, True), (True, True)]


def test_gallop_finds_what_a_full_search_finds():
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 40, (2, 300))
    lists = [[np.sort(rng.choice(60, n, replace=False)) for n in side] for side in sizes]
    left, right = token_alignment.common_ends(np.concatenate(lists[0]), sizes[0], np.concatenate(lists[1]), sizes[1])
    starts = np.cumsum(sizes, axis=1) - sizes
    wanted = [
        (starts[0][k] + i, starts[1][k] + int(np.flatnonzero(b == x)[0]))
        for k, (a, b) in enumerate(zip(*lists, strict=True)) for i, x in enumerate(a) if x in b
    ]
    assert list(zip(left, right, strict=True)) == wanted
