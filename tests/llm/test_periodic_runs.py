"""Periodic runs against a search of every period and start."""

import hashlib
import random

from postpulse.llm.periodic_runs import collapse_runs, run_digests


def all_runs(words, least, repeats):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(least, repeats * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a " * 700, "x a b a b a b a b y", "x a b a b a b a c y", "no\xa0break space " * 9]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(1, 90):
            part = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 7))
            words += (part * rng.choice([1, 1, 3, 4, 5, 9]))[: rng.randint(1, 60)]
        texts.append(rng.choice([" ", "\n", " \v "]).join(words))
    return texts + texts[-5:]


def test_runs_equal_full_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    for least, repeats in ((6, 4), (4, 2), (9, 3)):
        found = {r.doc_id: r for r in collapse_runs(docs, least, repeats).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            words = [w.decode() for w in (text or "").encode().split()]
            runs = all_runs(words, least, repeats)
            assert [tuple(r) for r in found[i].runs] == runs, text
            dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
            assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
            assert found[i].n_words == len(words)


def test_digests(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "b b b b b b x a c a c a c a c"), (None, "plain"), (None, None)], schema)
    rows = {r.doc_id: r for r in run_digests(collapse_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 2, 7, 8, 2, 4000, sha("0,6,1\n7,8,2\n"), sha("b x a c"))
    assert tuple(rows[None])[1:7] == (0, None, None, None, None, sha(""))
    assert run_digests(collapse_runs(spark.createDataFrame([], schema))).count() == 0
