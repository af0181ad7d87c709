"""Passages dropped as repeated against a comparison of all windows."""

import random

import pytest

from postpulse.llm.repeated_passages import drop_repeated_passages
from postpulse.session import run_folder


def kept_by_full_search(rows, window):
    split = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[k : k + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = {
            j for k in range(len(words) - window + 1)
            if i is not None and first[tuple(words[k : k + window])] < i for j in range(k, k + window)
        }
        out.append((i, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Texts that share passages, copies with edits, long runs, and repeated ids."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 4)))
    passages = [[word() for _ in range(rng.randint(12, 90))] for _ in range(25)]
    passages += [["so"] * 70, ["x", "y"] * 40, [*"abc"] * 30]
    rows = [(1, None), (2, ""), (3, "short text"), (3, "short text"), (None, " ".join(passages[0] * 3)), (None, " ".join(passages[0] * 3))]
    for i in range(4, 220):
        if i % 5 == 0 and rows[-1][1]:
            words = rows[rng.randrange(len(rows))][1]
            words = (words or "").split(" ")
            words[rng.randrange(len(words))] = word()
        else:
            words = [w for _ in range(rng.randint(1, 5)) for w in rng.choice([rng.choice(passages), [word() for _ in range(rng.randint(1, 30))]])]
        rows.append((i - i % 9 if i % 9 == 1 else i, rng.choice([" ", "\n\t"]).join(words)))
    return rows


@pytest.mark.parametrize(("window", "rounds"), [(50, 3), (20, 2)])
def test_equals_full_search(spark, window, rounds):
    rows = made_up_rows(window)
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, start string").repartition(5)
    found = drop_repeated_passages(docs, run_folder(spark, "test"), window, rounds)
    assert sorted(map(tuple, found.collect()), key=str) == kept_by_full_search(rows, window)
    assert found.agg({"n_removed": "sum"}).first()[0] > 1000


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), run_folder(spark, "test")).count() == 0
