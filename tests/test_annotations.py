"""Sentences of new posts and their stored scores."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text
from postpulse.operators.scoring import LexiconScorer, extract_score, kept_posts
from postpulse.plans.annotations import annotate_new_posts, annotate_new_posts_job, sentences
from postpulse.session import Tables, run_folder

WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")


def split(text):
    """Sentences by reading the text sign by sign."""
    out, start = [], 0
    for k, c in enumerate(text):
        after = text[k + 1 : k + 2]
        if c in "\n\r" or c in ".!?" and (not after or after in WHITE):
            out.append(text[start : k + 1])
            start = k + 1
    return [s.strip(WHITE) for s in [*out, text[start:]]]


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_sentences_of_new_posts(spark, size, request):
    tables = request.getfixturevalue(size)
    t = Tables(spark, tables)
    root = run_folder(spark, "annotate")
    found, stored = annotate_new_posts(t.landing_posts, t.post_annotations, LexiconScorer(), "lexicon", root)
    known = {r.post_id for r in t.post_annotations.select("post_id").collect()}
    latest = {}
    for r in kept_posts(t.landing_posts).select("id", "collected_at", "tweet").collect():
        if r.id not in known:
            latest[r.id] = max(latest.get(r.id, (r.collected_at, "")), (r.collected_at, r.tweet or ""))
    pieces = {(post, k, s) for post, (_, tweet) in latest.items() for k, s in enumerate(split(tweet))}
    rows = spark.createDataFrame([*pieces], "post_id long, k int, sentence string")
    expected = defaultdict(list)
    for r in rows.where(F.trim(clean_text("sentence")) != "").orderBy("post_id", "k").collect():
        expected[r.post_id].append(r.sentence)
    got = defaultdict(list)
    for r in found.orderBy("post_id", "pos").collect():
        got[r.post_id].append(r.sentence)
        assert r.pos == len(got[r.post_id])
        assert latest[r.post_id][1][r.begin : r.end + 1] == r.sentence
    assert got == expected and len(got) > 30

    # The daily run reads the same scores from the stored annotations.
    assert stored.schema.simpleString() == t.post_annotations.schema.simpleString()
    scores = {(r.post_id, r.pos): r.score for r in found.collect()}
    assert {(r.post_id, r.pos): r.score for r in extract_score(stored).collect()} == scores
    every = t.post_annotations.unionByName(stored)
    assert every.select("annotation_id").distinct().count() == every.count()
    assert annotate_new_posts(t.landing_posts, every, LexiconScorer(), "lexicon", f"{root}/again")[0].count() == 0


def test_sentence_ends(spark):
    em, wide = chr(0x2003), chr(0x3000)
    text = f" One...  two!? 3.5 a.b.\rthree\n\n{em}{wide} four.!x? five{em}. Six"
    rows = sentences(spark.createDataFrame([(1, text), (2, ""), (3, None), (4, "...")], "post_id long, tweet string")).orderBy("post_id", "pos").collect()
    assert [r.sentence for r in rows] == ["One...", "two!?", "3.5 a.b.", "three", "four.!x?", f"five{em}.", "Six"]
    assert all(re.search(r"\w", r.cleaned) for r in rows)


def test_equal_sentences_score_alike(spark, sf001):
    found = annotate_new_posts_job(spark, sf001).withColumn("cleaned", clean_text("sentence"))
    assert found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    assert found.groupBy("cleaned").agg(F.countDistinct("score").alias("n")).where("n > 1").count() == 0
