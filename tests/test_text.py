"""Cleaning, topics and lexicon scores on literal rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators.scoring import LexiconScorer, annotate_text

# Made-up post texts for the test.
CLEANING_CASES = [
    ("Stand with #Ukraine! https://t.example/a", "stand with ukraine ", 1),
    ("@russia_fan Peace NOW", " peace now", 0),
    ("Putin &amp; Zelensky talk", "putin zelensky talk", 0),
    ("war\U0001F600peace in 2022", "warpeace in 2022", 0),
    ("Kyiv is Ukrainian", "kyiv is ukrainian", 0),
    ("Prussian blue paint", "prussian blue paint", 2),
    ("ukrainefa", "ukrainefa", 1),
    ("Київ café 中文 a_b", "київ café a_b", 0),
    ("a &amp b &gt; c", "a amp b gt c", 0),
    ("mail bob@x.org now", "mail bob now", 0),
    ("don't HTTP://X.Y", "don t http x y", 0),
    ("@a Kiev holds", " kiev holds", 1),
    ("", "", 0),
]


def one_col(spark, values, name="tweet"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_clean_text_and_topic(spark):
    df = annotate_text(one_col(spark, [c[0] for c in CLEANING_CASES]), "tweet")
    got = {r["tweet"]: (r["text"], r["topic"]) for r in df.collect()}
    for raw, cleaned, topic in CLEANING_CASES:
        assert got[raw] == (cleaned, topic), raw


def test_null_text(spark):
    df = annotate_text(one_col(spark, [None]), "tweet").collect()[0]
    assert df["text"] is None and df["topic"] == 0


def test_corrected_keywords(spark):
    df = one_col(spark, ["kyiv is ukrainian"], "text").select(
        T.assign_topic("text", T.UKRAINE_WORDS_CORRECTED).alias("t")
    )
    assert df.collect()[0]["t"] == 1


# Made-up post texts for the test.
@pytest.mark.parametrize(
    "fn,raw,expected",
    [
        (T.strip_urls, "see https://x.y/z now", "see  now"),
        (T.strip_urls, "HTTPS://x stays", "HTTPS://x stays"),
        (T.strip_urls, "bare https:// before", "bare https:// before"),
        (T.strip_urls, "nbsp https://a b", "nbsp  b"),
        (T.strip_urls, "ideographic https://a　b", "ideographic 　b"),
        (T.strip_mentions, "lone @ stays", "lone @ stays"),
        (T.strip_mentions, "bob@x.org", "bob"),
        (T.strip_amp, "x &amp;more y", "x  y"),
        (T.strip_amp, "end &amp", "end &amp"),
        (T.strip_amp, "a &gt; b", "a &gt; b"),
        (T.strip_emoji, "Ελλάδα ok❤️", "Ελλάδα ok"),
        (T.strip_emoji, "flag \U0001F1FA\U0001F1E6!", "flag !"),
        (T.strip_emoji, "a‍b⌚c", "abc"),
        (T.normalize_text, "  Hi,  THERE!! ", " hi there "),
        (T.normalize_text, "tab\tline\nx", "tab line x"),
    ],
)
def test_single_steps(spark, fn, raw, expected):
    assert one_col(spark, [raw]).select(fn("tweet").alias("r")).collect()[0]["r"] == expected


def test_strip_urls_idempotent(spark):
    df = one_col(spark, ["a https://x b http://y/z c", "https://", "x"])
    once = df.select(T.strip_urls("tweet").alias("t"))
    twice = once.select(T.strip_urls("t").alias("t"))
    assert sorted(r["t"] for r in once.collect()) == sorted(r["t"] for r in twice.collect())


def test_lexicon_scores(spark):
    texts = ["good peace bad", "goods bad,", "", "stupid idiot", None]
    df = LexiconScorer()(one_col(spark, texts, "text")).collect()
    got = {r["text"]: r["score"] for r in df}
    assert got["good peace bad"] == pytest.approx(3 / 5)
    assert got["goods bad,"] == pytest.approx(0.5)
    assert got[""] == pytest.approx(0.5)
    assert got["stupid idiot"] == pytest.approx(1 / 4)
    assert got[None] == pytest.approx(0.5)


def test_cleaned_text_alphabet(spark, sf001):
    from postpulse.session import Tables

    tweets = Tables(spark, sf001).landing_posts.select("tweet")
    bad = tweets.select(T.clean_text("tweet").alias("t")).where(
        F.col("t").isNotNull() & ~F.col("t").rlike(r"^[\p{Ll}\p{Lo}\p{Lm}\p{Mn}\p{N}_ ]*\z") | F.col("t").contains("  ")
    )
    assert bad.count() == 0
