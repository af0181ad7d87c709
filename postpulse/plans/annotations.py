"""Scoring new posts sentence by sentence and storing the scores as annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text
from postpulse.operators.dedup import keep_first
from postpulse.operators.scoring import kept_posts, score_sentiment
from postpulse.plans.daily_run import stage
from postpulse.plans.model import load_scorer
from postpulse.plans.model_jobs import train_and_save
from postpulse.session import Tables, run_folder

SPACE = r"\p{IsWhite_Space}"
#: From where the last one ended to a line break, to a run of end signs before white space, or to the text's end.
SENTENCE = rf"(?s).*?(?:[.!?]+(?={SPACE}|\z)|[\n\r]|\z)"


def sentences(posts: DataFrame) -> DataFrame:
    """``post_id, pos, sentence, begin, end, cleaned`` of each sentence of posts (post_id, tweet).

    Sentences whose cleaned text is blank are left out and not counted by ``pos``. ``begin``
    and ``end`` are the places of its first and last character in the post, from 0.
    """
    pieces = posts.select("post_id", F.posexplode(F.regexp_extract_all("tweet", F.lit(SENTENCE), F.lit(0))).alias("at", "piece"))
    so_far = Window.partitionBy("post_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.char_length("piece")).over(so_far), F.lit(0))
    started = F.regexp_replace("piece", rf"^{SPACE}+", "")
    begin = before + F.char_length("piece") - F.char_length(started)
    placed = pieces.select("post_id", "at", F.regexp_replace(started, rf"{SPACE}+\z", "").alias("sentence"), begin.cast("int").alias("begin"))
    placed = placed.withColumn("cleaned", clean_text("sentence")).where(F.trim("cleaned") != "")
    return placed.select(
        "post_id",
        F.row_number().over(Window.partitionBy("post_id").orderBy("at")).alias("pos"),
        "sentence",
        "begin",
        (F.col("begin") + F.char_length("sentence") - 1).alias("end"),
        "cleaned",
    )


def new_posts(landing: DataFrame, annotations: DataFrame) -> DataFrame:
    """``post_id, tweet`` of scored posts without any annotation, each by its latest copy."""
    latest = keep_first(kept_posts(landing), ["id"], [F.desc_nulls_last("collected_at"), F.desc_nulls_last("tweet")])
    rows = latest.select(F.col("id").alias("post_id"), "tweet")
    return rows.join(annotations.select("post_id"), "post_id", "left_anti")


def as_annotations(scored: DataFrame, first_id: int, model: str) -> DataFrame:
    """Scored sentences in the form of stored annotations: a row for each post, an element for each sentence.

    The metadata hold the sentence's number, then the scores as text. Ids count up from
    ``first_id``, with gaps.
    """
    text = lambda c: c.cast("string")
    listed = scored.groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct("pos", "begin", "end", "score"))).alias("found"))
    element = lambda f: F.struct(
        F.lit("sentiment").alias("annotator_type"),
        f["begin"].alias("begin"),
        f["end"].alias("end"),
        F.when(f["score"] >= 0.5, "positive").otherwise("negative").alias("result"),
        F.create_map(
            F.lit("sentence"), text(f["pos"] - 1), F.lit("positive"), text(f["score"]), F.lit("negative"), text(1 - f["score"])
        ).alias("metadata"),
    )
    return listed.select(
        (F.monotonically_increasing_id() + first_id).alias("annotation_id"),
        "post_id",
        F.lit(model).alias("model"),
        F.current_timestamp().alias("annotated_at"),
        F.transform("found", element).alias("sentiment"),
    )


def annotate_new_posts(landing: DataFrame, annotations: DataFrame, scorer, model: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Score the sentences of posts that have no annotation yet.

    Returns the scored sentences and their annotations, both written below ``root``. Add the
    annotations to the stored ones, and the next run leaves those posts out.
    """
    found = score_sentiment(sentences(new_posts(landing, annotations)), scorer, "cleaned")
    found = stage(found.select("post_id", "pos", "sentence", "score", "begin", "end"), f"{root}/sentences")
    last = annotations.agg(F.max("annotation_id")).first()[0]
    return found, stage(as_annotations(found, (last or 0) + 1, model), f"{root}/annotations")


def annotate_new_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the classifier, score each new post's sentences and store them as annotations."""
    t = Tables(spark, tables_dir)
    root = run_folder(spark, "annotate_new_posts")
    path, _, _ = train_and_save(spark, tables_dir, root)
    found, _ = annotate_new_posts(t.landing_posts, t.post_annotations, load_scorer(path), "sentence_classifier", root)
    return found.select("post_id", "pos", "sentence", "score")
