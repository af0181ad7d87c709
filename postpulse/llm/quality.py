"""Quality scores of documents, learned from labelled ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.subwords import classify, train

ACCEPTED_FROM = 0.7
FOLDS = 4


def fold(doc_id: str = "doc_id") -> Column:
    """A document's fold, 0 to 3, from its id."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % FOLDS


def quality_scores(docs: DataFrame, labels: DataFrame, held_out_fold: int = 2) -> DataFrame:
    """``docs`` with held_out, score (0 to 1) and predicted (1 from 0.7 on).

    The classifier sees texts only and learns from labelled rows outside the
    held-out fold. A null or empty text gets the score of a text without words; a
    null doc_id is not held out.
    """
    known = labels.filter(fold() != held_out_fold).select("doc_id", F.col("quality").alias("label"))
    model = train(docs, known.filter("label in (0, 1)"), n_classes=2)
    scored = docs.withColumn("score", classify(docs.sparkSession, F.col("text"), model)["probabilities"][1])
    return scored.withColumn("held_out", F.coalesce(fold() == held_out_fold, F.lit(False))).withColumn(
        "predicted", (F.col("score") >= ACCEPTED_FROM).cast("int")
    )
