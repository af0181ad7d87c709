"""From raw documents to training tokens: score, deduplicate, mix, encode.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one
before it kept. All but the last return the columns of documents. Labels come from
the table ``labels`` of the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import bpe, jobs, mixing, near_duplicates, quality
from postpulse.session import Tables, run_folder

#: Wanted shares of all words; documents of kinds above theirs are thinned out, none is repeated.
TARGETS = {"clean": 0.98, "toxic": 0.01, "junk": 0.01}


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A null or empty text is judged as one without words. Repeated rows share a verdict, and
    columns named like the classifier's own keep their values.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    scored = quality.quality_scores(rows, Tables(spark, tables_dir).load("labels"))
    return scored.filter("predicted = 1").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Null, empty and blank texts are copies of each other. Rows without a doc_id stay.
    """
    return near_duplicates.keep_one_of_each(docs, run_folder(spark, "duplicates"))


def mix_kinds(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Thin out toxic and junk documents to their target shares; clean ones may exceed theirs.

    A text without words weighs nothing and is drawn by its kind's rate like any other.
    """
    labels = jobs.label_domains(Tables(spark, tables_dir).load("labels"))
    return mixing.mix(docs, labels, TARGETS, run_folder(spark, "mixing"), most=1.0, open_ended=("clean",))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, little-endian 32-bit integers in ``token_ids``, in place of its text.

    A null or empty text has no ids. Columns named token_ids or n_tokens give way.
    """
    return bpe.encode_documents(docs, jobs.byte_bpe_path()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_kinds),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to documents, each written before the next reads it."""
    folder = run_folder(spark, "corpus")
    docs = Tables(spark, tables_dir).load("documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}.parquet")
        docs = spark.read.parquet(f"{folder}/{name}.parquet")
    return docs
