"""Corpus jobs over a folder of Parquet tables; each takes the session and that folder.

The tables are documents (doc_id, text, ...), labels (doc_id, quality, toxic),
embeddings (vec_id, embedding, label) and pages (page_id, url, html). Tokenizer
files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import bpe, embedding_join, mixing, near_duplicates, quality, repeated_passages, shuffled_shards, simhash, token_alignment, token_files, url_rules, warc_zip
from postpulse.session import Tables, run_folder

#: Share of all words wanted from each kind of document.
MIX_TARGETS = {"clean": 0.96, "toxic": 0.02, "junk": 0.02}
#: Verdict, host and start of the path; the longest rule that fits decides.
HOST_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def byte_bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def label_domains(labels: DataFrame) -> DataFrame:
    """Labelled documents as toxic, junk or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def bpe_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bpe.encoding_digests(Tables(spark, tables_dir).load("documents"), byte_bpe_path())


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.fingerprint_report(Tables(spark, tables_dir).load("documents"), run_folder(spark, "fingerprints"))


def mixing_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    labels = label_domains(tables.load("labels"))
    return mixing.mixing_rates(tables.load("documents"), labels, MIX_TARGETS, run_folder(spark, "mixing"))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = Tables(spark, tables_dir).load("documents")
    return token_files.stored_token_digests(docs, run_folder(spark, "tokens"), byte_bpe_path())


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    scores = quality.quality_scores(tables.load("documents").select("doc_id", "text"), tables.load("labels"))
    return scores.select("doc_id", "held_out", "score", "predicted")


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embedding_join.near_vectors(Tables(spark, tables_dir).load("embeddings"), run_folder(spark, "vectors"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates.near_duplicates(Tables(spark, tables_dir).load("documents"), run_folder(spark, "duplicates"))


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warc_zip.archived_pages(Tables(spark, tables_dir).load("pages"), run_folder(spark, "archive"))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages are labelled by the row of ``labels`` with their id; low quality is bad."""
    tables = Tables(spark, tables_dir)
    pages = tables.load("pages").select("page_id", "url")
    labels = tables.load("labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return url_rules.judge_urls(pages, pages.join(labels, "page_id").select("url", "bad"), HOST_RULES)


def shuffled_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shuffled_shards.shard_report(Tables(spark, tables_dir).load("documents"), run_folder(spark, "shards"))


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = Tables(spark, tables_dir).load("documents")
    return token_alignment.alignment_report(docs, run_folder(spark, "alignment"), byte_bpe_path(), piece_model_path())


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_passages.kept_digests(Tables(spark, tables_dir).load("documents"), run_folder(spark, "passages"))
