"""The whole way from documents to tokens."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postpulse.llm.near_duplicates import keep_one_of_each
from postpulse.session import run_folder


@pytest.fixture(scope="module")
def tables(spark):
    """The documents with odd rows and with columns named like those that stages add."""
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    source, folder = f"{root}/sf0.01", run_folder(spark, "test")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), *docs.columns[2:])
    docs = docs.union(odd).union(odd)
    clashing = {"score": F.lit("own"), "held_out": F.col("doc_id") * 2, "predicted": F.lit(0), "row": F.lit(1), "shares": F.lit(2.5)}
    docs.withColumns(clashing).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_rows_whole(spark, tables):
    docs = given = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        target = f"{run_folder(spark, 'test')}/{name}.parquet"
        kept.write.parquet(target)
        kept = spark.read.parquet(target)
        assert 0 < kept.count() <= docs.count()
        assert kept.exceptAll(given).count() == 0, name
        docs = kept


def test_run_gives_tokens_of_kept_documents(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    assert found.filter("score <> 'own' or predicted <> 0 or held_out <> doc_id * 2").count() == 0
    assert found.filter("n_tokens = octet_length(token_ids) / 4").count() == found.count() > 300
    assert "text" not in found.columns


def test_texts_under_one_id_both_stay(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(3, long), (7, long + " end"), (7, "another text altogether, of its own"), (7, "another text altogether, of its own"), (9, long), (None, long)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), run_folder(spark, "near"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], rows[1], rows[2], rows[5]}, key=str)
