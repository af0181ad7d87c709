"""Table-level jobs that train a sentiment classifier and score with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.aggregates import daily_sentiment
from postpulse.operators.scoring import scored_posts
from postpulse.plans.daily_run import daily_results
from postpulse.plans.model import fit_sentiment_model, holdout_split, load_scorer, predict_labels, save_model, usable_labels
from postpulse.session import Tables, run_folder


def train_and_save(spark: SparkSession, tables_dir: str, root: str):
    usable = usable_labels(Tables(spark, tables_dir).sentiment_labels)
    train, held = holdout_split(usable)
    model = fit_sentiment_model(train)
    path = f"{root}/model"
    save_model(model, path)
    return path, model, held


def train_sentiment_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path, model, held = train_and_save(spark, tables_dir, run_folder(spark, "train_sentiment_model"))
    return predict_labels(model, held)


def model_daily_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path, _, _ = train_and_save(spark, tables_dir, run_folder(spark, "model_daily_sentiment"))
    return daily_results(Tables(spark, tables_dir).landing_posts, scorer=load_scorer(path))


def pretrained_sentiment_scoring_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score kept posts with a saved classifier and aggregate per country-day.

    ``model_path`` names a saved model; without one, a model is trained from
    the labelled posts and saved first.
    """
    if model_path is None:
        model_path, _, _ = train_and_save(spark, tables_dir, run_folder(spark, "pretrained_sentiment_scoring"))
    scored = scored_posts(Tables(spark, tables_dir).landing_posts, scorer=load_scorer(model_path))
    return daily_sentiment(scored.where(F.col("score").isNotNull()))
