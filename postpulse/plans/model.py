"""A trainable text sentiment classifier, used as an interchangeable scorer.

Features come from the cleaned text only: single-space tokens, hashed term
frequencies and IDF weights, then a multinomial logistic regression. Training
and inference are Spark ML jobs on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import NOT_SPACE, clean_text
from postpulse.operators.scoring import TransformerScorer

CLASSES = ("negative", "neutral", "positive")
POSITIVE_INDEX = CLASSES.index("positive")


_EDGE_SPACE = r"^[\s\p{Z}\x1C-\x1F\x85]+|[\s\p{Z}\x1C-\x1F\x85]+$"


def usable_labels(labels: DataFrame) -> DataFrame:
    """Rows with a known class (white space trimmed, lower-cased) and text that
    holds at least one non-whitespace character."""
    label = F.lower(F.regexp_replace(F.col("label"), _EDGE_SPACE, ""))
    return labels.where(label.isin(*CLASSES) & F.col("text").rlike(NOT_SPACE)).select(
        "label_id", "text", label.alias("label")
    )


def holdout_split(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows and held-out rows (``label_id`` divisible by 5)."""
    held = F.pmod(F.col("label_id"), F.lit(5)) == 0
    return usable.where(~held), usable.where(held)


def _with_features_input(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.coalesce(clean_text("text"), F.lit("")))


def _class_index() -> F.Column:
    idx = F.lit(None).cast("double")
    for i, c in reversed(list(enumerate(CLASSES))):
        idx = F.when(F.col("label") == c, F.lit(float(i))).otherwise(idx)
    return idx


def fit_sentiment_model(train: DataFrame, num_features: int = 1 << 18, reg_param: float = 0.05) -> PipelineModel:
    """Fit tokenizer, hashed TF-IDF and logistic regression on raw-text rows."""
    data = _with_features_input(train).withColumn("label_index", _class_index())
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=" ", minTokenLength=1),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features", labelCol="label_index", family="multinomial",
                regParam=reg_param, elasticNetParam=0.0, maxIter=100,
            ),
        ]
    )
    return pipeline.fit(data)


def predict_labels(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``label_id, label, predicted, p_positive`` for labelled rows."""
    out = model.transform(_with_features_input(rows))
    probs = vector_to_array("probability")
    predicted = F.element_at(F.array(*[F.lit(c) for c in CLASSES]), F.col("prediction").cast("int") + 1)
    return out.select("label_id", "label", predicted.alias("predicted"), probs[POSITIVE_INDEX].alias("p_positive"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_scorer(path: str) -> TransformerScorer:
    """A scorer for the daily job from a saved model: P(positive | cleaned text)."""
    return TransformerScorer(PipelineModel.load(path), POSITIVE_INDEX, input_col="text")
