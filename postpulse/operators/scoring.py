"""From landing rows to scored posts, with interchangeable scorers.

The cleaned text feeds the topic test, the scorer and the term counts. To keep
Catalyst from inlining the five-step cleaner into every later reference (and
into every pushed-down predicate), the cleaned text is emitted through a
one-element generator: predicates on it cannot move below the generator, so the
cleaner runs exactly once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.dates import parse_post_date
from postpulse.functions.text import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    RUSSIA_WORDS,
    UKRAINE_WORDS,
    assign_topic,
    clean_text,
    count_pieces_in,
)
from postpulse.operators.filters import (
    EXCLUDED_DAYS,
    file_day_not_in,
    has_min_pieces,
    language_is,
    location_is_place,
)

SCOPES = ("overall", "ukraine", "russia")


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append column ``name`` = ``expr``, evaluated once per row and never
    duplicated into later expressions or pushed-down filters."""
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def scoring_filter(
    lang: str = "en",
    min_pieces: int = 3,
    excluded_days: Sequence[str] = EXCLUDED_DAYS,
    apply_file_day: bool = True,
) -> Column:
    """The daily job's row filter on raw columns; NULL fails every test."""
    cond = language_is(lang) & location_is_place("near") & has_min_pieces(min_pieces, "tweet")
    if apply_file_day:
        cond = cond & file_day_not_in(excluded_days)
    return cond


def kept_posts(landing: DataFrame, **filter_args) -> DataFrame:
    """Landing rows the daily job scores, repeats kept."""
    return landing.where(scoring_filter(**filter_args))


def annotate_text(
    df: DataFrame,
    text_source: str = "tweet",
    ukraine_words: Sequence[str] = UKRAINE_WORDS,
    russia_words: Sequence[str] = RUSSIA_WORDS,
    when: Column | None = None,
) -> DataFrame:
    """Add ``text`` (cleaned, computed once) and ``topic``.

    With ``when`` the cleaner runs only on rows where it holds; ``text`` is NULL
    and ``topic`` 0 elsewhere.
    """
    cleaned = clean_text(text_source)
    if when is not None:
        cleaned = F.when(when, cleaned)
    out = with_computed_once(df, "text", cleaned)
    return out.withColumn("topic", assign_topic("text", ukraine_words, russia_words))


class LexiconScorer:
    """Default scorer: ``(p + 1) / (p + n + 2)`` over lexicon hits in the cleaned
    text split on single spaces. A native expression; no Python workers."""

    def __init__(self, positive: Sequence[str] = POSITIVE_WORDS, negative: Sequence[str] = NEGATIVE_WORDS):
        self.positive = tuple(positive)
        self.negative = tuple(negative)

    def counts(self, text: Column | str = "text") -> tuple[Column, Column]:
        return count_pieces_in(text, self.positive), count_pieces_in(text, self.negative)

    def score_column(self, text: Column | str = "text") -> Column:
        p, n = self.counts(text)
        return (p + F.lit(1)) / (p + n + F.lit(2))

    def __call__(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        return df.withColumn("score", self.score_column(text_col))


class TransformerScorer:
    """Scores with any fitted Spark ML transformer (e.g. a ``PipelineModel``)
    whose output has a ``probability`` vector; the score is the probability of
    the class at ``positive_index``. Inference runs on the executors."""

    def __init__(self, model, positive_index: int, input_col: str = "text"):
        self.model = model
        self.positive_index = positive_index
        self.input_col = input_col

    def __call__(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        from pyspark.ml.functions import vector_to_array

        base = df if text_col == self.input_col else df.withColumn(self.input_col, F.col(text_col))
        base = base.withColumn(self.input_col, F.coalesce(F.col(self.input_col), F.lit("")))
        original = df.columns
        out = self.model.transform(base)
        score = vector_to_array(F.col("probability"))[self.positive_index]
        return out.select(*[F.col(c) for c in original], score.alias("score"))


def score_sentiment(df: DataFrame, scorer=None, text_col: str = "text") -> DataFrame:
    """Add ``score`` from cleaned text with any scorer (default: the lexicon)."""
    return (scorer or LexiconScorer())(df, text_col)


def scored_posts(
    landing: DataFrame,
    scorer=None,
    ukraine_words: Sequence[str] = UKRAINE_WORDS,
    russia_words: Sequence[str] = RUSSIA_WORDS,
    keep: Column | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Kept rows as ``location, date, topic, text, score`` (plus ``extra_columns``).

    ``location`` is ``near`` unchanged; ``date`` is the strictly parsed post date
    (NULL when it does not parse, a group of its own downstream).
    """
    scorer = scorer or LexiconScorer()
    rows = landing.where(keep if keep is not None else scoring_filter())
    rows = rows.select(
        F.col("near").alias("location"),
        parse_post_date("date").alias("date"),
        F.col("tweet"),
        *[F.col(c) for c in extra_columns],
    )
    rows = annotate_text(rows, "tweet", ukraine_words, russia_words).drop("tweet")
    return score_sentiment(rows, scorer)


def scope_rows(scored: DataFrame) -> DataFrame:
    """One row per post for ``overall`` and one more for its topic scope."""
    scopes = F.array(
        F.lit("overall"),
        F.when(F.col("topic") == 1, F.lit("ukraine")),
        F.when(F.col("topic") == 2, F.lit("russia")),
    )
    return scored.withColumn("scope", F.explode(F.filter(scopes, lambda s: s.isNotNull())))


def extract_score(annotations: DataFrame, key: str | None = None) -> DataFrame:
    """One row per annotation element: ``annotation_id, post_id, pos, score``.

    Without ``key`` the score is the second value of the element's metadata map
    in stored order; with a key, the value under it. Only plain decimal numbers
    become doubles; ``NaN``, empty text, a missing entry or a NULL map give NULL.
    """
    elems = annotations.select(
        "annotation_id", "post_id", F.posexplode("sentiment").alias("pos0", "element")
    )
    meta = F.col("element.metadata")
    raw = F.get(F.map_values(meta), 1) if key is None else F.try_element_at(meta, F.lit(key))
    return elems.select(
        "annotation_id",
        "post_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        decimal_text_to_double(raw).alias("score"),
    )


DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_text_to_double(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
