"""Mixing documents to target weights of domains they belong to in part.

A classifier learned from a labelled table gives each document's probabilities of
belonging to each domain. Every document then gets a rate, how often it is to be
used, such that the expected words of each domain match its target share. The
rates solve a least-squares problem with bounds, by projected gradient steps. A
step needs only one sum a domain over all documents, and a document's rate follows
from those few sums, so no table is rewritten between steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.subwords import classify, train


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str], folder: str) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with ``shares``, its domain probabilities, and ``n_words``.

    ``labels`` holds doc_id and the name of a ``domain``; other names are left out.
    The result is kept in ``folder``, as every step of the fit reads its numbers.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labels.filter(F.col("domain").isin(domains)).select("doc_id", number.cast("int").alias("label"))
    found = classify(docs.sparkSession, F.col("doc.text"), train(docs, known, len(domains)))
    rows = docs.select(F.struct(*docs.columns).alias("doc")).withColumn("found", found)
    path = f"{folder}/posteriors.parquet"
    rows.select("doc", F.col("found.probabilities").alias("shares"), "found.n_words").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def rate(gaps: list[list[float]], keep: float, least: float, most: float) -> Column:
    """A document's rate after one step for each list of relative gaps, from a rate of 1."""
    step, now = 1 / (1 + keep), F.lit(1.0)
    for gap in gaps:
        pull = sum(F.col("shares")[k] * F.lit(g) for k, g in enumerate(gap))
        now = F.least(F.lit(most), F.greatest(F.lit(least), now * (1 - step * keep) - step * (pull - keep)))
    return now


def fit_rates(
    posteriors: DataFrame, targets: list[float], least: float = 0.0, most: float = 8.0,
    keep: float = 0.001, steps: int = 40, close: float = 0.0005, open_ended: tuple[int, ...] = (),
) -> Column:
    """Rates, between ``least`` and ``most``, as a column over ``posteriors`` (shares, n_words).

    Minimises the squared gaps between the domains' expected words and their targets
    (shares of all words), each relative to the words that the domain has, plus
    ``keep`` times the words' mean squared change from a rate of 1. Ends when every
    domain is within ``close`` of its target, when steps hardly move any share, as where
    the bounds of the rates hold it, or after ``steps`` steps.
    A domain without words is left out, and so is what a domain whose number is in
    ``open_ended`` has above its target. An empty table, or one without words, keeps
    a rate of 1.
    """
    goal = [t / sum(targets) for t in targets]
    gaps: list[list[float]] = []
    words, had, before = 0.0, [], []
    for _ in range(steps):
        weight = rate(gaps, keep, least, most) * F.col("n_words")
        row = posteriors.agg(F.sum("n_words"), *(F.sum(weight * F.col("shares")[k]) for k in range(len(goal)))).first()
        words = row[0]
        if not words:
            return F.lit(1.0)
        now = [total / words for total in row[1:]]
        had = had or now
        over = [min(n - g, 0.0) if k in open_ended else n - g for k, (n, g) in enumerate(zip(now, goal, strict=True))]
        still = before and max(abs(a - b) for a, b in zip(now, before, strict=True)) < close / 50
        if max(map(abs, over)) < close or still:
            break
        # Relative to what each domain has, the squared gaps curve by no more than 1.
        gaps.append([gap / h if h else 0.0 for gap, h in zip(over, had, strict=True)])
        before = now
    return rate(gaps, keep, least, most)


def mixing_rates(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], folder: str, least: float = 0.0, most: float = 8.0
) -> DataFrame:
    """Per document: doc_id, shares (in the order of ``targets``), n_words and its ``rate``.

    Every row stays, repeated ones too. A null or empty text has no words, and its
    rate follows from its shares like any other.
    """
    found = domain_posteriors(docs.select("doc_id", "text"), labels, list(targets), folder)
    rates = fit_rates(found, list(targets.values()), least, most)
    return found.select("doc.doc_id", "shares", "n_words", rates.alias("rate"))


def reached_shares(rated: DataFrame, targets: dict[str, float]) -> DataFrame:
    """What the rates of ``mixing_rates`` lead to: domain, target, before and reached, as shares of all words.

    A domain can miss its target where texts of other domains look alike or its rates
    are at their bounds. Shares are NULL if there are no words.
    """
    total = sum(targets.values())
    weight = {"before": F.col("n_words"), "reached": F.col("n_words") * F.col("rate")}
    share = lambda k, words: F.sum(words * F.col("shares")[k]) / F.nullif(F.sum(words), F.lit(0.0))
    rows = [
        F.struct(F.lit(name).alias("domain"), F.lit(target / total).alias("target"), *(share(k, words).alias(c) for c, words in weight.items()))
        for k, (name, target) in enumerate(targets.items())
    ]
    return rated.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def repeat_by_rate(posteriors: DataFrame, rate: Column, seed: int = 7) -> DataFrame:
    """Each ``doc`` as often as its rate says; what is over a whole number is the chance of one more.

    The chance is drawn from a hash of the row's doc_id and text.
    """
    rated = posteriors.select("doc", rate.alias("rate"))
    chance = F.pmod(F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)), F.lit(1 << 20)) / F.lit(1 << 20)
    copies = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return rated.select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("doc")


def mix(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], folder: str, least: float = 0.0, most: float = 8.0, open_ended: tuple[str, ...] = ()
) -> DataFrame:
    """``docs`` repeated or thinned out by their rates; with ``most`` at 1 no row is repeated.

    Domains in ``open_ended`` may exceed their targets: their surplus lowers no rate.
    """
    found = domain_posteriors(docs, labels, list(targets), folder)
    rates = fit_rates(found, list(targets.values()), least, most, open_ended=tuple(list(targets).index(name) for name in open_ended))
    return repeat_by_rate(found, rates).select("doc.*")
