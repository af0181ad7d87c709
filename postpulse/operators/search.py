"""Keyword search over located posts, city by city and day by day.

The searches for every city and keyword of a day run as one distributed job:
posts of the day are joined to the (size-checked, broadcast) gazetteer on the
exact city name. Some hundred phrases are tested on each post in a single
expression; of longer lists, a post only meets phrases whose rarest letters it
holds. Only hits are emitted; no post x keyword grid is materialised.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.dimensions import bounded_broadcast, row_count_at_most
from postpulse.operators.filters import language_is

#: Phrases tested together on one copy of a post.
PHRASES_PER_LIST = 1_000
#: Phrase lists sent to every executor; with more, the planner chooses the join.
MAX_BROADCAST_LISTS = 50


def gazetteer_pairs(cities: DataFrame) -> DataFrame:
    """Distinct ``(country, city_ascii)`` pairs; names compared exactly."""
    return cities.select("country", "city_ascii").distinct()


def phrase_lists(terms: DataFrame) -> tuple[DataFrame, int]:
    """The search phrases in numbered lists of about ``PHRASES_PER_LIST``, and how many
    lists there are. Any number of phrases fits: more phrases give more lists."""
    lists = max(1, -(-terms.count() // PHRASES_PER_LIST))
    phrase = F.struct("feed", "keyword", F.col("position").cast("int").alias("position"))
    numbered = terms.select(F.pmod(F.xxhash64("feed", "keyword"), F.lit(lists)).cast("int").alias("_list"),
                            phrase.alias("phrase"))
    return numbered.groupBy("_list").agg(F.collect_list("phrase").alias("_phrases")), lists


def _with_phrases(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Each row once per phrase list, with the list in ``_phrases``."""
    phrases, lists = phrase_lists(terms)
    each = rows.withColumn("_list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1))))
    return each.join(bounded_broadcast(phrases, MAX_BROADCAST_LISTS), "_list").drop("_list")


def search_grid(cities: DataFrame, terms: DataFrame, day: str) -> DataFrame:
    """Every distinct gazetteer city paired with every search phrase for ``day``."""
    d = _dt.date.fromisoformat(day)
    return _with_phrases(gazetteer_pairs(cities), terms).select(
        "country",
        F.col("city_ascii").alias("city"),
        F.inline("_phrases"),
        F.lit(d).alias("day"),
    )


def _three_letters(text: str) -> Column:
    """All different runs of three characters in a text."""
    letters = F.split(F.col(text), "")
    starts = F.slice(letters, 1, F.greatest(F.size(letters) - 2, F.lit(0)))
    rest = F.slice(letters, 2, F.size(letters)), F.slice(letters, 3, F.size(letters))
    runs = F.transform(F.arrays_zip(starts.alias("a"), rest[0].alias("b"), rest[1].alias("c")), lambda r: F.concat(r["a"], r["b"], r["c"]))
    return F.array_distinct(F.filter(runs, lambda run: run.isNotNull()))


def _phrases_by_rarest(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Each row with the phrases in ``_phrases`` that may stand in its text ``_lowered``.

    A phrase is known by the three letters of it that the fewest rows have, so a row meets
    only phrases whose rarest letters it holds. Phrases have three letters or more.
    """
    common = rows.select(F.explode(_three_letters("_lowered")).alias("_run")).groupBy("_run").agg(F.count("*").alias("n"))
    runs = terms.select("keyword").distinct().withColumn("_run", F.explode(_three_letters("keyword")))
    # A phrase with letters that no row has can't be found, whichever of them stands for it.
    rarest = runs.join(common, "_run", "left").groupBy("keyword").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "_run"))["_run"].alias("_run"))
    phrase = F.struct("feed", "keyword", F.col("position").cast("int").alias("position"))
    listed = terms.join(rarest, "keyword").groupBy("_run").agg(F.collect_list(phrase).alias("_phrases"))
    return rows.withColumn("_run", F.explode(_three_letters("_lowered"))).join(bounded_broadcast(listed), "_run").drop("_run")


def _phrase_hits(posts: DataFrame, places: DataFrame, same: Column, terms: DataFrame) -> DataFrame:
    """English posts joined to ``places`` by ``same``, once for each phrase that their text holds.

    Up to ``PHRASES_PER_LIST`` phrases are tested on each post. Of more, only the shortest
    are, and the others meet posts by their rarest letters.
    """
    # Lower-cased below the joins, so once per post and not once per phrase.
    lowered = posts.where(language_is("en")).withColumn("_lowered", F.lower("tweet"))
    located = lowered.join(places, same)
    hits = F.filter("_phrases", lambda t: F.col("_lowered").contains(t["keyword"]))
    kept = [*posts.columns, *(c for c in places.columns if c not in posts.columns)]
    if row_count_at_most(terms, PHRASES_PER_LIST):
        return _with_phrases(located, terms).select(*kept, F.inline(hits))
    short = F.char_length("keyword") < 3
    few = _with_phrases(located, terms.where(short))
    return few.select(*kept, F.inline(hits)).unionAll(_phrases_by_rarest(located, terms.where(~short)).select(*kept, F.inline(hits)))


def keyword_harvest(posts: DataFrame, cities: DataFrame, terms: DataFrame, day: str) -> DataFrame:
    """One row per (search, matching post) pair for ``day``.

    A post is a hit when ``near`` equals the city exactly, ``date`` equals the
    day as text, ``language`` is ``en`` and the lower-cased text contains the
    keyword. All post columns are kept, plus ``feed, keyword, position,
    country, city``.
    """
    places = bounded_broadcast(gazetteer_pairs(cities).withColumnRenamed("city_ascii", "city"))
    todays = posts.where(F.col("date") == F.lit(day))
    return _phrase_hits(todays, places, F.col("near") == F.col("city"), terms)


def pending_city_days(log: DataFrame, cities: DataFrame) -> DataFrame:
    """``day, country, city`` of every gazetteer city and logged day without a finished search.

    A search is finished when any of its attempts in ``log`` (day, country, city, status)
    is ``done``. The rows are days times cities, however many posts there are.
    """
    days = log.select("day").where("day IS NOT NULL").distinct().agg(F.collect_set("day").alias("days"))
    pairs = gazetteer_pairs(cities).select("country", F.col("city_ascii").alias("city"))
    every = pairs.join(F.broadcast(days)).select(F.explode("days").alias("day"), "country", "city")
    done = log.where(F.col("status") == "done").select("day", "country", "city").distinct()
    return every.join(done, ["day", "country", "city"], "left_anti")


def harvest_city_days(posts: DataFrame, city_days: DataFrame, terms: DataFrame) -> DataFrame:
    """``keyword_harvest`` for many days at once, each for its own cities (``day, country, city``)."""
    wanted = bounded_broadcast(city_days)
    same = (F.col("date") == F.date_format("day", "yyyy-MM-dd")) & (F.col("near") == F.col("city"))
    return _phrase_hits(posts, wanted, same, terms)


HARVEST_COLUMNS = (
    "feed", "keyword", "position", "country", "city", "id", "link", "time", "tweet",
    "likes_count", "fetched_at",
)


def combine_by_country(hits: DataFrame, day: str) -> DataFrame:
    """All cities' hits of a country as one feed, stamped with country and day."""
    return hits.select(
        "feed",
        "country",
        "city",
        "id",
        "link",
        F.lit(day).alias("date"),
        F.col("country").alias("near"),
        "tweet",
        "likes_count",
    )
