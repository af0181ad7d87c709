"""Finding the country of place names as people write them."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unicode's white space; Python also counts the control characters 1C to 1F.
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
#: Shorter names have too many neighbours for a guess.
SHORTEST_MISSPELT = 6


def _plain(name: str) -> str:
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return WHITE_SPACE.sub(" ", "".join(letters).lower()).strip(" ")


def name_form(name: Column | str) -> Column:
    """A name without accents, case and surplus white space, for comparing; NULL stays NULL."""

    @F.pandas_udf("string")
    def form(names: pd.Series) -> pd.Series:
        return names.map(_plain, na_action="ignore")

    return form(name)


def _one_letter_less(form: str) -> Column:
    """The form itself and all that arise when one of its characters is left out."""
    places = F.sequence(F.lit(1), F.char_length(form))
    shorter = F.transform(places, lambda i: F.concat(F.substring(F.col(form), F.lit(1), i - 1), F.substring(F.col(form), i + 1, F.char_length(form))))
    return F.array_distinct(F.concat(F.array(form), shorter))


def gazetteer_forms(cities: DataFrame) -> DataFrame:
    """``known, kind, country`` of every country, city and plain city name."""
    names = F.explode(F.array(
        F.struct(F.lit("country").alias("kind"), F.col("country").alias("name")),
        F.struct(F.lit("city").alias("kind"), F.col("city").alias("name")),
        F.struct(F.lit("city").alias("kind"), F.col("city_ascii").alias("name")),
    )).alias("n")
    return cities.select("country", names).select(name_form("n.name").alias("known"), "n.kind", "country").distinct()


def resolve_places(names: DataFrame, cities: DataFrame) -> DataFrame:
    """``names`` (near and others, one row for each name) with match, candidates and country.

    ``match`` tells how the name fits the gazetteer: as a ``country``, as a ``city``, or
    ``misspelt`` with one character more, less or other; else it is ``none``. The first
    that fits counts. ``candidates`` is the number of countries it leads to, and
    ``country`` the only one, if there is just one.

    Misspelt names meet their candidates by what both have left without one character, so
    a name is compared with its neighbours only.
    """
    known = gazetteer_forms(cities)
    formed = names.withColumn("form", name_form("near"))
    exact = formed.select("form").distinct().join(known, F.col("form") == F.col("known")).select("form", "kind", "country")

    longest = known.agg(F.max(F.char_length("known")).alias("longest"))
    rest = formed.select("form").distinct().join(exact, "form", "left_anti").where(F.char_length("form") >= SHORTEST_MISSPELT)
    rest = rest.join(F.broadcast(longest), F.char_length("form") <= F.col("longest") + 1, "left_semi")
    near = rest.withColumn("part", F.explode(_one_letter_less("form"))).join(
        known.withColumn("part", F.explode(_one_letter_less("known"))), "part"
    )
    misspelt = near.where(F.levenshtein("form", "known") == 1).select("form", F.lit("misspelt").alias("kind"), "country")

    # By name, "city" comes before "country": the greatest kind of an exact match is the first that applies.
    found = exact.union(misspelt).groupBy("form", "kind").agg(F.collect_set("country").alias("countries"))
    best = found.groupBy("form").agg(F.max(F.struct("kind", "countries")).alias("best"))
    count = F.coalesce(F.size("best.countries"), F.lit(0))
    return formed.join(best, "form", "left").select(
        *names.columns,
        F.coalesce("best.kind", F.lit("none")).alias("match"),
        F.when(F.col("best").isNull(), 0).otherwise(count).cast("long").alias("candidates"),
        F.when(count == 1, F.get("best.countries", F.lit(0))).alias("country"),
    )
