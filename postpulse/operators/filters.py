"""Row filters and projections over posts and result documents.

Filters on raw columns are written so that Catalyst can push them into the
Parquet scan: the capital-letter test, for instance, is a string range rather
than a regular expression.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.dates import (
    day_midnight_before,
    document_day,
    has_whole_time,
    is_valid_time,
    leading_day,
    parse_post_date,
    utc_midnight,
    yesterday_utc,
)
from postpulse.functions.paths import file_country, file_day_text, file_feed
from postpulse.functions.text import space_count
from postpulse.operators.dimensions import bounded_broadcast

EXCLUDED_DAYS = ("2022-03-03",)
SCORING_COLUMNS = ("date", "tweet", "language", "near")


def language_is(lang: str = "en", col: str = "language") -> Column:
    """Exact, case-sensitive equality; NULL fails.

    Predicates here are left NULL for NULL input: a filter drops such rows, and
    an unwrapped comparison is what reaches the Parquet scan as a pushed filter.
    """
    return F.col(col) == F.lit(lang)


def location_is_place(col: str = "near") -> Column:
    """Starts with an ASCII capital A-Z and not with ``False``; NULL fails.

    ``>= 'A' and < '['`` is exactly "first character in A-Z" and, unlike a
    regular expression, is pushed into the Parquet scan.
    """
    c = F.col(col)
    return (c >= F.lit("A")) & (c < F.lit("[")) & ~c.startswith("False")


def has_min_pieces(n: int = 3, col: str = "tweet") -> Column:
    """Raw text splits on single U+0020 spaces into at least ``n`` pieces."""
    return space_count(col) >= F.lit(n - 1)


def file_day_not_in(days: Sequence[str] = EXCLUDED_DAYS, path_col: str = "source_file") -> Column:
    return ~file_day_text(path_col).isin(*days)


def select_post_columns(df: DataFrame, columns: Sequence[str] = SCORING_COLUMNS) -> DataFrame:
    """Keep the scoring columns and rename ``near`` to ``location``."""
    return df.select(*[F.col(c).alias("location") if c == "near" else F.col(c) for c in columns])


def filter_language(df: DataFrame, lang: str = "en") -> DataFrame:
    return df.where(language_is(lang))


def filter_location(df: DataFrame, col: str = "near") -> DataFrame:
    return df.where(location_is_place(col))


def filter_min_tokens(df: DataFrame, n: int = 3, col: str = "tweet") -> DataFrame:
    return df.where(has_min_pieces(n, col))


def filter_valid_time(df: DataFrame, col: str = "time") -> DataFrame:
    """Drop adverts: rows whose time of day is not a valid H:M:S time."""
    return df.where(is_valid_time(col))


def exclude_dates(df: DataFrame, dates: Sequence[str] = EXCLUDED_DAYS, col: str = "date") -> DataFrame:
    """Drop rows whose strictly parsed date is listed; unparseable dates stay."""
    listed = [F.lit(_dt.date.fromisoformat(d)) for d in dates]
    return df.where(~F.coalesce(parse_post_date(col).isin(*listed), F.lit(False)))


def filter_day(df: DataFrame, day: str | _dt.date | None = None, col: str = "created_at") -> DataFrame:
    """Rows with ``day`` 00:00 UTC <= ts < next day 00:00 UTC; default yesterday."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else (day or yesterday_utc())
    start, end = utc_midnight(d), utc_midnight(d + _dt.timedelta(days=1))
    return df.where((F.col(col) >= start) & (F.col(col) < end))


def filter_topic(df: DataFrame, topic: int, col: str = "topic") -> DataFrame:
    return df.where(F.col(col) == F.lit(topic))


def standardize_posts(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Overwrite ``near``, ``date`` and ``feed`` with the file's country, day and feed."""
    p = F.col(path_col)
    return df.withColumns({"near": file_country(p), "date": file_day_text(p), "feed": file_feed(p)})


def filter_before(df: DataFrame, cutoff: str | _dt.datetime, col: str = "date") -> DataFrame:
    """Documents whose leading day at 00:00 UTC is strictly before ``cutoff``."""
    return df.where(day_midnight_before(leading_day(col), cutoff))


def point_is_valid(location: str = "location", count: str = "count", date: str = "date") -> Column:
    """A result point the dashboard can decode: location and count present and a
    real day, alone or followed by a ``T`` time part."""
    return (
        F.col(location).isNotNull()
        & F.col(count).isNotNull()
        & document_day(date).isNotNull()
        & has_whole_time(date)
    )


def validate_points(df: DataFrame) -> DataFrame:
    """Add ``is_valid`` instead of failing on undecodable documents."""
    return df.withColumn("is_valid", point_is_valid())


def restrict_to_manifest(df: DataFrame, manifest: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Rows whose file country equals a manifest country exactly."""
    countries = bounded_broadcast(manifest.select(F.col("country").alias("_manifest_country")).distinct())
    return (
        df.join(countries, file_country(path_col) == F.col("_manifest_country"), "left_semi")
    )
