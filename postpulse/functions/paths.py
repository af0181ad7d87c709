"""Fields encoded in landing-file paths.

A landing file is ``raw_tweets/<day>/<feed>/<feed>_<country>_<day>_tweets.csv``.
The country is the file-name text after the feed prefix and before the
``_<day>_tweets.csv`` suffix, taken exactly as named.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.dates import parse_post_date

LANDING_PATH_PATTERN = r"(?:^|/)raw_tweets/([^/]*)/([^/]*)/([^/]*)$"
COUNTRY_IN_NAME_PATTERN = r"^[^_]*_(.*)_[^_]*_tweets\.csv$"
# Both days real-looking, feed folder and file prefix equal and a known feed.
STRICT_LANDING_PATTERN = (
    r"^raw_tweets/([0-9]{4}-[0-9]{2}-[0-9]{2})/(ukraine|russia)/"
    r"(ukraine|russia)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})_tweets\.csv\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_day_text(path: Column | str) -> Column:
    """The folder day of a landing path, as text."""
    return F.regexp_extract(_col(path), LANDING_PATH_PATTERN, 1)


def file_day(path: Column | str) -> Column:
    """The folder day of a landing path as a DATE (NULL when malformed)."""
    return parse_post_date(file_day_text(path))


def file_feed(path: Column | str) -> Column:
    """The feed folder of a landing path."""
    return F.regexp_extract(_col(path), LANDING_PATH_PATTERN, 2)


def file_name(path: Column | str) -> Column:
    return F.regexp_extract(_col(path), LANDING_PATH_PATTERN, 3)


def file_country(path: Column | str) -> Column:
    """The country named in a landing file name, exactly as written."""
    return F.regexp_extract(file_name(path), COUNTRY_IN_NAME_PATTERN, 1)


def with_file_fields(df, path_col: str = "source_file"):
    """Add ``file_day`` (DATE), ``file_feed`` and ``file_country`` from a path."""
    p = F.col(path_col)
    return df.withColumns(
        {"file_day": file_day(p), "file_feed": file_feed(p), "file_country": file_country(p)}
    )


def strict_landing_path_ok(path: Column | str, feed: Column | str) -> Column:
    """True when the path has the landing layout with equal days and both feed
    parts equal to ``feed``."""
    p = _col(path)
    f = _col(feed)

    def g(i: int) -> Column:
        return F.regexp_extract(p, STRICT_LANDING_PATTERN, i)

    return (
        p.rlike(STRICT_LANDING_PATTERN)
        & (g(1) == g(5))
        & (g(2) == f)
        & (g(3) == f)
    )
