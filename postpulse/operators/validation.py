"""Landing-row validation: the first failing rule becomes the row's reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.dates import is_valid_time, parse_post_date
from postpulse.functions.paths import strict_landing_path_ok


def landing_reason() -> Column:
    """``bad_file``, ``bad_date``, ``bad_time``, ``no_text`` or NULL."""
    tweet = F.col("tweet")
    return (
        F.when(~F.coalesce(strict_landing_path_ok("source_file", "feed"), F.lit(False)), F.lit("bad_file"))
        .when(parse_post_date("date").isNull(), F.lit("bad_date"))
        .when(~F.coalesce(is_valid_time("time"), F.lit(False)), F.lit("bad_time"))
        .when(tweet.isNull() | (tweet == F.lit("")), F.lit("no_text"))
    )


def landing_validation(landing: DataFrame) -> DataFrame:
    return landing.withColumn("reason", landing_reason())
