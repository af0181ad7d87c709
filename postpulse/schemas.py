"""Declared schemas at the job boundaries."""

from __future__ import annotations

from pyspark.sql import types as T

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("replies_count", T.LongType()),
        T.StructField("retweets_count", T.LongType()),
        T.StructField("likes_count", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("near", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)
LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

GEO_POST_COLUMNS = (
    "id", "conversation_id", "created_at", "date", "time", "timezone", "user_id", "username",
    "name", "tweet", "language", "hashtags", "replies_count", "retweets_count", "likes_count",
    "link", "near", "fetched_at",
)

#: A post as a resumed collection stores it: where and when it was searched, then the post itself.
COLLECTED_POST_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("conversation_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("time", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("replies_count", T.LongType()),
        T.StructField("retweets_count", T.LongType()),
        T.StructField("likes_count", T.LongType()),
        T.StructField("near", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

DOC_COLUMNS = ("doc_id", "scope", "location", "date", "sentiment", "count", "run_id", "written_at")

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)
RESULT_COLUMNS = tuple(f.name for f in RESULT_SCHEMA.fields)
