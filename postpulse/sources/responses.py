"""The read API's JSON envelope: ``{"documentResponse": [point, ...]}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.sorting import global_rank


def export_response(docs: DataFrame) -> DataFrame:
    """One envelope per scope, points ordered by location, date, sentiment, count
    (NULLs first), NULL values as explicit null fields.

    A collection holds daily aggregates (locations x days), not posts, so one
    envelope per scope stays small however many posts were scored.
    """
    point = F.struct(
        F.col("location").cast("string").alias("location"),
        F.col("date").cast("string").alias("date"),
        F.col("sentiment").cast("double").alias("sentiment"),
        F.col("count").cast("bigint").alias("count"),
    )
    grouped = docs.groupBy("scope").agg(F.array_sort(F.collect_list(point)).alias("points"))
    return grouped.select(
        "scope",
        F.to_json(F.struct(F.col("points").alias("documentResponse")), {"ignoreNullFields": "false"}).alias("body"),
        F.size("points").cast("bigint").alias("n_points"),
    )


def _finite(value: str) -> Column:
    number = F.col(value).cast("double")
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def response_pages(docs: DataFrame, size: int = 100) -> DataFrame:
    """Each scope's documents by doc_id in envelopes of ``size``, with the key to go on from.

    ``scope, page, n_points, next_id, body``: pages count from 1, only a scope's last one
    may hold fewer documents, and ``next_id`` is NULL there. A reader asks for the documents
    after ``next_id``. Values that JSON can't hold are null. No task holds more than its
    own range of documents, however large a scope is.
    """
    point = F.struct(
        F.col("doc_id").alias("_id"), F.col("location").cast("string").alias("location"), F.col("date").cast("string").alias("date"),
        _finite("sentiment").alias("sentiment"), F.col("count").cast("bigint").alias("count"),
    ).alias("point")
    ranked = global_rank(docs.select("scope", "doc_id", point), [F.col("scope").asc(), F.col("doc_id").asc()])
    scopes = ranked.groupBy("scope").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    page = F.expr(f"cast((rank - first) div {int(size)} + 1 as int)")
    numbered = ranked.join(scopes.withColumnRenamed("scope", "_scope"), F.col("scope").eqNullSafe(F.col("_scope")))
    pages = numbered.groupBy("scope", page.alias("page")).agg(
        F.array_sort(F.collect_list("point")).alias("points"), F.max("rank").alias("to"), F.first("last").alias("last")
    )
    return pages.select(
        "scope",
        "page",
        F.size("points").cast("bigint").alias("n_points"),
        F.when(F.col("to") < F.col("last"), F.element_at("points", -1)["_id"]).alias("next_id"),
        F.to_json(F.struct(F.col("points").alias("documentResponse")), {"ignoreNullFields": "false"}).alias("body"),
    )


def parse_response(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Typed points from successful response bodies: ``response_id, pos,
    location, date, sentiment, count``.

    Each array element gives one row, whatever the others hold. A field of another
    JSON type than expected is NULL; ``count`` must be a JSON integer. A point that names a
    key twice has NULL fields. Bodies that are not one JSON object with a
    ``documentResponse`` array or have text after the object give no rows.
    """
    body = F.col(body_col)
    # The parser stops at the end of the first value. The body's own digest behind it is
    # found only when nothing else follows the body. Points stay text here, so one point
    # can't spoil the others and only a single one has to fit the size limit of a variant.
    end = F.md5(body)
    text = F.concat(F.lit("["), body, F.lit(',{"end":"'), end, F.lit('"}]'))
    parts = F.from_json(text, "array<struct<documentResponse: array<string>, end: string>>")
    parsed = responses.where(F.col("status") == 200).select("response_id", end.alias("end"), parts.alias("parts"))
    whole = parsed.where((F.size("parts") == 2) & (F.get("parts", F.lit(1))["end"] == F.col("end")))
    points = whole.select("response_id", F.posexplode(F.get("parts", F.lit(0))["documentResponse"]).alias("pos0", "text"))
    points = points.withColumn("p", F.try_parse_json("text"))
    return points.select(
        "response_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        _typed_field("location", "^STRING$", "string"),
        _typed_field("date", "^STRING$", "string"),
        _typed_field("sentiment", "^(BIGINT|DECIMAL|DOUBLE)", "double"),
        _typed_field("count", "^BIGINT$", "bigint"),
    )


def _typed_field(name: str, json_type: str, spark_type: str) -> Column:
    """A field of the point ``p`` when its JSON value has the wanted type, else NULL."""
    found = F.schema_of_variant(F.try_variant_get("p", f"$.{name}", "variant"))
    return F.when(found.rlike(json_type), F.try_variant_get("p", f"$.{name}", spark_type)).alias(name)
