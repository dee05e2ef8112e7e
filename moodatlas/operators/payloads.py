"""The results API's JSON envelope, ``{"documentResponse": [point, ...]}``, in both directions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.functions import json_values as js
from moodatlas.functions.dates import iso_midnight, leading_date
from moodatlas.operators.execution import with_column_once
from moodatlas.operators.ranking import with_position
from moodatlas.operators.series import SERIES_KEY
from moodatlas.session import temporary_settings

ENVELOPE = "documentResponse"
HTTP_OK = 200
# Parsed JSON is at most eight times the size of its text, so this always fits in a variant.
MAX_SAFE_PAYLOAD_BYTES = 16 << 20

# JSON allows duplicate keys, and clients use the last value.
_PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _encode(documents: DataFrame, *keys: str) -> DataFrame:
    sorted_docs = F.sort_array(
        F.collect_list(F.struct("date", "doc_id", "sentiment", "count"))
    )
    points = F.transform(
        "documents",
        lambda document: F.struct(
            F.col("location"),
            iso_midnight(document["date"]).alias("date"),
            document["sentiment"].alias("sentiment"),
            document["count"].alias("count"),
        ),
    )
    payload = F.to_json(F.struct(points.alias(ENVELOPE)), {"ignoreNullFields": "false"})
    return (
        documents.groupBy(*keys)
        .agg(F.count("*").alias("n_points"), sorted_docs.alias("documents"))
        .select(*keys, "n_points", payload.alias("payload"))
    )


def encode_series(documents: DataFrame) -> DataFrame:
    """Build one envelope per view and location, with documents sorted by date, then ``doc_id``.

    An envelope is a single value with one point per day and rerun. If that is too large for one
    response, use ``encode_pages``.
    """
    return _encode(documents, *SERIES_KEY)


def encode_pages(documents: DataFrame, page_size: int) -> DataFrame:
    """Encode series of any size like ``encode_series``, in pages of up to ``page_size`` points."""
    numbered = with_position(documents, SERIES_KEY, [F.asc("date"), F.asc("doc_id")])
    paged = numbered.withColumn("page", F.ceil(F.col("position") / page_size))
    return _encode(paged, *SERIES_KEY, "page")


def _parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add ``json`` and its ``points``, both null unless the response succeeded with valid JSON.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array with its own hash appended as a sentinel: the hash is the second element
    only if the payload was exactly one value.

    Spark cannot hold a parsed value over 128 MiB and reports it as malformed JSON. An unparseable
    payload that is large enough to have hit this limit therefore fails the job.
    """
    payload = F.when(F.col("http_status") == HTTP_OK, F.col("payload"))
    sentinel = F.xxhash64(payload)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), payload, F.format_string(",%d]", sentinel))
    )
    is_oversized = F.octet_length(payload) > MAX_SAFE_PAYLOAD_BYTES
    error_msg = F.format_string(
        "response %d is broken or too large to parse", "response_id"
    )
    wrapped = F.coalesce(
        wrapped, F.when(is_oversized, F.raise_error(error_msg)).cast("variant")
    )
    with temporary_settings(responses.sparkSession, _PARSER_SETTINGS):
        parsed = with_column_once(responses, "sealed", wrapped)
    is_single_value = F.try_variant_get("sealed", "$[1]", "bigint") == sentinel
    json = F.when(is_single_value, F.try_variant_get("sealed", "$[0]", "variant"))
    points = js.as_array(js.member(F.col("json"), ENVELOPE))
    return with_column_once(parsed.withColumn("json", json), "points", points)


def _point_fields(point: Column) -> dict[str, Column]:
    return {
        "location": js.as_string(js.member(point, "location")),
        "date": leading_date(js.as_string(js.member(point, "date"))),
        "sentiment": js.as_number(js.member(point, "sentiment")),
        "count": js.as_integer(js.member(point, "count")),
    }


def decode_points(responses: DataFrame) -> DataFrame:
    """Return one typed row per point of each parseable response. Mistyped fields become null."""
    points = _parse_envelopes(responses).select(
        "response_id", "view_name", F.posexplode("points").alias("index", "point")
    )
    return points.select(
        "response_id",
        (F.col("index") + 1).alias("position"),
        F.col("view_name").alias("view"),
        *(value.alias(name) for name, value in _point_fields(F.col("point")).items()),
    )


def _is_invalid_point(point: Column) -> Column:
    is_null = {name: value.isNull() for name, value in _point_fields(point).items()}
    has_sentiment = ~js.is_absent_or_null(js.member(point, "sentiment"))
    missing_required = is_null["location"] | is_null["date"] | is_null["count"]
    return missing_required | (has_sentiment & is_null["sentiment"])


def validate_responses(responses: DataFrame) -> DataFrame:
    """Label each response with ``ok`` or the first reason the dashboard could not load it."""
    counted = _parse_envelopes(responses).withColumns(
        {
            "n_points": F.array_size("points"),
            "n_bad_points": F.array_size(F.filter("points", _is_invalid_point)),
        }
    )
    verdict = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(F.col("json").isNull(), "bad_json")
        .when(F.col("n_points").isNull(), "no_envelope")
        .when(F.col("n_bad_points") > 0, "bad_point")
        .otherwise("ok")
    )
    return counted.select(
        "response_id", verdict.alias("verdict"), "n_points", "n_bad_points"
    )
