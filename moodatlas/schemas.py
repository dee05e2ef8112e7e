"""Schemas for every table read from or written to storage."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
UTC_TIMESTAMP_NTZ = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def validate_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise ``SchemaMismatchError`` if an expected column is missing or has the wrong type.

    Extra columns are allowed and column order is ignored.
    """
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} "
        f"but is {actual_types.get(column.name, 'missing')}"
        for column in expected
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")


_POST_COLUMNS = {
    "username": STRING,
    "author_name": STRING,
    "tweet": STRING,
    "lang": STRING,
    "hashtags": STRING,
    "replies_count": BIGINT,
    "retweets_count": BIGINT,
    "likes_count": BIGINT,
    "link": STRING,
}
_HIT_COLUMNS = {
    "post_id": BIGINT,
    "post_date": STRING,
    "post_time": STRING,
    **_POST_COLUMNS,
    "near": STRING,
}

COUNTRY_POSTS = build_schema(
    **_HIT_COLUMNS,
    feed=STRING,
    country=STRING,
    batch_date=DATE,
    arrived_at=UTC_TIMESTAMP_NTZ,
)
CITY_POSTS = build_schema(
    ingest_seq=BIGINT,
    feed=STRING,
    country=STRING,
    city=STRING,
    batch_date=DATE,
    **_HIT_COLUMNS,
)
# Country batches are merged from city search results and retain all of their columns.
COUNTRY_BATCHES = CITY_POSTS
POST_ARCHIVE = build_schema(
    post_id=BIGINT, created_at=UTC_TIMESTAMP_NTZ, city_id=BIGINT, **_POST_COLUMNS
)
RAW_FILES = build_schema(
    file_path=STRING, modified_at=UTC_TIMESTAMP_NTZ, file_text=STRING
)
ANNOTATIONS = ArrayType(build_schema(metadata=MapType(STRING, STRING)))
MODEL_ANNOTATIONS = build_schema(post_id=BIGINT, annotations=ANNOTATIONS)
LABELED_POSTS = build_schema(
    label_id=BIGINT, tweet=STRING, label=STRING, holdout=BOOLEAN
)
STORE_DOCUMENTS = build_schema(
    doc_id=BIGINT,
    view_name=STRING,
    location=STRING,
    doc_date=STRING,
    sentiment=DOUBLE,
    post_count=BIGINT,
)
API_RESPONSES = build_schema(
    response_id=BIGINT,
    view_name=STRING,
    fetched_at=UTC_TIMESTAMP_NTZ,
    http_status=INT,
    payload=STRING,
)
CITIES = build_schema(
    city_id=BIGINT,
    city_rank=BIGINT,
    city_ascii=STRING,
    country=STRING,
    population=BIGINT,
)
COUNTRY_MANIFEST = build_schema(country=STRING)
LEXICON = build_schema(term=STRING, polarity=INT)
STOP_WORDS = build_schema(word=STRING)
MODEL_FILES = build_schema(file_name=STRING, content_base64=STRING)

INPUT_TABLES = {
    "country_posts": COUNTRY_POSTS,
    "city_posts": CITY_POSTS,
    "post_archive": POST_ARCHIVE,
    "raw_files": RAW_FILES,
    "model_annotations": MODEL_ANNOTATIONS,
    "labeled_posts": LABELED_POSTS,
    "store_documents": STORE_DOCUMENTS,
    "api_responses": API_RESPONSES,
    "cities": CITIES,
    "country_manifest": COUNTRY_MANIFEST,
    "lexicon": LEXICON,
    "stop_words": STOP_WORDS,
    "model_files": MODEL_FILES,
}

_POINT_COLUMNS = {
    "location": STRING,
    "date": DATE,
    "sentiment": DOUBLE,
    "count": BIGINT,
}

RESULT_POINTS = build_schema(**_POINT_COLUMNS)
RUN_POINTS = build_schema(**_POINT_COLUMNS, run_no=INT)
RESULTS = build_schema(view=STRING, **_POINT_COLUMNS)
BATCH_RESULTS = build_schema(batch_date=DATE, view=STRING, **_POINT_COLUMNS)
SCORED_POSTS = build_schema(
    post_id=BIGINT, location=STRING, date=DATE, topic=INT, sentiment=DOUBLE
)
