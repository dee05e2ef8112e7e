"""Read the collector's post CSV files, mapping columns to a declared schema by header name."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.functions.csv_text import field_value, split_fields
from moodatlas.functions.file_names import file_keys
from moodatlas.functions.numbers import parse_count, parse_id
from moodatlas.operators.execution import with_column_once
from moodatlas.sources.csv_records import MAX_WHOLE_FILE_BYTES, read_records
from moodatlas.sources.file_tree import FileTree
from moodatlas.study import Study
from moodatlas.workspace import materialize

# The columns of a collector file, in their usual order.
FILE_COLUMNS = (
    "id",
    "date",
    "time",
    "username",
    "name",
    "tweet",
    "language",
    "hashtags",
    "replies_count",
    "retweets_count",
    "likes_count",
    "link",
    "near",
)
# Parsers for the bigint columns. All other columns are strings.
_NUMBER_PARSERS = {
    "id": parse_id,
    "replies_count": parse_count,
    "retweets_count": parse_count,
    "likes_count": parse_count,
}
# Maps CSV column names to table column names where they differ.
_COLUMN_RENAMES = {
    "id": "post_id",
    "date": "post_date",
    "time": "post_time",
    "name": "author_name",
    "language": "lang",
}

HEADER = "header"
WRONG_WIDTH = "wrong_width"
BAD_ID = "bad_id"
GOOD = "good"


def day_folder_glob(day: date) -> str:
    """Return a glob matching each collector site's directory of country batches for ``day``."""
    return f"*/raw_tweets/{day.isoformat()}"


def select_batch_files(
    spark: SparkSession,
    root: str,
    study: Study,
    folders: str = "",
    names: str | None = None,
    **key_filters: str | date | None,
) -> FileTree:
    """Select the batch files under ``root`` whose keys, such as ``kind``, match ``key_filters``.

    ``None`` matches any value. If ``names`` is omitted, a glob is built from the filters so that
    other files are not indexed. Each record includes its file's keys, and the file's modification
    time as ``arrived_at``.
    """
    keys = file_keys(F.col("file_path"), study.feeds)
    condition = keys["batch_date"].isNotNull()
    for name, value in key_filters.items():
        if value is not None:
            condition &= keys[name] == value
    attributes = {**keys, "arrived_at": F.col("modified_at")}
    return FileTree(
        spark,
        root,
        folders,
        names or _build_name_glob(**key_filters),
        condition,
        attributes,
    )


def _build_name_glob(**keys: str | date | None) -> str:
    """Build a glob matching all file names with ``keys``. Special characters become ``*``."""
    feed, country, day = (
        re.sub("[^A-Za-z0-9 -]+", "*", str(keys.get(name) or "*"))
        for name in ("feed", "country", "batch_date")
    )
    return re.sub(r"\*+", "*", f"{feed}_{country}_*{day}_tweets.csv")


def list_batches(files: FileTree, study: Study) -> DataFrame:
    """List the keys of each ``select_batch_files`` file, even if empty, without opening it."""
    return files.paths().withColumns(file_keys(F.col("file_path"), study.feeds))


def select_day_files(spark: SparkSession, root: str, day: date, feed: str) -> FileTree:
    """The files directly in ``<site>/raw_tweets/<day>/<feed>/``. No other day is listed."""
    folders = f"{day_folder_glob(day)}/{feed}"
    is_direct_child = F.size(F.split("file_path", "/")) == len(folders.split("/")) + 1
    return FileTree(spark, root, folders=folders, condition=is_direct_child)


def checked_records(
    files: FileTree,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    *,
    mixed_line_ends: bool = False,
) -> DataFrame:
    """Parse each record in ``files`` into typed ``FILE_COLUMNS`` with a validation ``status``.

    The status is the first match among ``HEADER``, ``WRONG_WIDTH`` (field count differs from the
    header), ``BAD_ID`` (ID is present but not a valid bigint) and ``GOOD``. Each row also includes
    the file metadata columns, the raw ``record`` and the file's ``n_missing_columns``. See
    ``read_records`` for line ending handling.
    """
    records = read_records(
        files, FILE_COLUMNS, max_whole_file_bytes, mixed_line_ends=mixed_line_ends
    )
    raw_columns = {
        name: F.expr(f"get(fields, positions[{index}] - 1)")
        for index, name in enumerate(FILE_COLUMNS)
    }
    post_id = F.col("id")
    status = (
        F.when(F.col("is_header"), HEADER)
        .when(F.size("fields") != F.col("width"), WRONG_WIDTH)
        .when(post_id.isNotNull() & parse_id(post_id).isNull(), BAD_ID)
        .otherwise(GOOD)
    )
    n_present = F.size(F.array_remove("positions", 0))
    return (
        with_column_once(records, "fields", split_fields(F.col("record")))
        .withColumns(raw_columns)
        .withColumns({name: field_value(F.col(name)) for name in FILE_COLUMNS})
        .select(
            *files.file_columns,
            "record",
            status.alias("status"),
            (len(FILE_COLUMNS) - n_present).alias("n_missing_columns"),
            *map(_parse_column, FILE_COLUMNS),
        )
    )


def _parse_column(name: str) -> Column:
    parser = _NUMBER_PARSERS.get(name)
    return parser(F.col(name)).alias(name) if parser else F.col(name)


def materialize_checked_records(checked_df: DataFrame) -> DataFrame:
    """Materialize checked records for reuse, keeping the raw text only for invalid records."""
    raw_if_invalid = F.when(F.col("status").isin(WRONG_WIDTH, BAD_ID), F.col("record"))
    return materialize(
        checked_df.withColumn("record", raw_if_invalid), "checked-records"
    )


def get_valid_records(checked_df: DataFrame) -> DataFrame:
    """Return the valid records without the validation columns."""
    return checked_df.filter(F.col("status") == GOOD).drop(
        "record", "status", "n_missing_columns"
    )


def bad_records(checked_df: DataFrame) -> DataFrame:
    """Return the invalid records as raw text with a rejection ``reason``."""
    invalid_df = checked_df.filter(F.col("status").isin(WRONG_WIDTH, BAD_ID))
    return invalid_df.withColumnRenamed("status", "reason").drop(
        "n_missing_columns", *FILE_COLUMNS
    )


def get_valid_posts(checked_df: DataFrame) -> DataFrame:
    """Return the output of ``get_valid_records`` with columns renamed to match the post tables."""
    return get_valid_records(checked_df).withColumnsRenamed(_COLUMN_RENAMES)


def build_file_report(paths: DataFrame, checked_df: DataFrame) -> DataFrame:
    """Count missing columns and records by status for each ``file_path`` in ``paths``."""
    count_columns = {f"n_{status}": status for status in (GOOD, WRONG_WIDTH, BAD_ID)}
    file_stats = checked_df.groupBy("file_path").agg(
        F.max("n_missing_columns").alias("n_missing_columns"),
        *(
            F.count_if(F.col("status") == status).alias(name)
            for name, status in count_columns.items()
        ),
    )
    empty_file_defaults = {
        "n_missing_columns": len(FILE_COLUMNS),
        **dict.fromkeys(count_columns, 0),
    }
    return paths.join(file_stats, "file_path", "left").fillna(empty_file_defaults)
