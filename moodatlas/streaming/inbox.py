"""Streaming file source: an inbox directory that receives batches of Parquet files."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodatlas import filesystem


def read_inbox(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Read ``inbox_path`` as a Parquet stream with at most ``max_files`` files per micro-batch."""
    if filesystem.escape_glob(inbox_path) != inbox_path:
        # Spark's file source finds no files at such a path, and duplicates rows if it is escaped.
        raise ValueError(
            f"the path of an inbox cannot hold brackets or wildcards: {inbox_path}"
        )
    filesystem.make_folder(spark, inbox_path)
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # By default Spark skips files a week older than the newest. Raise the limit to keep late files.
    return reader.option("maxFileAge", "36500d").parquet(inbox_path)


def split_into_batches(
    df: DataFrame, arrival_column: str, n_batches: int
) -> Iterator[DataFrame]:
    """Split a stored table into consecutive, roughly equal batches by a non-null column."""
    percentiles = [index / n_batches for index in range(1, n_batches + 1)]
    # Collect the bounds as strings to avoid time zone conversion.
    quantiles = F.percentile_approx(arrival_column, percentiles, 100).cast(
        "array<string>"
    )
    bounds = (df.agg(quantiles).first()[0] or [])[:-1]
    remaining_df = df
    for bound in bounds:
        is_within_bound = F.col(arrival_column) <= F.lit(bound).cast(
            df.schema[arrival_column].dataType
        )
        yield remaining_df.filter(is_within_bound)
        remaining_df = df.filter(~is_within_bound)
    yield remaining_df
