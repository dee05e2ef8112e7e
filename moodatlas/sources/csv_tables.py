"""Write CSV tables for external tools and read them back with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodatlas.filesystem import escape_glob
from moodatlas.sources.partitioned import PartitionedTable

# Spark's defaults trim text, escape quotes with backslashes and end a record at any line break.
# With these options, all strings round-trip except empty ones, which are read back as null.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV table, quoting all fields so blank values don't produce blank lines."""
    df.write.options(**CSV_OPTIONS, quoteAll="true").csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files. Headers must match the column names and order of ``schema``."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(escape_glob(path))


def open_batch_table(
    spark: SparkSession, root: str, schema: StructType
) -> PartitionedTable:
    """Open the CSV table of daily post batches, partitioned by date and feed, sorted by country."""
    return PartitionedTable(
        spark,
        root,
        schema,
        partition_by=("batch_date", "feed"),
        sort_by=("country",),
        format="csv",
        options=CSV_OPTIONS,
    )
