"""Read records from CSV files with differing schemas, using each file's own header.

Spark's CSV reader applies one header to all files, does not expose a record's field count, and
reads a file with quoted line breaks in a single task. Reading the raw content avoids these limits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.functions.csv_text import (
    count_quotes,
    field_value,
    split_fields,
    split_records,
    strip_carriage_return,
)
from moodatlas.operators.execution import input_bytes, with_column_once
from moodatlas.operators.lookups import lookup_side
from moodatlas.sources.file_tree import FileTree
from moodatlas.workspace import materialize

MAX_WHOLE_FILE_BYTES = 32 << 20
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_records(
    files: FileTree,
    columns: Sequence[str],
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    *,
    mixed_line_ends: bool = False,
) -> DataFrame:
    """Return one row per CSV record, including headers.

    Each row has the file metadata columns, ``record``, ``is_header``, the header's field count
    (``width``) and the 1-based ``positions`` of ``columns`` in the header (0 if missing).

    CRLF is treated as a line ending if the file's header uses it or ``mixed_line_ends`` is set.
    Otherwise, a trailing carriage return is kept as part of the last field.

    Files of up to ``max_whole_file_bytes`` are parsed in the task that reads them, without a
    shuffle. Larger files are read in parallel blocks, so no file has to fit in a single task.
    """
    is_small = F.col("file_size") <= max_whole_file_bytes
    whole_files = files.whole_files()
    records = _parse_whole_files(
        whole_files.filter(is_small), files.file_columns, columns
    )
    large_files = whole_files.filter(~is_small).select("uri", *files.file_columns)
    if input_bytes(whole_files) > max_whole_file_bytes and not large_files.isEmpty():
        lines = files.lines().filter(~is_small)
        records = records.unionByName(_parse_line_blocks(lines, large_files, columns))
    record = F.col("record")
    is_crlf = F.col("is_crlf") | F.lit(mixed_line_ends)
    return (
        records.filter(~(is_crlf & (record == "\r")))
        .withColumn(
            "record", F.when(is_crlf, strip_carriage_return(record)).otherwise(record)
        )
        .drop("is_crlf")
    )


def _with_header_layout(
    df: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    header_names = F.col("_names")
    positions = F.transform(
        F.lit(list(columns)), lambda name: F.array_position(header_names, name)
    )
    return (
        df.withColumn(
            "_names",
            F.transform(split_fields(strip_carriage_return(header)), field_value),
        )
        .withColumn("is_crlf", header.endswith("\r"))
        .withColumns(
            {"width": F.size(header_names), "positions": positions.cast("array<int>")}
        )
        .drop("_names")
    )


def _parse_whole_files(
    files: DataFrame, file_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    text = F.ltrim(F.col("value"), F.lit(f"{_BYTE_ORDER_MARK}\r\n"))
    parsed_files = with_column_once(files, "records", split_records(text))
    indexed_records = F.posexplode("records").alias("index", "record")
    return (
        _with_header_layout(parsed_files, F.get("records", 0), columns)
        .select(*file_columns, "is_crlf", "width", "positions", indexed_records)
        .withColumn("is_header", F.col("index") == 0)
        .drop("index")
    )


def _parse_line_blocks(
    lines: DataFrame, files: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Index the lines within each block and reassemble multiline records."""
    # Materialize the file list, or Spark propagates its filename filter through the joins and
    # evaluates it on every line.
    files = materialize(files, "large-files")
    numbered_lines = lines.withColumn("line_no", F.monotonically_increasing_id())
    indexed_lines = _with_record_index(
        numbered_lines.join(lookup_side(files.select("uri")), "uri")
    )
    is_complete_record = F.col("starts_record") & (F.col("quotes") % 2 == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "value")))
    records = (
        indexed_lines.filter(~is_complete_record)
        .groupBy("uri", "index")
        .agg(F.array_join(sorted_lines["value"], "\n").alias("record"))
        .union(indexed_lines.filter(is_complete_record).select("uri", "index", "value"))
        .filter(F.col("record") != "")
    )
    headers = (
        records.filter(F.col("record") != "\r")
        .groupBy("uri")
        .agg(
            F.min("index").alias("header_index"),
            F.min_by("record", "index").alias("header"),
        )
    )
    layouts = _with_header_layout(files.join(headers, "uri"), F.col("header"), columns)
    return (
        records.join(lookup_side(materialize(layouts.drop("header"), "layouts")), "uri")
        .withColumn("is_header", F.col("index") == F.col("header_index"))
        .drop("uri", "index", "header_index")
    )


def _with_record_index(lines: DataFrame) -> DataFrame:
    """Add a ``starts_record`` flag and the record's ``index`` within its file to each line.

    A line starts a record if an even number of quotes precedes it in the file. Record starts are
    counted twice per block, assuming it begins outside and inside a quoted field. A running sum
    of quote counts over the file's few blocks then determines which count applies.
    """
    block_keys = ["uri", "block"]
    quotes = F.col("quotes")
    is_even = F.col("is_even")
    line_window = Window.partitionBy(*block_keys).orderBy("line_no")
    lines_with_counts = materialize(
        lines.withColumn("quotes", count_quotes(F.col("value")))
        .withColumn("is_even", (F.sum(quotes).over(line_window) - quotes) % 2 == 0)
        .withColumns(
            {
                "starts_if_outside": F.count_if(is_even).over(line_window),
                "starts_if_inside": F.count_if(~is_even).over(line_window),
            }
        ),
        "lines",
    )

    n_starts = F.when(F.col("begins_outside"), F.col("starts_if_outside")).otherwise(
        F.col("starts_if_inside")
    )
    block_window = Window.partitionBy("uri").orderBy("block")
    blocks = (
        lines_with_counts.groupBy(*block_keys)
        .agg(
            F.sum(quotes).alias("quotes"),
            F.max("starts_if_outside").alias("starts_if_outside"),
            F.max("starts_if_inside").alias("starts_if_inside"),
        )
        .withColumn(
            "begins_outside", (F.sum(quotes).over(block_window) - quotes) % 2 == 0
        )
        .withColumn("starts_before", F.sum(n_starts).over(block_window) - n_starts)
        .select(*block_keys, "begins_outside", "starts_before")
    )
    return lines_with_counts.join(
        lookup_side(materialize(blocks, "blocks")), block_keys
    ).withColumns(
        {
            "index": F.col("starts_before") + n_starts,
            "starts_record": is_even == F.col("begins_outside"),
        }
    )
