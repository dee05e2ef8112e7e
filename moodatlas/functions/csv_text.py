"""Column expressions for splitting CSV text into records and fields.

Records end with a line feed, quoted fields may contain commas and line feeds, embedded quotes are
doubled, and backslashes are literal. The patterns use possessive quantifiers, so they run in linear
time and constant stack space on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = '"[^"]*+"?'
_RECORD = rf'(?:[^"\n]++|{_QUOTED})++'
_FIELD = rf',((?:[^",]++|{_QUOTED})*+)'


def split_records(text: Column) -> Column:
    """Split a file's contents into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)


def field_value(field: Column) -> Column:
    """Return the unquoted value of a field, or null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def count_quotes(line: Column) -> Column:
    """Count the double quotes in a line. An odd count opens or closes a quoted field."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
