"""Validate and filter raw documents from a result store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.functions.dates import leading_date
from moodatlas.operators.execution import with_column_once


def check_documents(documents: DataFrame) -> DataFrame:
    """Map raw documents to the result schema and add the first dashboard-breaking ``error``.

    The raw ``doc_date`` is kept alongside the parsed ``date``. A null sentiment is valid.
    """
    error = (
        F.when(F.col("location").isNull(), "missing_location")
        .when(F.col("doc_date").isNull(), "missing_date")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("count").isNull(), "missing_count")
    )
    parsed = with_column_once(documents, "date", leading_date(F.col("doc_date")))
    return parsed.select(
        "doc_id",
        F.col("view_name").alias("view"),
        "location",
        "doc_date",
        "date",
        "sentiment",
        F.col("post_count").alias("count"),
    ).withColumn("error", error)


def filter_valid_documents(documents: DataFrame) -> DataFrame:
    """Return the valid documents in the result schema, with their ``doc_id``."""
    return (
        check_documents(documents)
        .filter(F.col("error").isNull())
        .drop("doc_date", "error")
    )


def get_latest_results(documents: DataFrame) -> DataFrame:
    """Return the latest valid document for each view, location and date."""
    return (
        filter_valid_documents(documents)
        .groupBy("view", "location", "date")
        .agg(*(F.max_by(name, "doc_id").alias(name) for name in ("sentiment", "count")))
    )


def select_results(
    results: DataFrame, view: str, condition: Column | str | None
) -> DataFrame:
    """Return the results for one view, filtered by ``condition`` if given."""
    view_results = results.filter(F.col("view") == view)
    return view_results if condition is None else view_results.filter(condition)
