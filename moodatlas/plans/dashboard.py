"""Results API and dashboard jobs that process stored documents and recorded responses.

Document jobs read every view's collection with an explicit schema. They read from the ``store``
folder written by the publishing jobs if given, or else from the ``store_documents`` export table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.operators import clustering, payloads, series, trends
from moodatlas.operators.documents import (
    check_documents,
    get_latest_results,
    select_results,
    filter_valid_documents,
)
from moodatlas.plans.inputs import load_stored_documents
from moodatlas.sources.partitioned import PartitionedTable
from moodatlas.sources.tables import load_texts
from moodatlas.study import DEFAULT_CUTOFF, DEFAULT_STUDY, Study
from moodatlas.workspace import new_folder_path

# Days in the charted period with negative sentiment and at least five posts.
NEGATIVE_DAYS = "date BETWEEN DATE '2022-02-24' AND DATE '2022-03-20' AND count >= 5 AND sentiment < 0.5"


def query_results(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    view: str = "russia",
    condition: Column | str | None = NEGATIVE_DAYS,
) -> DataFrame:
    """Return the documents of a view that match ``condition``, or all of them if it is ``None``.

    The condition may reference ``location``, ``date``, ``sentiment`` and ``count``.
    """
    documents = check_documents(load_stored_documents(spark, data_dir, store))
    results = select_results(documents, view, condition)
    return results.select("doc_id", "location", "date", "sentiment", "count")


def validate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Validate stored documents against the dashboard's requirements and quarantine invalid ones.

    Valid documents are written to ``<output>/valid`` as a typed table. Invalid ones are written to
    ``<output>/broken`` with their raw date and validation error.
    """
    output = output or new_folder_path(spark, "validation")
    documents = load_stored_documents(spark, data_dir, store)
    valid = filter_valid_documents(documents)
    invalid = check_documents(documents).filter(F.col("error").isNotNull())
    valid_table = PartitionedTable(spark, f"{output}/valid", valid.schema, ("view",))
    invalid_table = PartitionedTable(
        spark, f"{output}/broken", invalid.schema, ("error",)
    )
    valid_table.overwrite(valid)
    invalid_table.overwrite(invalid)
    checked = valid_table.read().unionByName(
        invalid_table.read(), allowMissingColumns=True
    )
    return checked.select("doc_id", "view", "date", "error")


def serve_result_payloads(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Build the results API's JSON envelopes from all collections, one per view and location."""
    documents = load_stored_documents(spark, data_dir, store)
    return payloads.encode_series(filter_valid_documents(documents))


def serve_result_pages(
    spark: SparkSession, data_dir: str, *, store: str | None = None, page_size: int = 31
) -> DataFrame:
    """Build paginated JSON envelopes, to cap response size as a location's history grows."""
    documents = load_stored_documents(spark, data_dir, store)
    return payloads.encode_pages(filter_valid_documents(documents), page_size)


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the API's recorded JSON envelopes into typed result rows."""
    return payloads.decode_points(load_texts(spark, data_dir, "api_responses"))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the dashboard can load each recorded API response, with any failure reason."""
    return payloads.validate_responses(load_texts(spark, data_dir, "api_responses"))


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the dashboard's labelled time series points for each view and location."""
    documents = filter_valid_documents(load_stored_documents(spark, data_dir, store))
    return series.build_series_points(documents, cutoff, "doc_id").drop("count")


def selectable_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """List the dates available in the dashboard's cutoff date picker for each view."""
    return series.get_picker_dates(
        filter_valid_documents(load_stored_documents(spark, data_dir, store)), cutoff
    )


def chart_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the display name, date range and chart title of each view."""
    return series.build_chart_titles(
        filter_valid_documents(load_stored_documents(spark, data_dir, store)), cutoff
    )


def topic_sentiment_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    first: str = "ukraine",
    second: str = "russia",
) -> DataFrame:
    """Compare the sentiment on two topics for each location and day."""
    return trends.compute_view_gap(
        get_latest_results(load_stored_documents(spark, data_dir, store)), first, second
    )


def rolling_sentiment(
    spark: SparkSession, data_dir: str, *, store: str | None = None, days: int = 7
) -> DataFrame:
    """Compute each series' rolling mean weighted by post count, including days without results."""
    return trends.compute_rolling_mean(
        get_latest_results(load_stored_documents(spark, data_dir, store)), days
    )


def sentiment_shift_alerts(
    spark: SparkSession, data_dir: str, *, store: str | None = None, min_z: float = 3.0
) -> DataFrame:
    """Flag days when a location's sentiment is a z-score outlier against its previous two weeks."""
    return trends.detect_sentiment_shifts(
        get_latest_results(load_stored_documents(spark, data_dir, store)), min_z=min_z
    )


def cluster_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    n_blocs: int = 4,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Cluster locations by their overall and per-topic sentiment."""
    latest_results = get_latest_results(load_stored_documents(spark, data_dir, store))
    profiles = clustering.location_profiles(latest_results, study.views)
    return clustering.with_cluster(profiles, study.views, n_blocs)
