"""Build the dashboard's time series: one per view and location, up to a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodatlas.functions.dates import date_label
from moodatlas.functions.topics import view_name, view_title
from moodatlas.operators.ranking import with_position

SERIES_KEY = ("view", "location")


def is_within_cutoff(cutoff: date) -> Column:
    """Return whether a result's ``date`` is on or before the cutoff."""
    return F.col("date") <= cutoff


def plotted_sentiment() -> Column:
    """Return the sentiment to plot, defaulting to zero for a day with no score."""
    return F.coalesce("sentiment", F.lit(0.0))


def build_series_points(
    results: DataFrame, cutoff: date, *tie_breakers: str
) -> DataFrame:
    """Return all series points, with a ``label`` and a ``position`` by date, then ``tie_breakers``.

    A location whose results are all after the cutoff stays in the legend. It gets one placeholder
    row with position 0 and null values.
    """
    order = [F.asc(name) for name in ("date", *tie_breakers)]
    is_visible = is_within_cutoff(cutoff)
    position = F.col("position")
    values = {
        "date": F.col("date"),
        "label": date_label(F.col("date")),
        "sentiment": plotted_sentiment(),
        "count": F.col("count"),
    }
    numbered = with_position(
        results.filter(F.col("date").isNotNull()), SERIES_KEY, order
    )
    return numbered.filter(is_visible | (position == 1)).select(
        *SERIES_KEY,
        F.when(is_visible, position).otherwise(0).cast("int").alias("position"),
        *(F.when(is_visible, value).alias(name) for name, value in values.items()),
    )


def build_nested_series(latest_results: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per series with a date-sorted array of ``points``, which may be empty.

    ``latest_results`` has one row per view, location and date, so the array size is bounded by the
    number of days.
    """
    point = F.struct(
        "date",
        date_label(F.col("date")).alias("label"),
        plotted_sentiment().alias("sentiment"),
    )
    points = F.sort_array(F.collect_list(F.when(is_within_cutoff(cutoff), point)))
    return latest_results.groupBy(*SERIES_KEY).agg(points.alias("points"))


def get_axis_dates(results: DataFrame, cutoff: date) -> DataFrame:
    """Return the distinct dates on each view's axis."""
    return results.filter(is_within_cutoff(cutoff)).select("view", "date").distinct()


def get_picker_dates(results: DataFrame, cutoff: date) -> DataFrame:
    """Return the selectable cutoffs: all axis dates except the first, which would plot no line."""
    position = F.row_number().over(Window.partitionBy("view").orderBy("date")) - 1
    return (
        get_axis_dates(results, cutoff)
        .withColumns({"position": position, "label": date_label(F.col("date"))})
        .filter(F.col("position") > 0)
    )


def build_chart_titles(results: DataFrame, cutoff: date) -> DataFrame:
    """Return each view's name, its picker date range and a title that includes this range."""
    view = F.col("view")
    first = F.min("date")
    last = F.max("date")
    title = F.format_string(
        "%s (%s to %s)", view_title(view), date_label(first), date_label(last)
    )
    return (
        get_picker_dates(results, cutoff)
        .groupBy(view)
        .agg(
            view_name(view).alias("name"),
            first.alias("first_date"),
            last.alias("last_date"),
            title.alias("title"),
        )
    )
