"""Collection jobs: plan and run searches, and write the hits as daily batches.

The jobs that write batches process the full history by default. Given a ``run_date``, they read,
overwrite and return only the previous day, which is how a scheduler should run them. Every date
that a run reads is overwritten in all feeds, even if no rows remain for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas import schemas
from moodatlas.functions.predicates import is_within_day
from moodatlas.operators import batches, profiles, search
from moodatlas.sources.csv_tables import open_batch_table, read_csv, write_csv
from moodatlas.sources.link_table import LinkTable
from moodatlas.sources.partitioned import PartitionedTable
from moodatlas.sources.tables import load_table
from moodatlas.study import DEFAULT_RUN_DATE, DEFAULT_STUDY, Study, day_before
from moodatlas.workspace import new_folder_path

_HIT_COLUMNS = ("post_id", "feed", "keyword", "country", "city", "batch_date")


def _overwrite_date_partitions(
    files: PartitionedTable,
    output_df: DataFrame,
    source_df: DataFrame,
    run_date: date | None,
    sort_order: Sequence[Column] = (),
) -> None:
    """Overwrite the affected ``batch_date`` partitions with ``output_df``.

    Targets the day before ``run_date`` if given, otherwise every ``batch_date`` in ``source_df``.
    """
    if run_date:
        stale_partitions = files.partitions(batch_date=day_before(run_date))
    elif stale_partitions := files.partitions():
        stale_partitions = files.partitions(
            batch_date=set(batches.collect_batch_dates(source_df))
        )
    files.replace(output_df, stale_partitions, sort_order)


def build_country_manifest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the manifest of the countries that the collector searches.

    The city list is written to ``<output>/cities`` as the collector's input CSV, and
    ``<output>/manifest`` is built from that file to keep the two consistent.
    """
    output = output or new_folder_path(spark, "manifest")
    write_csv(load_table(spark, data_dir, "cities", check=True), f"{output}/cities")
    cities = read_csv(spark, f"{output}/cities", schemas.CITIES)
    write_csv(search.distinct_countries(cities), f"{output}/manifest")
    return read_csv(spark, f"{output}/manifest", schemas.COUNTRY_MANIFEST)


def search_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    start: int = 0,
    n_cities: int | None = search.LARGE_CITY_COUNT,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Plan one day's searches: every keyword in ``n_cities`` cities, from offset ``start``."""
    cities = search.slice_cities(load_table(spark, data_dir, "cities"), start, n_cities)
    return search.plan_searches(cities, run_date, study)


def search_posts(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return search hits from the archive for all cities, dates and keywords."""
    archive = load_table(spark, data_dir, "post_archive")
    cities = load_table(spark, data_dir, "cities")
    return search.find_keyword_hits(archive, cities, study).select(*_HIT_COLUMNS)


def search_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    start: int = 0,
    n_cities: int | None = search.LARGE_CITY_COUNT,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run only the searches that ``search_grid`` plans, scanning just that day's posts."""
    date_filter = is_within_day(F.col("created_at"), day_before(run_date))
    archive = load_table(spark, data_dir, "post_archive").filter(date_filter)
    cities = search.slice_cities(load_table(spark, data_dir, "cities"), start, n_cities)
    return search.find_keyword_hits(archive, cities, study).select(*_HIT_COLUMNS)


def keyword_yield(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report total and exclusive matches per keyword, to identify redundant searches."""
    archive = load_table(spark, data_dir, "post_archive")
    return search.compute_keyword_yield(
        archive, load_table(spark, data_dir, "cities"), study
    )


def collect_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the collector over the archive and write each feed's posts as daily batches.

    Batches go to ``<output>/batches`` and the countries searched to ``<output>/manifest``. Batches
    are fully overwritten, so rerunning an interrupted job neither loses nor duplicates posts.
    """
    output = output or new_folder_path(spark, "collection")
    archive = load_table(spark, data_dir, "post_archive", check=True)
    if run_date:
        archive = archive.filter(
            is_within_day(F.col("created_at"), day_before(run_date))
        )
    cities = load_table(spark, data_dir, "cities", check=True)
    table = open_batch_table(spark, f"{output}/batches", schemas.COUNTRY_BATCHES)
    searched_dates = archive.select(
        F.col("created_at").cast("date").alias("batch_date")
    )
    _overwrite_date_partitions(
        table, search.collect_batches(archive, cities, study), searched_dates, run_date
    )
    write_csv(
        search.distinct_countries(search.filter_named_cities(cities)),
        f"{output}/manifest",
    )
    stored_posts = batches.filter_by_run_date(table.read(), run_date)
    return stored_posts.select("feed", "post_id", "batch_date", "near", "tweet")


def write_country_batches(
    hits: DataFrame, path: str, run_date: date | None = None
) -> DataFrame:
    """Write the cleaned city hits as country batches, and return all batches under ``path``."""
    hits = batches.filter_by_run_date(hits, run_date)
    cleaned_hits = batches.clean_hits(hits).withColumn("posted_on", F.col("post_date"))
    table = open_batch_table(hits.sparkSession, path, schemas.COUNTRY_BATCHES)
    sort_order = [F.asc("country"), F.asc("city"), *batches.newest_first("posted_on")]
    _overwrite_date_partitions(
        table, batches.apply_batch_metadata(cleaned_hits), hits, run_date, sort_order
    )
    return table.read()


def prepare_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build daily country batches from raw city hits, deduplicating by link and removing ads.

    The batches go to ``<output>/batches`` as CSV, with each city's posts sorted newest first.
    """
    output = output or new_folder_path(spark, "prepared")
    hits = load_table(spark, data_dir, "city_posts", check=True)
    stored_posts = write_country_batches(hits, f"{output}/batches", run_date)
    return batches.filter_by_run_date(stored_posts, run_date).select(
        "ingest_seq",
        "feed",
        "city",
        "post_id",
        "post_date",
        "post_time",
        "tweet",
        "lang",
        "link",
        "near",
    )


def combine_by_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Export all countries' posts as one worldwide CSV batch per feed and day.

    Writes the batches to ``<output>/worldwide`` and returns their control totals.
    """
    output = output or new_folder_path(spark, "export")
    table = open_batch_table(spark, f"{output}/worldwide", schemas.COUNTRY_POSTS)
    posts = load_table(spark, data_dir, "country_posts", check=True)
    _overwrite_date_partitions(
        table, batches.filter_by_run_date(posts, run_date), posts, run_date
    )
    return profiles.export_totals(batches.filter_by_run_date(table.read(), run_date))


def merge_hits_by_link(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_feed: str = "russia",
) -> DataFrame:
    """Upsert hits by link, keeping each post's latest engagement across cities, feeds and days.

    The hits of ``first_feed`` are merged into ``<output>/links`` as one load, then all others.
    """
    hits = load_table(spark, data_dir, "city_posts", check=True)
    table = LinkTable(spark, output or new_folder_path(spark, "links"))
    table.merge(hits.filter(F.col("feed") == first_feed))
    table.merge(hits.filter(F.col("feed") != first_feed))
    return table.read()


def preview_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city batch newest first, with the columns used for manual inspection."""
    return batches.preview(load_table(spark, data_dir, "city_posts"))


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate links in each city batch to measure how much the searches overlap."""
    return batches.duplicate_counts(load_table(spark, data_dir, "city_posts"))
