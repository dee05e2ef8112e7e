"""Jobs that catalog, validate, merge and ingest the collector's files.

Jobs that read files take the input folder as ``files``. If it is omitted, they first restore a
folder from the ``raw_files`` table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodatlas import schemas
from moodatlas.functions.file_names import CITY_FILE, COUNTRY_FILE, file_keys
from moodatlas.operators import profiles
from moodatlas.operators.batches import filter_by_run_date, apply_batch_metadata
from moodatlas.operators.cleaning import in_included_batch
from moodatlas.operators.lookups import lookup_side
from moodatlas.plans.collection import write_country_batches
from moodatlas.plans.inputs import resolve_collector_folder
from moodatlas.schemas import DATE, STRING, build_schema
from moodatlas.sources import post_files
from moodatlas.sources.csv_tables import open_batch_table, read_csv
from moodatlas.sources.file_tree import FileTree, file_modification_time
from moodatlas.sources.partitioned import PartitionedTable
from moodatlas.sources.post_files import (
    bad_records,
    checked_records,
    get_valid_posts,
    get_valid_records,
)
from moodatlas.sources.tables import load_table
from moodatlas.study import DEFAULT_RUN_DATE, DEFAULT_STUDY, Study, day_before
from moodatlas.workspace import new_folder_path, scratch_scope

_LANDING_UNIT = ("batch_date", "country")
_BAD_RECORDS = build_schema(file_path=STRING, record=STRING, reason=STRING)
_BAD_BATCH_RECORDS = build_schema(
    file_path=STRING, record=STRING, reason=STRING, country=STRING, batch_date=DATE
)


def _open_daily_table(
    spark: SparkSession, path: str, schema: StructType
) -> PartitionedTable:
    # Sort by country within each day. Partitioning by country would mostly produce small files.
    return PartitionedTable(
        spark, path, schema, partition_by=("batch_date",), sort_by=("country",)
    )


def _land_posts(
    posts: DataFrame, source: DataFrame, path: str, day: date | None
) -> DataFrame:
    """Overwrite the (batch_date, country) groups present in ``source`` with ``posts``.

    Return the whole table, or only the partition for ``day`` if given.
    """
    raw_table = _open_daily_table(posts.sparkSession, path, schemas.COUNTRY_POSTS)
    raw_table.replace_groups(posts, source.select(*_LANDING_UNIT))
    return raw_table.read(None if day is None else [(day,)])


def country_files(
    spark: SparkSession, root: str, day: date | None, study: Study
) -> FileTree:
    """Select country files under ``root``, limited to each site's folder for ``day`` if given."""
    folders = post_files.day_folder_glob(day) if day else ""
    return post_files.select_batch_files(
        spark, root, study, folders, kind=COUNTRY_FILE, batch_date=day
    )


def land_whole_day(tree: FileTree, day: date, output: str) -> DataFrame:
    """Ingest ``tree``, overwriting the whole partition for ``day``, and return that day's posts.

    The output tables are the same as in ``land_raw_files``.
    """
    raw_table = _open_daily_table(
        tree.spark, f"{output}/country_posts.parquet", schemas.COUNTRY_POSTS
    )
    quarantine = _open_daily_table(
        tree.spark, f"{output}/quarantine", _BAD_BATCH_RECORDS
    )
    with scratch_scope(tree.spark):
        checked = post_files.materialize_checked_records(
            checked_records(tree, mixed_line_ends=True)
        )
        quarantine.replace(bad_records(checked), [(day,)])
        raw_table.replace(get_valid_posts(checked), [(day,)])
    return raw_table.read([(day,)])


def parse_file_keys(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Parse the feed, country, city and batch date from the collector's file names."""
    paths = load_table(spark, data_dir, "raw_files").select("file_path")
    return paths.withColumns(file_keys(F.col("file_path"), study.feeds))


def batch_audit(
    spark: SparkSession, data_dir: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the usable country files and list those that fall on an excluded date."""
    return profiles.audit_files(parse_file_keys(spark, data_dir, study=study), study)


def read_post_files(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Read the valid records of all CSV files into one typed table, regardless of column layout."""
    return get_valid_records(
        checked_records(
            FileTree(spark, resolve_collector_folder(spark, data_dir, files))
        )
    )


def read_day_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    feed: str = "russia",
) -> DataFrame:
    """Read one feed's folders for the day before ``run_date``, without scanning other folders."""
    root = resolve_collector_folder(spark, data_dir, files)
    tree = post_files.select_day_files(spark, root, day_before(run_date), feed)
    records = get_valid_records(checked_records(tree))
    return records.select("file_path", "id", "date", "tweet", "language", "near")


def validate_post_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Validate every CSV file's header and records, and quarantine invalid records.

    Invalid records are written to ``<output>/bad_records`` with their file path and failure reason.
    """
    output = output or new_folder_path(spark, "validation")
    tree = FileTree(spark, resolve_collector_folder(spark, data_dir, files))
    checked = post_files.materialize_checked_records(
        checked_records(tree).drop(*post_files.FILE_COLUMNS)
    )
    quarantine = PartitionedTable(
        spark, f"{output}/bad_records", _BAD_RECORDS, ("reason",)
    )
    quarantine.overwrite(bad_records(checked))
    if files is not None:
        return post_files.build_file_report(tree.paths(), checked)
    restored_paths = load_table(spark, data_dir, "raw_files").select("file_path")
    return post_files.build_file_report(
        restored_paths.filter(F.col("file_path").endswith(".csv")), checked
    )


def combine_city_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
    feed: str | None = None,
    country: str | None = None,
    folders: str = "",
    run_date: date | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Merge each country's city files into one batch per feed and day, in ``<output>/batches``.

    ``feed`` and ``country`` limit which batches are read and overwritten, and ``run_date`` limits
    them to the previous day. ``folders`` is a glob, such as ``*/cities``, that limits which folders
    are listed. The merged files do not match the city file naming pattern, so a rerun never reads
    them as input, regardless of where ``output`` is.
    """
    output = output or new_folder_path(spark, "combined")
    root = resolve_collector_folder(spark, data_dir, files)
    day = day_before(run_date) if run_date else None
    tree = post_files.select_batch_files(
        spark,
        root,
        study,
        folders,
        kind=CITY_FILE,
        feed=feed,
        country=country,
        batch_date=day,
    )
    posts = apply_batch_metadata(get_valid_posts(checked_records(tree))).withColumn(
        "ingest_seq", F.lit(None).cast("bigint")
    )
    batch_table = open_batch_table(spark, f"{output}/batches", schemas.COUNTRY_BATCHES)
    batch_keys = post_files.list_batches(tree, study)
    batch_table.replace_groups(
        posts, batch_keys.select("batch_date", "feed", "country")
    )
    return filter_by_run_date(batch_table.read(), run_date).select(
        "feed",
        "near",
        F.col("batch_date").alias("date"),
        F.col("post_id").alias("id"),
        F.col("post_time").alias("time"),
        "tweet",
        F.col("lang").alias("language"),
    )


def land_raw_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output: str | None = None,
    run_date: date | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Ingest the country files of all feeds and sites into one Parquet table and return its totals.

    Valid records are written to ``<output>/country_posts.parquet``, which other jobs can take as
    input, and invalid ones to ``<output>/quarantine``. In both tables, a run overwrites only the
    (batch_date, country) groups that have an input file, even an empty one. With ``run_date``, it
    lists, ingests and aggregates only the previous day, from each site's folder for that day.
    """
    output = output or new_folder_path(spark, "landing")
    root = resolve_collector_folder(spark, data_dir, files)
    day = day_before(run_date) if run_date else None
    tree = country_files(spark, root, day, study)
    batch_keys = post_files.list_batches(tree, study).filter(in_included_batch(study))
    quarantine = _open_daily_table(spark, f"{output}/quarantine", _BAD_BATCH_RECORDS)
    with scratch_scope(spark):
        checked = post_files.materialize_checked_records(
            checked_records(tree).filter(in_included_batch(study))
        )
        quarantine.replace_groups(
            bad_records(checked), batch_keys.select(*_LANDING_UNIT)
        )
        landed = _land_posts(
            get_valid_posts(checked), batch_keys, f"{output}/country_posts.parquet", day
        )
    return profiles.landed_totals(landed, study)


def land_country_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: str | None = None,
    output: str | None = None,
    run_date: date | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Ingest the CSV batches written by this library's collection and merge jobs.

    ``batches`` is the input folder; if omitted, batches are first built from ``city_posts``. The
    output, the returned totals and ``run_date`` are the same as in ``land_raw_files``.
    """
    output = output or new_folder_path(spark, "landing")
    if batches is None:
        city_posts = load_table(spark, data_dir, "city_posts", check=True)
        batch_posts = write_country_batches(
            city_posts, new_folder_path(spark, "batches")
        )
    else:
        batch_posts = read_csv(spark, batches, schemas.COUNTRY_BATCHES)
    day = day_before(run_date) if run_date else None
    timestamped_posts = filter_by_run_date(batch_posts, run_date).withColumn(
        "arrived_at", file_modification_time()
    )
    posts = timestamped_posts.filter(in_included_batch(study))
    landed = _land_posts(posts, posts, f"{output}/country_posts.parquet", day)
    return profiles.landed_totals(landed, study)


def land_manifest_countries(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Ingest raw posts for the countries in the collector's manifest into ``<output>/raw``.

    A run overwrites only the (batch_date, country) groups that it ingests. With ``run_date``, it
    ingests and returns only the previous day.
    """
    output = output or new_folder_path(spark, "landing")
    manifest = lookup_side(load_table(spark, data_dir, "country_manifest", check=True))
    posts = filter_by_run_date(
        load_table(spark, data_dir, "country_posts", check=True), run_date
    )
    manifest_posts = posts.filter(in_included_batch(study)).join(
        manifest, "country", "left_semi"
    )
    landed = _land_posts(
        manifest_posts,
        manifest_posts,
        f"{output}/raw",
        day_before(run_date) if run_date else None,
    )
    return landed.select(
        "country", "batch_date", "feed", "post_id", "tweet", "lang", "near"
    )
