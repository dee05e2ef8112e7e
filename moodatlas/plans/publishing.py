"""The main job, which publishes mean sentiment per country and day, and its variants.

``store`` is the document store directory. It defaults to a new directory in the workspace.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodatlas import schemas
from moodatlas.functions.file_names import file_keys
from moodatlas.operators.aggregates import (
    batch_and_topic_views,
    batch_means,
    daily_views,
    mean_sentiment,
    daily_views_with_lineage,
)
from moodatlas.operators.batches import collect_batch_dates, filter_by_run_date
from moodatlas.operators.cleaning import clean_posts, in_included_batch, with_clean_text
from moodatlas.operators.documents import get_latest_results
from moodatlas.operators.series import build_series_points
from moodatlas.plans.collection import write_country_batches
from moodatlas.plans.daily_runs import (
    Backfill,
    batch_day_views,
    publish_days,
    publish_late_days,
)
from moodatlas.plans.inputs import (
    load_annotation_scorer,
    resolve_collector_folder,
    load_lexicon_scorer,
)
from moodatlas.plans.landing import country_files, land_whole_day
from moodatlas.scoring import Scorer
from moodatlas.sources import databases, post_files
from moodatlas.sources.document_store import RESULT_KEY, DocumentStore, RunStore
from moodatlas.sources.partitioned import PartitionedTable
from moodatlas.sources.sql_tables import SqlTables
from moodatlas.sources.tables import has_table, load_table, load_texts
from moodatlas.study import (
    DEFAULT_CUTOFF,
    DEFAULT_RUN_DATE,
    DEFAULT_STUDY,
    OVERALL,
    Study,
    day_before,
)
from moodatlas.workspace import materialize, new_folder_path


def _open_store(spark: SparkSession, store: str | None) -> DocumentStore:
    return DocumentStore(spark, store or new_folder_path(spark, "store"))


def _open_seeded_store(
    spark: SparkSession, data_dir: str, store: str | None
) -> DocumentStore:
    """Open a store, seeding it with the latest ``store_documents`` if it is not yet seeded."""
    doc_store = _open_store(spark, store)
    if not doc_store.is_seeded() and has_table(spark, data_dir, "store_documents"):
        documents = load_table(spark, data_dir, "store_documents", check=True)
        doc_store.seed(get_latest_results(documents))
    return doc_store


def _compute_daily_results(
    spark: SparkSession, data_dir: str, study: Study, scorer: Scorer | None
) -> DataFrame:
    posts = load_texts(spark, data_dir, "country_posts", check=True)
    return daily_views(
        posts, scorer or load_lexicon_scorer(spark, data_dir, check=True), study
    )


def _publish_batches(
    results: DataFrame,
    batches: DataFrame,
    store: str | None,
    mode: str,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Write batch results and read the store back. ``batches`` needs a ``batch_date`` column."""
    doc_store = _open_store(results.sparkSession, store)
    if dates and mode != "replace_dates":
        raise ValueError("dates can only be given in the mode 'replace_dates'")
    if dates:
        doc_store.replace_dates(results.filter(F.col("date").isin(*dates)), dates)
    elif mode == "replace_dates" and not doc_store.is_new():
        doc_store.replace_batches(results, collect_batch_dates(batches))
    else:
        doc_store.write(results, mode)
    return doc_store.read()


def daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    mode: str = "replace_dates",
    dates: Sequence[date] = (),
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Filter, clean, tag and score posts, and publish the mean per country and day in every view.

    ``mode`` is ``overwrite``, ``append`` or ``replace_dates``. ``study`` sets the language, the
    keywords and the excluded dates. ``scorer`` defaults to the lexicon scorer.

    ``replace_dates`` replaces only the given ``dates`` and writes no others. By default it replaces
    the batch dates that were read. In that case, a post dated outside its batch never overwrites
    results that other batches have published for the post's date.
    """
    posts = load_texts(spark, data_dir, "country_posts", check=True)
    scorer = scorer or load_lexicon_scorer(spark, data_dir, check=True)
    results = daily_views_with_lineage(posts, scorer, study)
    return _publish_batches(
        results, posts.filter(in_included_batch(study)), store, mode, dates
    )


def daily_sentiment_from_annotations(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    mode: str = "replace_dates",
    dates: Sequence[date] = (),
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the main job using the external model's stored annotations as scores."""
    scorer = load_annotation_scorer(spark, data_dir, check=True)
    return daily_sentiment(
        spark, data_dir, store=store, mode=mode, dates=dates, study=study, scorer=scorer
    )


def daily_sentiment_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    store: str | None = None,
    mode: str = "replace_dates",
    dates: Sequence[date] = (),
    run_date: date | None = None,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Run the main job directly on the collector's country files, skipping invalid records.

    If ``run_date`` is set, only each site's directory for the previous day is listed and read.
    """
    root = resolve_collector_folder(spark, data_dir, files)
    tree = country_files(spark, root, day_before(run_date) if run_date else None, study)
    posts = post_files.get_valid_posts(post_files.checked_records(tree))
    scorer = scorer or load_lexicon_scorer(spark, data_dir, check=True)
    results = daily_views_with_lineage(posts, scorer, study)
    batches = post_files.list_batches(tree, study).filter(in_included_batch(study))
    return _publish_batches(results, batches, store, mode, dates)


def publish_day_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    files: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Ingest, score and publish the collectors' files for the day before ``run_date`` in one run.

    Country files directly under ``<site>/raw_tweets/<day>/<their feed>/`` are landed under
    ``output``, as in ``land_raw_files``. The overall view has one mean per country with a file,
    even an empty one. The topic views are grouped by each post's own location and date.

    Results are written to ``<output>/collections`` under the processed day, and this run's results
    are returned. Reruns are idempotent and never modify the runs of other days.
    """
    output = output or new_folder_path(spark, "nightly")
    day = day_before(run_date)
    tree = country_files(
        spark, resolve_collector_folder(spark, data_dir, files), day, study
    )
    path = F.col("file_path")
    depth = tree.folders.count("/") + 1
    segments = F.split(path, "/")
    keys = file_keys(path, study.feeds)
    is_in_feed_dir = (F.size(segments) == depth + 2) & (
        F.get(segments, depth) == keys["feed"]
    )
    file_filter = (
        tree.condition & is_in_feed_dir & F.lit(day not in study.excluded_dates)
    )
    tree = dataclasses.replace(tree, condition=file_filter)

    scorer = scorer or load_lexicon_scorer(spark, data_dir, check=True)
    posts = land_whole_day(tree, day, output)
    batches = post_files.list_batches(tree, study)
    run_store = RunStore(spark, f"{output}/collections")
    run_store.replace_run(batch_and_topic_views(posts, batches, scorer, study), day)
    return run_store.read_run(day)


def sentiment_per_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    run_date: date | None = None,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Overwrite the overall collection with one mean model score per country batch, even if empty.

    Results are keyed by the file's country and day, not by each post's own location and date.
    Scores come from the stored annotations unless ``scorer`` is given. If ``run_date`` is set, only
    the previous day is read and replaced.
    """
    posts = filter_by_run_date(
        load_table(spark, data_dir, "country_posts", check=True), run_date
    )
    if scorer is None:
        means = batch_means(
            posts, load_annotation_scorer(spark, data_dir, check=True), study
        )
    else:
        means = batch_means(posts, lambda df: scorer(with_clean_text(df)), study)
    results = means.withColumn("view", F.lit(OVERALL))
    doc_store = _open_store(spark, store)
    if run_date:
        doc_store.replace_dates(results, [day_before(run_date)], OVERALL)
    else:
        doc_store.overwrite(results, OVERALL)
    return doc_store.read(OVERALL).drop("view")


def scheduled_daily_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    store: str | None = None,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score the batches for the day before ``run_date`` and replace that day in the store.

    The first run seeds the store from the ``store_documents`` table. The job is safe to rerun at
    any time. Its scheduler entry point is ``python -m moodatlas daily``.
    """
    posts = load_table(spark, data_dir, "country_posts", check=True)
    scorer = scorer or load_lexicon_scorer(spark, data_dir, check=True)
    doc_store = _open_seeded_store(spark, data_dir, store)
    publish_days(posts, doc_store, [day_before(run_date)], scorer, study)
    return doc_store.read()


def republish_late_days(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    store: str | None = None,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Republish earlier days that have received late-arriving posts since this job last ran.

    The scheduled run processes each day only once. Run this job after it to pick up late files.
    """
    posts = load_texts(spark, data_dir, "country_posts", check=True)
    scorer = scorer or load_lexicon_scorer(spark, data_dir, check=True)
    doc_store = _open_seeded_store(spark, data_dir, store)
    publish_late_days(posts, doc_store, run_date, scorer, study)
    return doc_store.read()


def backfill_with_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stop_at: date = date(2022, 3, 14),
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Backfill the full history in two runs, simulating a crash and a restart.

    The first run publishes the days through ``stop_at`` but stops before checkpointing the last
    one. The second resumes from the progress log, so it reprocesses that day and continues. To run
    or resume a regular backfill, use ``python -m moodatlas backfill``.
    """
    output = output or new_folder_path(spark, "backfill")
    posts = load_texts(spark, data_dir, "country_posts", check=True)
    scorer = scorer or load_lexicon_scorer(spark, data_dir, check=True)

    interrupted_run = Backfill(posts, output, scorer, study)
    days = [day for day in interrupted_run.pending() if day <= stop_at]
    interrupted_run.publish(days)
    interrupted_run.log.record(days[:-1])

    resumed_run = Backfill(posts, output, scorer, study)
    resumed_run.run()
    return resumed_run.read()


def upsert_results(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    output: str | None = None,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Upsert new results into the store by view, location and date, leaving other rows unchanged.

    The first run seeds the store from the ``store_documents`` table. Results with a null date have
    no merge key and are quarantined in ``<output>/undated``. The ``change`` column shows whether
    each row was inserted, updated or kept.
    """
    output = output or new_folder_path(spark, "published")
    results = materialize(
        _compute_daily_results(spark, data_dir, study, scorer), "results"
    )
    has_date = F.col("date").isNotNull()
    quarantine = PartitionedTable(
        spark, f"{output}/undated", schemas.RESULTS, ("view",)
    )
    quarantine.overwrite(results.filter(~has_date))
    doc_store = _open_seeded_store(spark, data_dir, store)
    changes = doc_store.upsert(results.filter(has_date))
    return (
        doc_store.read()
        .join(changes, list(RESULT_KEY), "left")
        .fillna({"change": "kept"})
    )


def _open_database(
    spark: SparkSession,
    schema: StructType,
    url: str | None,
    user: str | None,
    password: str | None,
) -> SqlTables:
    url, user, password = (
        value or databases.get_jdbc_setting(spark, name)
        for name, value in (("url", url), ("user", user), ("password", password))
    )
    url = url or databases.embedded_database_url(spark)
    return databases.open_sql_tables(spark, url, user, password, schema)


def publish_sql_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    user: str | None = None,
    password: str | None = None,
    mode: str = "overwrite",
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Overwrite or append to one SQL table per view with the daily results, and read them back.

    ``url``, ``user`` and ``password`` default to the ``spark.moodatlas.jdbc.<name>`` settings,
    which keeps credentials off the command line. If no URL is configured, a local session uses an
    embedded database that lasts for the lifetime of the session.
    """
    tables = _open_database(spark, schemas.RESULT_POINTS, url, user, password)
    tables.write(
        _compute_daily_results(spark, data_dir, study, scorer), study.views, mode
    )
    return tables.read(study.views)


def sync_day_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] = (date(2022, 3, 25), date(2022, 3, 26)),
    first_run_no: int = 1,
    history_through: date = date(2022, 3, 25),
    history_arrived_before: date = date(2022, 3, 27),
    url: str | None = None,
    user: str | None = None,
    password: str | None = None,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Incrementally sync a SQL database, replacing only the processed days in each view's table.

    Each date in ``days`` is one run, which scores that day's batches, tags the results with its
    ``run_no`` and replaces the day in a single transaction. An empty database first gets an initial
    load as run 0: the days through ``history_through``, using the posts that arrived before
    ``history_arrived_before``. Connection settings are the same as for ``publish_sql_tables``.
    """
    tables = _open_database(spark, schemas.RUN_POINTS, url, user, password)
    posts = load_texts(spark, data_dir, "country_posts", check=True)
    scorer = scorer or load_lexicon_scorer(spark, data_dir, check=True)
    batch_date = F.col("batch_date")

    def compute_results(run_no: int, run_posts: DataFrame) -> DataFrame:
        return batch_day_views(run_posts, scorer, study).withColumn(
            "run_no", F.lit(run_no)
        )

    if tables.is_empty(study.views):
        arrived_before_cutoff = F.col("arrived_at") < F.lit(
            history_arrived_before
        ).cast("timestamp_ntz")
        history = posts.filter((batch_date <= history_through) & arrived_before_cutoff)
        tables.write(compute_results(0, history), study.views)
    for run_no, day in enumerate(days, first_run_no):
        tables.replace_days(
            compute_results(run_no, posts.filter(batch_date == day)), study.views, [day]
        )
    return tables.read(study.views)


def append_sentiment_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    run_starts: Sequence[date] = (date(2022, 3, 15),),
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Append each run's overall results to a catalog table that keeps the history of all runs.

    Batches are split into runs, with each date in ``run_starts`` starting a new one. Run numbers
    continue from the highest in the table. If ``table`` is omitted, a new table is created in the
    shared workspace.
    """
    path = None if table else new_folder_path(spark, "history")
    table = table or f"sentiment_history_{uuid.uuid4().hex}"
    last_run_no = 0
    if spark.catalog.tableExists(table):
        last_run_no = spark.table(table).agg(F.max("run_no")).first()[0] or 0

    posts = load_texts(spark, data_dir, "country_posts", check=True)
    scorer = scorer or load_lexicon_scorer(spark, data_dir, check=True)
    batch_date = F.col("batch_date")
    start_dates = sorted(run_starts)
    on_or_after_start = [
        F.lit(True),
        *(batch_date >= start for start in start_dates),
        F.lit(False),
    ]
    for index in range(len(start_dates) + 1):
        run_posts = posts.filter(
            on_or_after_start[index] & ~on_or_after_start[index + 1]
        )
        overall = mean_sentiment(
            scorer(clean_posts(run_posts, study)), "location", "date"
        )
        run_no = F.lit(last_run_no + index + 1).alias("run_no")
        databases.append_to_catalog(overall.select(run_no, "*"), table, path)
    return spark.table(table)


def city_hits_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    study: Study = DEFAULT_STUDY,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Run the pipeline end to end, from raw city hits to the dashboard's time series points.

    Each stage reads the previous stage's output: ``<output>/batches``, then ``<output>/store``.
    """
    output = output or new_folder_path(spark, "dashboard")
    hits = load_table(spark, data_dir, "city_posts", check=True)
    scorer = scorer or load_lexicon_scorer(spark, data_dir, check=True)
    posts = write_country_batches(hits, f"{output}/batches")
    store = DocumentStore(spark, f"{output}/store")
    # The results cover every batch ever written to this output, so a full overwrite is safe.
    store.overwrite(daily_views(posts, scorer, study))
    return build_series_points(store.read(), cutoff)
