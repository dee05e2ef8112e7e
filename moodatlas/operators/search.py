"""Search a stored archive of posts by city, day and keyword."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.functions.file_names import batch_name
from moodatlas.functions.topics import contains_any
from moodatlas.operators.batches import deduplicate_hits, apply_batch_metadata
from moodatlas.operators.cleaning import is_study_language
from moodatlas.operators.lookups import lookup_side
from moodatlas.study import DEFAULT_STUDY, Study, day_before

# The city list is ordered by population, and this many cities have over 100,000 people.
LARGE_CITY_COUNT = 5035


def slice_cities(
    cities: DataFrame, start: int = 0, n_cities: int | None = None
) -> DataFrame:
    """Return a slice of the city list by rank, so that a collection run can be split or resumed."""
    by_rank = cities.orderBy("city_rank", "city_id")
    if n_cities is None:
        return cities.join(by_rank.limit(start), "city_id", "left_anti")
    return by_rank.offset(start).limit(n_cities)


def filter_named_cities(cities: DataFrame) -> DataFrame:
    """Return ``city_id``, ``country`` and ``city`` for cities where both names are non-empty."""
    named = cities.filter((F.col("city_ascii") != "") & (F.col("country") != ""))
    return named.select("city_id", "country", F.col("city_ascii").alias("city"))


def distinct_countries(cities: DataFrame) -> DataFrame:
    """Return the distinct non-empty country names in ``cities``."""
    return cities.filter(F.col("country") != "").select("country").distinct()


def _feed_keyword_pairs(study: Study) -> list[tuple[str, str]]:
    pairs = (
        (feed, keyword)
        for feed, keywords in study.feeds.items()
        for keyword in keywords
    )
    return list(dict.fromkeys(pairs))


def _search_struct(feed: str, keyword: str, *columns: Column) -> Column:
    return F.struct(
        F.lit(feed).alias("feed"), F.lit(keyword).alias("keyword"), *columns
    )


def _explode_searches(study: Study) -> Column:
    return F.inline(
        F.array(
            *(
                _search_struct(feed, keyword)
                for feed, keyword in _feed_keyword_pairs(study)
            )
        )
    )


def plan_searches(
    cities: DataFrame, run_date: date, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per named city and keyword, with the date bounds and output file name."""
    since = F.lit(day_before(run_date))
    return (
        filter_named_cities(cities)
        .select("city_id", _explode_searches(study), "country", "city")
        .withColumns(
            {
                "since": since,
                "until": F.lit(run_date),
                "file_name": batch_name("feed", "country", "city", since),
            }
        )
    )


def attach_country(archive: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``country``, ``city`` and ``batch_date`` to archived posts.

    City names are not unique, so the join key is the id. Posts without a named city are dropped.
    """
    located = archive.join(lookup_side(filter_named_cities(cities)), "city_id")
    return located.withColumn("batch_date", F.col("created_at").cast("date"))


def _prepare_searchable_posts(
    archive: DataFrame, cities: DataFrame, study: Study
) -> DataFrame:
    posts = attach_country(archive.filter(is_study_language(study)), cities)
    return posts.withColumn("lowered", F.lower("tweet"))


def find_keyword_hits(
    archive: DataFrame, cities: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per post, ``feed`` and ``keyword`` found in its raw text, ignoring case.

    A single scan of the archive covers the searches for all cities, days and keywords.
    """
    return (
        _prepare_searchable_posts(archive, cities, study)
        .select("*", _explode_searches(study))
        .filter(F.contains("lowered", "keyword"))
        .drop("lowered")
    )


def collect_batches(
    archive: DataFrame, cities: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build country batches of each feed's matching posts, deduplicated by link, city and day.

    The archive assigns ids in ingestion order, so the greatest id is a link's latest record.
    """
    feed_matches = [
        F.when(contains_any(F.col("lowered"), keywords), feed)
        for feed, keywords in study.feeds.items()
    ]
    hits = (
        _prepare_searchable_posts(archive, cities, study)
        .withColumn("feed", F.explode(F.array(*feed_matches)))
        .filter(F.col("feed").isNotNull())
        .withColumn("ingest_seq", F.col("post_id"))
        .drop("lowered")
    )
    time_parts = (extract("created_at") for extract in (F.hour, F.minute, F.second))
    return apply_batch_metadata(deduplicate_hits(hits)).withColumn(
        "post_time", F.format_string("%02d:%02d:%02d", *time_parts)
    )


def compute_keyword_yield(
    archive: DataFrame, cities: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each keyword's matching posts, exclusive matches within its feed, and countries.

    Posts are pre-aggregated by country and keyword combination, so no individual post is shuffled.
    """
    flags = {
        search: f"found_{index}"
        for index, search in enumerate(_feed_keyword_pairs(study))
    }
    found = [
        F.col("lowered").contains(keyword).alias(flag)
        for (_, keyword), flag in flags.items()
    ]
    combinations = (
        _prepare_searchable_posts(archive, cities, study)
        .groupBy("country", *found)
        .count()
    )

    n_found = {
        feed: sum(
            F.col(flag).cast("int")
            for search, flag in flags.items()
            if search[0] == feed
        )
        for feed in study.feeds
    }
    outcomes = [
        _search_struct(
            feed,
            keyword,
            F.col(flag).alias("found"),
            (n_found[feed] == 1).alias("alone"),
        )
        for (feed, keyword), flag in flags.items()
    ]
    hits = combinations.select("country", "count", F.inline(F.array(*outcomes))).filter(
        "found"
    )
    all_searches = archive.sparkSession.range(0, 1, numPartitions=1).select(
        _explode_searches(study), F.lit(0).alias("count")
    )
    return (
        hits.unionByName(all_searches, allowMissingColumns=True)
        .groupBy("feed", "keyword")
        .agg(
            F.sum("count").alias("n_posts"),
            F.sum(F.when(F.col("alone"), F.col("count")).otherwise(0)).alias("n_only"),
            F.count_distinct("country").alias("n_countries"),
        )
    )
