"""A table of posts deduplicated by link, updated incrementally from loads of search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.operators.lookups import join_null_safe
from moodatlas.schemas import BIGINT, DATE, INT, STRING, build_schema
from moodatlas.sources.partitioned import PartitionedTable
from moodatlas.workspace import materialize, scratch_scope

_HIT_LOG_SCHEMA = build_schema(ingest_seq=BIGINT, load_no=INT)
_LINKS_SCHEMA = build_schema(
    ingest_seq=BIGINT,
    link=STRING,
    post_id=BIGINT,
    feed=STRING,
    country=STRING,
    city=STRING,
    likes_count=BIGINT,
    retweets_count=BIGINT,
    n_hits=BIGINT,
    first_batch_date=DATE,
    load_no=INT,
)
_LATEST_HIT_COLUMNS = [
    name
    for name in _LINKS_SCHEMA.names
    if name not in ("link", "n_hits", "first_batch_date", "load_no")
]


class LinkTable:
    """One row per link, with its latest hit, hit count and first-seen date.

    The table is partitioned by first-seen date. Most new hits are for recent posts, so a merge
    rewrites few partitions, and it increments the stored counts without rereading earlier hits.

    A hit log records which load ingested each ``ingest_seq`` to prevent double counting. A load is
    committed only once its number appears in the links table; otherwise the next load overwrites
    it. Loads can therefore overlap, arrive out of order and be retried after a failure.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._links = PartitionedTable(
            spark, f"{root}/links", _LINKS_SCHEMA, ("first_batch_date",)
        )
        self._sightings = PartitionedTable(
            spark, f"{root}/sightings", _HIT_LOG_SCHEMA, ("load_no",)
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._links.read().drop("load_no")

    def merge(self, hits: DataFrame) -> None:
        """Merge a load of city hits into the table. Null links are treated as a single key."""
        self._links.recover()
        existing_df = self._links.read()
        load_no = (existing_df.agg(F.max("load_no")).first()[0] or 0) + 1
        with scratch_scope(hits.sparkSession):
            new_hits = materialize(self._unseen(hits, load_no), "hits")
            self._sightings.replace_partitions(new_hits)
            matched_df = join_null_safe(
                existing_df, new_hits.select("link").distinct(), ["link"], "semi"
            )
            candidate_partitions = self._links.partitions_of(
                matched_df.unionByName(new_hits)
            )
            affected_partitions = candidate_partitions & self._links.partitions()
            merged_df = _aggregate_by_link(
                self._links.read(affected_partitions).unionByName(new_hits)
            )
            self._links.rewrite(merged_df, affected_partitions)

    def _unseen(self, hits: DataFrame, load_no: int) -> DataFrame:
        """Return the hits not ingested by an earlier load, in the links table schema."""
        # A load is usually newer than all previous ones, so this range skips every existing file.
        min_seq, max_seq = hits.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
        is_ingested = (F.col("load_no") < load_no) & F.col("ingest_seq").between(
            min_seq, max_seq
        )
        return (
            hits.select(
                "link",
                *_LATEST_HIT_COLUMNS,
                F.col("batch_date").alias("first_batch_date"),
            )
            .join(self._sightings.read().filter(is_ingested), "ingest_seq", "left_anti")
            .distinct()
            .withColumns({"n_hits": F.lit(1).cast("bigint"), "load_no": F.lit(load_no)})
        )


def _aggregate_by_link(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("link")
        .agg(
            F.max_by(F.struct(*_LATEST_HIT_COLUMNS), "ingest_seq").alias("latest"),
            F.sum("n_hits").alias("n_hits"),
            F.min("first_batch_date").alias("first_batch_date"),
            F.max("load_no").alias("load_no"),
        )
        .select("link", "latest.*", "n_hits", "first_batch_date", "load_no")
    )
