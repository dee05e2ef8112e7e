"""Streaming jobs whose output does not depend on how the input is split into micro-batches."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodatlas import schemas
from moodatlas.operators import cleaning
from moodatlas.operators.aggregates import (
    sum_score_totals,
    explode_views,
    means_of_totals,
    score_totals,
)
from moodatlas.operators.batches import deduplicate_hits, clean_hits
from moodatlas.operators.terms import WORD_CLOUD_SIZE, count_terms, top_terms_per_group
from moodatlas.operators.word_lists import StopWords
from moodatlas.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    UTC_TIMESTAMP_NTZ,
    build_schema,
)
from moodatlas.scoring import Scorer
from moodatlas.sources.document_store import RESULT_KEY, DocumentStore
from moodatlas.sources.partitioned import PartitionedTable
from moodatlas.streaming.base import DailyStream, InboxStream
from moodatlas.streaming.summaries import SummaryLog
from moodatlas.study import DEFAULT_STUDY, Study

_WINDOWS_SCHEMA = build_schema(
    window_start=UTC_TIMESTAMP_NTZ, topic=INT, count=BIGINT, sentiment=DOUBLE, day=DATE
)
_WORD_CLOUDS_SCHEMA = build_schema(batch_date=DATE, position=INT, term=STRING, n=BIGINT)


class LandingStream(InboxStream):
    """Writes posts unchanged to ``<root>/raw``, partitioned by batch date.

    Spark's file sink records the files of each committed micro-batch in a metadata log. Readers
    use that log, so they see every post exactly once.
    """

    input_schema = schemas.COUNTRY_POSTS

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._table = PartitionedTable(
            spark, f"{root}/raw", self.input_schema, ("batch_date",)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format(self._table.format).option(
            "path", self._table.path
        )
        return writer.partitionBy(*self._table.partition_by)


class CityBatchStream(DailyStream):
    """Maintains the deduplicated, ad-free city batches as a change log under ``root``.

    Each micro-batch stores only its own links, and ``read`` deduplicates across micro-batches. A
    full day is written only during a rollup. The log retains ads so that they still supersede
    older, late-arriving records for the same link.
    """

    input_schema = schemas.CITY_POSTS
    day_column = "batch_date"

    def read(self) -> DataFrame:
        summary_log = SummaryLog(
            self.spark, self.root, self.input_schema, self.day_column
        )
        return clean_hits(summary_log.read_all())

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        return deduplicate_hits(batch_df)

    def _combine(self, summaries_df: DataFrame) -> DataFrame:
        return deduplicate_hits(summaries_df)

    def _publish(self, summary_df: DataFrame, days: Collection[date | None]) -> None:
        """Do nothing, since the stored summaries are already the output."""


class SentimentStream(DailyStream):
    """Maintains the daily sentiment views in the document store at ``<root>/store``."""

    input_schema = schemas.COUNTRY_POSTS
    day_column = "date"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scorer: Scorer,
        study: Study = DEFAULT_STUDY,
    ) -> None:
        super().__init__(spark, root)
        self._scorer = scorer
        self._study = study
        self._store = DocumentStore(spark, f"{root}/store")

    def read(self) -> DataFrame:
        return self._store.read()

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        scored_df = self._scorer(cleaning.clean_posts(batch_df, self._study))
        return score_totals(explode_views(scored_df, self._study), *RESULT_KEY)

    def _combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(*RESULT_KEY).agg(*sum_score_totals())

    def _publish(self, summary_df: DataFrame, days: Collection[date | None]) -> None:
        self._store.replace_dates(means_of_totals(summary_df), days)


class TopicWindowStream(DailyStream):
    """Maintains sliding-window post counts and sentiment per topic in ``<root>/windows``."""

    input_schema = schemas.POST_ARCHIVE
    day_column = "day"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scorer: Scorer,
        study: Study = DEFAULT_STUDY,
        window_duration: str = "6 hours",
        slide_duration: str = "1 hour",
    ) -> None:
        super().__init__(spark, root)
        self._scorer = scorer
        self._study = study
        self._length = window_duration
        self._slide = slide_duration
        self._table = PartitionedTable(
            spark, f"{root}/windows", _WINDOWS_SCHEMA, ("day",)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("day")

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        study = self._study
        posts_df = batch_df.filter(
            cleaning.is_study_language(study) & cleaning.is_long_enough(study)
        )
        scored_df = self._scorer(
            cleaning.with_topic(cleaning.with_clean_text(posts_df), study)
        )
        totals_df = score_totals(
            scored_df, F.window("created_at", self._length, self._slide), "topic"
        )
        start = F.col("window.start")
        return totals_df.withColumns(
            {"window_start": start, "day": start.cast("date")}
        ).drop("window")

    def _combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("day", "window_start", "topic").agg(
            *sum_score_totals()
        )

    def _publish(self, summary_df: DataFrame, days: Collection[date | None]) -> None:
        self._table.replace_partitions(means_of_totals(summary_df))


class WordCloudStream(DailyStream):
    """Maintains each day's most frequent terms in ``<root>/clouds``.

    The summaries count every term, so counts are exact even for terms that reach the top N later.
    """

    input_schema = schemas.COUNTRY_POSTS
    day_column = "batch_date"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stop_words: StopWords,
        study: Study = DEFAULT_STUDY,
        size: int = WORD_CLOUD_SIZE,
    ) -> None:
        super().__init__(spark, root)
        self._stop_words = stop_words
        self._study = study
        self._size = size
        self._table = PartitionedTable(
            spark, f"{root}/clouds", _WORD_CLOUDS_SCHEMA, ("batch_date",)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        posts_df = cleaning.with_clean_text(
            cleaning.filter_scorable_posts(batch_df, self._study)
        )
        return count_terms(posts_df, self._stop_words, "batch_date")

    def _combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("batch_date", "term").agg(F.sum("n").alias("n"))

    def _publish(self, summary_df: DataFrame, days: Collection[date | None]) -> None:
        self._table.replace_partitions(
            top_terms_per_group(summary_df, ["batch_date"], self._size)
        )
