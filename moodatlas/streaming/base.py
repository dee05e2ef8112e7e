"""Base classes for streaming jobs: query lifecycle and exactly-once updates of daily results."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from moodatlas.streaming.inbox import split_into_batches, read_inbox
from moodatlas.streaming.summaries import SummaryLog
from moodatlas.workspace import scratch_scope


class InboxStream(ABC):
    """A job that streams files from an inbox and stores its checkpoint and output under ``root``.

    A new instance with the same ``root`` resumes from the checkpoint.
    """

    input_schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Configure the sink for ``stream_df``."""

    def start(
        self, inbox: str, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Poll for new files every ``interval``; if unset, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(
            read_inbox(self.spark, inbox, self.input_schema, max_files)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.root}/progress"
        )

    def catch_up(self, inbox: str, max_files: int | None = None) -> None:
        """Process the files added since the last run, then stop."""
        self.start(inbox, max_files=max_files).awaitTermination()

    def replay(
        self, history_df: DataFrame, arrival_column: str, n_batches: int
    ) -> DataFrame:
        """Build the output by replaying ``history_df`` in batches ordered by ``arrival_column``.

        The stream stops after each batch and resumes from its checkpoint for the next, as it
        does in scheduled runs. ``root`` must not have been used before.
        """
        inbox = f"{self.root}/inbox"
        for index, batch_df in enumerate(
            split_into_batches(history_df, arrival_column, n_batches)
        ):
            batch_df.write.parquet(inbox, mode="append" if index else "errorifexists")
            self.catch_up(inbox)
        return self.read()


class DailyStream(InboxStream):
    """A stream whose output is partitioned by day and updated by arbitrarily late data.

    Each micro-batch is aggregated into a summary, stored by day and batch ID. The affected days
    are then republished from their summaries. Every write is an idempotent overwrite, so a
    micro-batch retried after a failure is counted once. Past days hold no state in executor
    memory, so the job needs no watermark.

    Once a day has ``summaries_per_rollup`` summaries, they are compacted into a rollup that
    supersedes them. A micro-batch therefore reads at most that many summaries per day.
    """

    day_column: ClassVar[str]
    summaries_per_rollup: ClassVar[int] = 16

    @abstractmethod
    def _summarize(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate one micro-batch into a summary."""

    @abstractmethod
    def _combine(self, summaries: DataFrame) -> DataFrame:
        """Merge several summaries into one with the same schema."""

    @abstractmethod
    def _publish(self, summary: DataFrame, days: Collection[date | None]) -> None:
        """Overwrite the output for ``days`` using their cumulative ``summary``."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Idempotent for a given ``batch_id``."""
        with scratch_scope(self.spark):
            summary = self._summarize(batch_df)
            summary_log = SummaryLog(
                self.spark, self.root, summary.schema, self.day_column
            )
            affected_days = summary_log.add(summary, batch_id)
            if not affected_days:
                return
            summaries, n_summaries = summary_log.read(affected_days, batch_id)
            combined_df = self._combine(summaries)
            self._publish(combined_df, affected_days)
            for day in affected_days:
                if n_summaries[day] >= self.summaries_per_rollup:
                    summary_log.add_rollup(
                        combined_df.filter(F.col(self.day_column).eqNullSafe(day)),
                        batch_id,
                    )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.absorb)
