"""Storage for a stream's micro-batch summaries, partitioned by day and batch ID."""

from __future__ import annotations

from collections import Counter
from collections.abc import Set
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodatlas.schemas import BIGINT, build_schema
from moodatlas.sources.partitioned import PartitionedTable

Day = date | None


class SummaryLog:
    """Manages the ``<root>/summaries`` and ``<root>/rollups`` tables.

    A summary covers one micro-batch. A rollup covers a day's micro-batches through its batch ID.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, day_column: str
    ) -> None:
        log_schema = StructType([*schema, *build_schema(batch_id=BIGINT)])
        partition_by = (day_column, "batch_id")
        self._summaries = PartitionedTable(
            spark, f"{root}/summaries", log_schema, partition_by
        )
        self._rollups = PartitionedTable(
            spark, f"{root}/rollups", log_schema, partition_by
        )
        self._day_column = day_column

    def add(self, summary_df: DataFrame, batch_id: int) -> set[Day]:
        """Write a micro-batch's summary, overwriting any earlier attempt, and return its days."""
        if batch_id == 0 and any(
            stored_id > 0 for _, stored_id in self._summaries.partitions()
        ):
            raise RuntimeError(
                f"the stream has lost its progress and would count the rows in "
                f"{self._summaries.path} again; give it a new folder"
            )
        self._summaries.replace_partitions(
            summary_df.withColumn("batch_id", F.lit(batch_id))
        )
        return {day for day, _ in self._summaries.partitions(batch_id=batch_id)}

    def add_rollup(self, rollup_df: DataFrame, batch_id: int) -> None:
        """Write the cumulative summary through ``batch_id`` for each day in ``rollup_df``."""
        self._rollups.replace_partitions(
            rollup_df.withColumn("batch_id", F.lit(batch_id))
        )

    def read(self, days: Set[Day], batch_id: int) -> tuple[DataFrame, Counter[Day]]:
        """Return each day's latest rollup and newer summaries, plus the count of those summaries.

        A rollup for ``batch_id`` itself is ignored because it may come from a failed attempt.
        """
        day_filter = {self._day_column: days}
        rollups = {
            (day, n)
            for day, n in self._rollups.partitions(**day_filter)
            if n < batch_id
        }
        return self._latest(rollups, self._summaries.partitions(**day_filter))

    def read_all(self) -> DataFrame:
        """Return the latest rollup and any newer summaries for every day."""
        return self._latest(self._rollups.partitions(), self._summaries.partitions())[0]

    def _latest(
        self, rollups: Set[tuple], summaries: Set[tuple]
    ) -> tuple[DataFrame, Counter[Day]]:
        latest_rollup_ids = dict(sorted(rollups, key=lambda rollup: rollup[1]))
        newer_summaries = [
            (day, batch_id)
            for day, batch_id in summaries
            if batch_id > latest_rollup_ids.get(day, -1)
        ]
        combined_df = self._rollups.read(latest_rollup_ids.items()).unionByName(
            self._summaries.read(newer_summaries)
        )
        return combined_df.drop("batch_id"), Counter(day for day, _ in newer_summaries)
