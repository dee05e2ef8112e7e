"""A persistent log of completed days, used to resume long-running jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from moodatlas import filesystem


class CompletedDayLog:
    """An append-only table of completed days. It grows with the day count, not the data volume."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def finished(self) -> set[date]:
        """Return the days marked as completed."""
        if not filesystem.exists(self._spark, self._path):
            return set()
        log_df = self._spark.read.schema("day date").parquet(
            filesystem.escape_glob(self._path)
        )
        return {row.day for row in log_df.collect()}

    def record(self, days: Sequence[date]) -> None:
        """Mark ``days`` as completed. Call this only after their output is fully written."""
        if days:
            entries = self._spark.range(0, 1, numPartitions=1).select(
                F.explode(F.lit(list(days))).alias("day"),
                F.current_timestamp().alias("finished_at"),
            )
            entries.write.parquet(self._path, mode="append")
