"""Stores for published results: one JSON document collection per view, partitioned by date."""

from __future__ import annotations

import dataclasses
import logging
from bisect import bisect_left
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodatlas import filesystem
from moodatlas.operators.lookups import join_null_safe
from moodatlas.schemas import BIGINT, DATE, RESULTS, build_schema
from moodatlas.sources.partitioned import PartitionedTable
from moodatlas.sources.progress import CompletedDayLog
from moodatlas.workspace import materialize, scratch_scope

RESULT_KEY = ("view", "location", "date")
WRITE_MODES = ("overwrite", "append", "replace_dates")

_JSON_OPTIONS = {"ignoreNullFields": "false", "mode": "FAILFAST"}
_UNMATCHED_BATCH_RANGE_SCHEMA = build_schema(first=DATE, last=DATE)
# A document ID packs the write number, the task's partition ID and the row index within the task.
_TASK_BITS, _ROW_BITS = 14, 26

logger = logging.getLogger(__name__)


class _Collections:
    """Base store with one JSON Lines directory per view. ``doc_id`` increases in write order.

    A single Spark job writes all views, so results are computed once and a failed job leaves
    every collection unchanged.
    """

    def __init__(
        self, spark: SparkSession, root: str, date_column: str, extra_fields: StructType
    ) -> None:
        schema = StructType([*build_schema(doc_id=BIGINT), *RESULTS, *extra_fields])
        self._spark, self._root = spark, root
        self._table = PartitionedTable(
            spark,
            root,
            schema,
            ("view", date_column),
            format="json",
            options=_JSON_OPTIONS,
        )

    def is_new(self) -> bool:
        """Return True if nothing has ever been published to this store."""
        return filesystem.find_any_path(self._spark, self._root, "view=*") is None

    def read(self, view: str | None = None) -> DataFrame:
        """Read the results for ``view``, or for all views by default."""
        return self._table.read(None if view is None else [(view,)]).select(
            *RESULTS.names
        )

    def export(self, days: Collection[date] | None = None) -> DataFrame:
        """Return all documents, or the partitions for ``days``, as ``store_documents`` rows."""
        if days is None and self.is_new():
            raise FileNotFoundError(f"nothing has been published to {self._root}")
        return self._table.read(
            None if days is None else self._filed_under(days)
        ).select(
            "doc_id",
            F.col("view").alias("view_name"),
            "location",
            F.col("date").cast("string").alias("doc_date"),
            "sentiment",
            F.col("count").alias("post_count"),
        )

    def _filed_under(
        self, days: Collection[date | None], view: str | None = None
    ) -> set[tuple]:
        return self._table.partitions(
            view=view or "*", **{self._table.partition_by[1]: set(days)}
        )

    def _documents(self, results: DataFrame) -> DataFrame:
        missing_fields = (
            field for field in self._table.schema if field.name not in results.columns
        )
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return results.withColumns(null_columns)

    def _next_write(self) -> PartitionedTable:
        """Reserve a write number and return a table that assigns IDs above all previous writes."""
        self._table.recover()

        def is_unused(write_number: int) -> bool:
            return not filesystem.exists(
                self._spark, f"{self._root}/_writes/{write_number}"
            )

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        write_number = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
        )
        filesystem.make_folder(self._spark, f"{self._root}/_writes/{write_number}")
        return dataclasses.replace(
            self._table, defaults={"doc_id": _generate_document_id(write_number)}
        )


def _generate_document_id(write_number: int) -> Column:
    partition_id = F.spark_partition_id().cast("bigint")

    def pack_id(row_index: Column) -> Column:
        in_range = (partition_id < 1 << _TASK_BITS) & (row_index < 1 << _ROW_BITS)
        doc_id = (
            F.shiftleft(partition_id + (write_number << _TASK_BITS), _ROW_BITS)
            + row_index
        )
        return F.when(in_range, doc_id).otherwise(
            F.raise_error("too many documents for one write")
        )

    # The transform lambda makes Spark evaluate the row index once, although it is used twice.
    return F.transform(
        F.array(F.monotonically_increasing_id() - F.shiftleft(partition_id, 33)),
        pack_id,
    )[0]


class RunStore(_Collections):
    """Collections partitioned by daily run, at ``<root>/view=<view>/batch_date=<day>/``.

    This lets a run publish results for any date without affecting another run's output.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "batch_date", build_schema(batch_date=DATE))

    def replace_run(self, results: DataFrame, day: date) -> None:
        """Replace the output of the run for ``day`` with ``results``, across all views."""
        documents = self._documents(results.withColumn("batch_date", F.lit(day)))
        self._next_write().replace(documents, self._filed_under([day]))

    def read_run(self, day: date) -> DataFrame:
        """Read the results published by the run for ``day``."""
        return self._table.read(self._filed_under([day])).select(*RESULTS.names)


class DocumentStore(_Collections):
    """Collections partitioned by result date, at ``<root>/view=<view>/date=<date>/``.

    Attributes:
        late_runs: log of the run dates on which late-arriving posts were ingested.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark,
            root,
            "date",
            build_schema(stray_batches=_UNMATCHED_BATCH_RANGE_SCHEMA),
        )
        self.late_runs = CompletedDayLog(spark, f"{root}/_progress/late_runs")

    def is_seeded(self) -> bool:
        """Return True if a call to ``seed`` has completed."""
        return filesystem.exists(self._spark, f"{self._root}/_seeded")

    def seed(self, results: DataFrame) -> None:
        """Backfill historical results into the (view, date) partitions that do not exist yet.

        This resumes an interrupted load without overwriting anything published since.
        """
        table = self._next_write()
        existing_keys = [
            f"{view} {day or ''}".strip() for view, day in table.partitions()
        ]
        partition_exists = F.concat_ws(" ", "view", F.col("date").cast("string")).isin(
            existing_keys
        )
        table.replace_partitions(self._documents(results.filter(~partition_exists)))
        filesystem.make_folder(self._spark, f"{self._root}/_seeded")

    def write(self, results: DataFrame, mode: str) -> None:
        """Publish ``results`` using one of the ``WRITE_MODES``."""
        if mode == "overwrite":
            self.overwrite(results)
        elif mode == "append":
            self._next_write().append(self._documents(results))
        elif mode == "replace_dates":
            self.replace_dates(results)
        else:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")

    def overwrite(self, results: DataFrame, view: str | None = None) -> None:
        """Overwrite all collections, or the one for ``view``, with ``results``."""
        table = self._next_write()
        table.replace(self._documents(results), table.partitions(view=view or "*"))

    def replace_dates(
        self,
        results: DataFrame,
        dates: Collection[date | None] | None = None,
        view: str | None = None,
    ) -> None:
        """Overwrite ``dates`` (by default, those in ``results``) in all views or in ``view``.

        If a view has no new results for one of these dates, its existing results for that date
        are deleted. Other dates are unchanged.
        """
        table = self._next_write()
        with scratch_scope(self._spark):
            if dates is None and not self.is_new():
                results = materialize(results, "results")
                dates = {day for _, day in table.partitions_of(results)}
            table.replace(
                self._documents(results), self._filed_under(dates or (), view)
            )

    def replace_batches(self, results: DataFrame, days: Collection[date]) -> None:
        """Publish the batch results for ``days`` without overwriting other days' output.

        The partitions for ``days`` are replaced. A result with another date is written only if
        that date is empty or contains only earlier output of the same batches. Such documents are
        identified by the ``stray_batches`` column, which ``results`` must include.
        """
        other_partitions = {
            partition
            for partition in self._table.partitions()
            if partition[1] not in days
        }
        batch_range = F.col("stray_batches")
        is_from_batches = batch_range["first"].isin(list(days)) & batch_range[
            "last"
        ].isin(list(days))
        protected_df = self._table.read(other_partitions).filter(
            ~is_from_batches.eqNullSafe(True)
        )
        protected_dates = {day for _, day in self._table.partitions_of(protected_df)}
        is_protected = F.when(F.isnull("date"), None in protected_dates).otherwise(
            F.col("date")
            .cast("string")
            .isin([str(day) for day in protected_dates if day])
        )
        logger.info(
            "replacing %d days and leaving %d as they are",
            len(days),
            len(protected_dates),
        )
        dates_to_replace = {
            *days,
            *(day for _, day in other_partitions),
        } - protected_dates
        self.replace_dates(results.filter(~is_protected), dates_to_replace)

    def upsert(self, results: DataFrame) -> DataFrame:
        """Upsert ``results`` by view, location and date, preserving all other documents.

        Only the affected partitions are read and rewritten. ``results`` is evaluated twice.
        Returns the upserted keys with a ``change`` column set to ``updated`` or ``inserted``.
        """
        table = self._next_write()
        existing_df = table.read(table.partitions_of(results))
        existing_keys = existing_df.select(
            *RESULT_KEY, F.lit("updated").alias("change")
        ).distinct()
        joined_df = join_null_safe(results, existing_keys, RESULT_KEY, "left")
        changes_df = materialize(joined_df.fillna({"change": "inserted"}), "changes")
        unchanged_df = join_null_safe(existing_df, changes_df, RESULT_KEY, "left_anti")
        table.rewrite(
            unchanged_df.unionByName(self._documents(changes_df.drop("change")))
        )
        return changes_df.select(*RESULT_KEY, "change")
