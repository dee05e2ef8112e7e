"""A file-based partitioned table that supports overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence, Set
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from moodatlas import filesystem
from moodatlas.operators.execution import small_write_settings
from moodatlas.operators.lookups import join_null_safe, lookup_side
from moodatlas.session import temporary_settings
from moodatlas.sources import drafts
from moodatlas.sources.tables import empty_table
from moodatlas.workspace import materialize, scratch_scope

PartitionValue = str | int | date | None
Partition = tuple[PartitionValue, ...]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A table with Hive-style ``column=value`` partition directories.

    Every replacement uses Spark's dynamic partition overwrite. New files are staged and committed
    only after all tasks succeed, so a failed job leaves the table unchanged and reruns are
    idempotent. If a merge crashes during the commit, reads use its staged output until the next
    write recovers it. Assumes a single writer at a time.

    Attributes:
        partition_by: low-cardinality columns: dates, integers or simple strings like feed names.
        sort_by: columns to sort each file by, to enable data skipping.
        defaults: per-column expressions that fill nulls, evaluated by the task writing the row.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, Column] = field(default_factory=dict)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Scan the table, or list and scan only the given ``partitions``.

        A partition can be specified by a prefix of its values. Missing data is read as empty.
        """
        requested_paths = (
            {self.path} if partitions is None else set(map(self._folder, partitions))
        )
        for staging_dir in drafts.list_pending_writes(self.spark, self.path):
            return self._read_through(staging_dir, requested_paths)
        return self._scan(requested_paths)

    def partitions(
        self, **filters: PartitionValue | Set[PartitionValue]
    ) -> set[Partition]:
        """List the existing partitions that match ``filters``, including empty ones.

        A set matches any of its members. Non-matching directories are not traversed.
        """
        pattern = "/".join(
            _partition_glob(name, filters.get(name, "*")) for name in self.partition_by
        )
        paths = filesystem.find_folders(self.spark, self.path, pattern)
        specs = (path.split("/")[-len(self.partition_by) :] for path in paths)
        return {
            self._parse(segment.partition("=")[2] for segment in spec) for spec in specs
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        keys = df.select(*(F.col(name).cast("string") for name in self.partition_by))
        return set(map(self._parse, keys.distinct().collect()))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.recover()
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""
        self.recover()
        self._write(df, "overwrite")

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        order_by: Sequence[Column] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partitions``.

        With ``order_by``, each partition is sorted across its files when read in file name order.
        The sort expressions can reference columns that are not stored.
        """
        self.recover()
        self._swap(df, partitions, order_by)

    def rewrite(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Run a staged ``replace`` for a merge, where ``df`` is partly read from this table.

        Call ``recover`` before reading the existing rows.
        """

        def stage(staging_dir: str) -> None:
            df.select(*self._stored_columns()).write.parquet(f"{staging_dir}/rows")
            for path in map(self._replaced_by(staging_dir)._folder, partitions):
                filesystem.make_folder(self.spark, path)

        drafts.stage_and_publish(self.spark, self.path, stage, self._publish)

    def recover(self) -> None:
        """Complete an interrupted ``rewrite``, if any. This is the first step of every write."""
        drafts.recover_pending_write(self.spark, self.path, self._publish)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.recover()
        self._swap(df, self.partitions())

    def replace_groups(self, df: DataFrame, group_keys: DataFrame) -> None:
        """Replace the rows matching ``group_keys`` with ``df``, at sub-partition granularity.

        The columns of ``group_keys`` are the join keys and must include the partition columns.
        Only partitions containing these groups are rewritten, and their other rows are preserved.
        """
        self.recover()
        if not self.partitions():
            self.replace_partitions(df)
            return
        with scratch_scope(self.spark):
            group_keys = materialize(group_keys.distinct(), "groups")
            affected_partitions = self.partitions_of(group_keys) & self.partitions()
            if not affected_partitions:
                self.replace_partitions(df)
                return
            unchanged_df = join_null_safe(
                self.read(affected_partitions),
                lookup_side(group_keys),
                group_keys.columns,
                "anti",
            )
            self.rewrite(
                unchanged_df.unionByName(df.select(*self.schema.names)),
                affected_partitions,
            )

    def _replaced_by(self, staging_dir: str) -> PartitionedTable:
        """Return a table of empty directories marking the partitions a staged write replaces."""
        return PartitionedTable(
            self.spark, f"{staging_dir}/replaces", self.schema, self.partition_by
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not existing_paths:
            return empty_table(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .options(**self.options)
        )
        with temporary_settings(self.spark, filesystem.LISTING_SETTINGS):
            df = reader.load(
                list(map(filesystem.escape_glob, existing_paths)), basePath=self.path
            )
        return df.select(*self.schema.names)

    def _read_through(self, staging_dir: str, requested_paths: Set[str]) -> DataFrame:
        """Read ``requested_paths`` as if the write in ``staging_dir`` were already published."""

        def is_requested(partition: Partition) -> bool:
            return any(
                self._folder(partition[:n]) in requested_paths
                for n in range(len(partition) + 1)
            )

        staged_df = self._rows_of(staging_dir)
        staged_partitions = self.partitions_of(staged_df)
        unchanged_partitions = (
            self.partitions()
            - staged_partitions
            - self._replaced_by(staging_dir).partitions()
        )
        segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION_VALUE)),
            )
            for name in self.partition_by
        )
        partition_path = F.concat_ws("/", F.lit(self.path), *segments)
        filtered_df = staged_df.filter(
            partition_path.isin(
                [*map(self._folder, filter(is_requested, staged_partitions))]
            )
        )
        return self._scan(
            map(self._folder, filter(is_requested, unchanged_partitions))
        ).unionByName(filtered_df)

    def _rows_of(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            filesystem.escape_glob(f"{staging_dir}/rows")
        )

    def _publish(self, staging_dir: str) -> None:
        self._swap(
            self._rows_of(staging_dir), self._replaced_by(staging_dir).partitions()
        )

    def _swap(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        order_by: Sequence[Column] = (),
    ) -> None:
        old_files = {
            path: filesystem.find_any_path(self.spark, path, "[^_.]*")
            for path in map(self._folder, partitions)
        }
        self._write(df, "overwrite", order_by)
        # Dynamic overwrite skips partitions with no new rows. Truncate any that kept old files.
        for path, old_file in old_files.items():
            if old_file and filesystem.exists(self.spark, old_file):
                empty_df = empty_table(self.spark, self.schema).drop(*self.partition_by)
                empty_df.write.options(**self.options).save(
                    path, self.format, "overwrite"
                )

    def _write(self, df: DataFrame, mode: str, order_by: Sequence[Column] = ()) -> None:
        # Both shuffles keep small partitions in few files and split skewed ones across tasks.
        if order_by:
            repartitioned_df = df.repartitionByRange(*self.partition_by, *order_by)
        else:
            repartitioned_df = df.select(*self.schema.names).hint(
                "rebalance", *self.partition_by
            )
        writer = (
            repartitioned_df.sortWithinPartitions(
                *self.partition_by, *(order_by or self.sort_by)
            )
            .select(*self._stored_columns())
            .write.options(partitionOverwriteMode="dynamic", **self.options)
        )
        with temporary_settings(df.sparkSession, small_write_settings(df)):
            writer.save(self.path, self.format, mode, list(self.partition_by))

    def _stored_columns(self) -> list[Column | str]:
        return [
            (
                F.coalesce(name, self.defaults[name]).alias(name)
                if name in self.defaults
                else name
            )
            for name in self.schema.names
        ]

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            [self.path, *map(_partition_segment, self.partition_by, partition)]
        )

    def _parse(self, raw_values: Iterable[str | None]) -> Partition:
        return tuple(map(self._parse_value, self.partition_by, raw_values))

    def _parse_value(self, name: str, raw_value: str | None) -> PartitionValue:
        data_type = self.schema[name].dataType
        if raw_value in (None, _NULL_PARTITION_VALUE):
            return None
        if isinstance(data_type, DateType):
            return date.fromisoformat(raw_value)
        return int(raw_value) if isinstance(data_type, IntegralType) else raw_value


def _partition_glob(
    name: str, value_filter: PartitionValue | Set[PartitionValue]
) -> str:
    if isinstance(value_filter, Set):
        return (
            "{"
            + ",".join(_partition_segment(name, value) for value in value_filter)
            + "}"
        )
    return _partition_segment(name, value_filter)


def _partition_segment(name: str, value: PartitionValue) -> str:
    return f"{name}={_NULL_PARTITION_VALUE if value is None else value}"
