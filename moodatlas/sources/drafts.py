"""Staged writes: keep a merge's full output under the table directory until it is published.

Spark overwrites partitions with a series of deletes and renames. If the application crashes
midway, a plain overwrite can be retried. A merge cannot, because its unchanged rows came from a
partition that is now deleted. The staged copy makes those rows recoverable.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from moodatlas import filesystem

# Readers ignore names that start with an underscore.
_STAGING_DIR = "_drafts"
_COMPLETE_MARKER = "_complete"
_RECOVERED_MARKER = "_recovered"

StagingCallback = Callable[[str], None]


def stage_and_publish(
    spark: SparkSession,
    table_path: str,
    stage: StagingCallback,
    publish: StagingCallback,
) -> None:
    """Run ``stage``, then ``publish``, on a new directory that is kept only if publishing fails."""
    staging_dir = f"{table_path}/{_STAGING_DIR}/{uuid.uuid4().hex}"
    fs, staging_path = filesystem.resolve_path(spark, staging_dir)
    _, marker_path = filesystem.resolve_path(spark, f"{staging_dir}/{_COMPLETE_MARKER}")
    try:
        stage(staging_dir)
        filesystem.make_folder(spark, f"{staging_dir}/{_COMPLETE_MARKER}")
        publish(staging_dir)
        # Delete the marker first so a partially deleted directory is never treated as complete.
        fs.delete(marker_path, True)
    finally:
        if not fs.exists(marker_path):
            fs.delete(staging_path, True)


def list_pending_writes(spark: SparkSession, table_path: str) -> list[str]:
    """List fully staged writes not confirmed as published (at most one with a single writer)."""
    markers = filesystem.find_folders(
        spark, table_path, f"{_STAGING_DIR}/*/{_COMPLETE_MARKER}"
    )
    staging_dirs = map(posixpath.dirname, markers)
    return [
        path
        for path in staging_dirs
        if not filesystem.exists(spark, f"{path}/{_RECOVERED_MARKER}")
    ]


def recover_pending_write(
    spark: SparkSession, table_path: str, publish: StagingCallback
) -> None:
    """Publish a previous run's pending write and mark it recovered, keeping its staged files."""
    for staging_dir in list_pending_writes(spark, table_path):
        publish(staging_dir)
        filesystem.make_folder(spark, f"{staging_dir}/{_RECOVERED_MARKER}")
