"""Working storage in the folder that all executors share, named by ``spark.checkpoint.dir``.

Intermediate tables live there rather than on executors, so losing an executor costs a reread and
never a whole job. Returned DataFrames read these tables lazily, so they stay until the end of the
``scratch_scope`` in which they were made, and for good if there is none.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from moodatlas.filesystem import escape_glob, resolve_path
from moodatlas.session import is_local, temporary_settings

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


@cache
def _get_local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="moodatlas-")).as_uri()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary one only in local mode."""
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local(spark):
        return _get_local_temp_folder()
    raise RuntimeError(
        f"set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, with a name starting with ``prefix``."""
    app_id = spark.sparkContext.applicationId
    folder = (
        f"{get_shared_folder(spark)}/moodatlas-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders allocated by ``new_folder_path`` within this scope."""
    scratch_folders: list[str] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            filesystem, path = resolve_path(spark, folder)
            filesystem.delete(path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a DataFrame that scans the result.

    This truncates the lineage, freezes nondeterministic values and gives Spark accurate sizes.
    """
    return materialize_in(df, new_folder_path(df.sparkSession, prefix))


def materialize_in(df: DataFrame, folder: str) -> DataFrame:
    """Materialize ``df`` in an unused ``folder``, which may outlive the current scope."""
    spark = df.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))
