"""Directory helpers built on the Hadoop FileSystem API, for any storage Spark can read."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import SparkSession

# Listing a few months of daily partitions on the driver is faster than launching a Spark job.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "128"}


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, percent-encoded URI that resolves the same way on every node."""
    filesystem, hadoop_path = resolve_path(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath().rstrip('/'))}"


def _glob(spark: SparkSession, root: str, pattern: str):
    filesystem, hadoop_path = resolve_path(spark, f"{escape_glob(root)}/{pattern}")
    return filesystem.globStatus(hadoop_path) or []


def find_folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List directories under ``root`` matching a glob ``pattern``; empty if ``root`` is missing."""
    matches = _glob(spark, root, pattern)
    return [match.getPath().toString() for match in matches if match.isDirectory()]


def find_any_path(spark: SparkSession, root: str, pattern: str) -> str | None:
    """Return an arbitrary path under ``root`` matching a glob ``pattern``, or ``None``."""
    matches = _glob(spark, root, pattern)
    return matches[0].getPath().toString() if matches else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")
