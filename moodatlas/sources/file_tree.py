"""Restore directory trees of text files from a table and read them by relative path."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas import filesystem
from moodatlas.session import temporary_settings

# Spark skips names that start with "_" or ".", and cannot open names with ":". Restored paths
# percent-encode these characters, along with any "%" that could be mistaken for an escape.
_ESCAPES = (
    ("%(?=25|3A|5F|2E)", "%", "%25"),
    (":", ":", "%3A"),
    ("(?<![^/])_", "_", "%5F"),
    (r"(?<![^/])\.", ".", "%2E"),
)


def _escape_path(file_path: Column) -> Column:
    for pattern, _, escaped in _ESCAPES:
        file_path = F.regexp_replace(file_path, pattern, escaped)
    return file_path


def _unescape_path(stored_path: Column) -> Column:
    for _, character, escaped in reversed(_ESCAPES):
        stored_path = F.replace(stored_path, F.lit(escaped), F.lit(character))
    return stored_path


def file_modification_time() -> Column:
    """Return the modification time of each row's source file as a UTC ``timestamp_ntz``."""
    epoch_micros = F.unix_micros("_metadata.file_modification_time")
    return F.timestamp_add(
        "MICROSECOND", epoch_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def lay_out(files: DataFrame, root: str) -> None:
    """Write each row's ``file_text`` (string or binary) to ``<root>/<file_path>`` on executors.

    Each file is written to a hidden temporary path and then renamed, so executor loss or a
    duplicate task cannot leave a partial file. Path traversal outside ``root`` is not possible,
    because the leading dot of ``..`` is escaped like any other leading dot.
    """
    spark = files.sparkSession
    filesystem.make_folder(spark, root)
    root_uri = filesystem.as_uri(spark, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.part"
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.create_dir(posixpath.dirname(f"{base_path}/{path}"))
                fs.move(temp_path, f"{base_path}/{path}")
            yield batch.select(["path"])

    contents = files.select(
        _escape_path(F.col("file_path")).alias("path"),
        F.col("file_text").cast("binary").alias("content"),
    )
    # Each row holds a whole file, so the default batch of thousands of rows may not fit in memory.
    with temporary_settings(spark, {"spark.sql.parquet.columnarReaderBatchSize": "16"}):
        contents.mapInArrow(write_files, "path string").write.format("noop").mode(
            "append"
        ).save()


@dataclass(frozen=True)
class FileTree:
    """A filtered set of files under ``root``.

    Attributes:
        folders: glob for the directories to scan, relative to ``root``. Others are not listed.
        names: glob for the file names.
        condition: predicate on ``file_path``, which Spark pushes down to the file listing.
        attributes: additional per-file columns derived from ``file_path`` or ``modified_at``.
    """

    spark: SparkSession
    root: str
    folders: str = ""
    names: str = "*.csv"
    condition: Column | None = None
    attributes: Mapping[str, Column] = field(default_factory=dict)

    @property
    def file_columns(self) -> list[str]:
        """The file metadata columns: ``file_path`` and the ``attributes``."""
        return ["file_path", *self.attributes]

    def whole_files(self) -> DataFrame:
        """Read each non-empty file's ``file_columns``, ``uri``, ``file_size`` and text (``value``)."""
        files = self._whole_scan.select(
            self._relative_path(F.col("_metadata.file_path")),
            file_modification_time().alias("modified_at"),
            F.col("_metadata.file_path").alias("uri"),
            "_metadata.file_size",
            F.col("content").cast("string").alias("value"),
        )
        return (
            self._filter(files).withColumns(dict(self.attributes)).drop("modified_at")
        )

    def lines(self) -> DataFrame:
        """Read each line as ``value``, with its ``uri``, ``file_size`` and ``block`` offset.

        ``condition`` is not applied, as Spark would evaluate it per line. Join on ``uri`` instead.
        """
        return self._scan("text", lineSep="\n").select(
            F.col("_metadata.file_path").alias("uri"),
            "_metadata.file_size",
            F.col("_metadata.file_block_start").alias("block"),
            "value",
        )

    def paths(self) -> DataFrame:
        """Return the ``file_path`` of every file, including the empty files that a scan skips.

        The paths come from Spark's existing file index for the scan and stay in the JVM.
        """
        jvm = self.spark._jvm
        to_scala_seq = getattr(
            jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        uris = to_scala_seq(self._whole_scan._jdf.inputFiles())
        string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
        uris_jdf = self.spark._jsparkSession.createDataset(uris, string_encoder).toDF()
        paths = DataFrame(uris_jdf, self.spark).select(
            self._relative_path(F.col("value"))
        )
        return self._filter(paths)

    @cached_property
    def _whole_scan(self) -> DataFrame:
        return self._scan("binaryFile")

    def _scan(self, file_format: str, **options: str) -> DataFrame:
        if not filesystem.exists(self.spark, self.root):
            raise FileNotFoundError(f"there is no folder {self.root}")
        folders = filesystem.find_folders(self.spark, self.root, self.folders)
        reader = self.spark.read.options(
            recursiveFileLookup="true", pathGlobFilter=self.names
        )
        with temporary_settings(self.spark, filesystem.LISTING_SETTINGS):
            return reader.load(
                list(map(filesystem.escape_glob, folders)), file_format, **options
            )

    def _filter(self, df: DataFrame) -> DataFrame:
        return df if self.condition is None else df.filter(self.condition)

    def _relative_path(self, uri: Column) -> Column:
        depth = urlsplit(filesystem.as_uri(self.spark, self.root)).path.count("/")
        root_prefix = rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
        encoded_path = F.regexp_replace(uri, root_prefix, "")
        # A plus sign is literal in a path, but url_decode would convert it to a space.
        stored_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return _unescape_path(stored_path).alias("file_path")
