"""Publish results to SQL databases, MongoDB and the Spark catalog."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodatlas.schemas import RESULT_POINTS
from moodatlas.session import is_local
from moodatlas.sources.sql_tables import SqlTables
from moodatlas.workspace import materialize, scratch_scope

_JDBC_SETTINGS = "spark.moodatlas.jdbc"
_MONGO_SETTING = "spark.moodatlas.mongodb.url"


@dataclass(frozen=True)
class ViewTables:
    """One ``sentiments_<view>`` table or collection per view, accessed through a Spark connector.

    Attributes:
        format: the connector's data source format.
        table_option: the connector option that specifies the table name.
        options: additional connector options. Excluded from repr as they may contain credentials.
    """

    spark: SparkSession
    format: str
    table_option: str
    options: Mapping[str, str] = field(repr=False)
    prefix: str = "sentiments_"

    def write(
        self, results: DataFrame, views: Sequence[str], mode: str = "overwrite"
    ) -> None:
        """Overwrite or append to each view's table, including views with no results."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
        with scratch_scope(self.spark):
            # Materialize so the results are computed once, in full, before any table is modified.
            results = materialize(results, "results")
            for view in views:
                points = results.filter(F.col("view") == view).select(
                    *RESULT_POINTS.names
                )
                points.write.format(self.format).options(**self._options(view)).mode(
                    mode
                ).save()

    def replace_days(
        self, results: DataFrame, views: Sequence[str], days: Collection[date]
    ) -> None:
        """Upsert the results for ``days``. The connector must replace documents by key on append.

        Connectors cannot delete, so a location that no longer has a result keeps its previous one.
        """
        self.write(results.filter(F.col("date").isin(list(days))), views, "append")

    def is_empty(self, views: Sequence[str]) -> bool:
        """Return whether the tables for all given views are empty."""
        reader = self.spark.read.format(self.format).schema(RESULT_POINTS)
        return all(
            reader.options(**self._options(view)).load().isEmpty() for view in views
        )

    def read(self, views: Sequence[str]) -> DataFrame:
        """Read and union the tables for the given views, adding a ``view`` column."""
        typed_columns = [
            F.col(column.name).cast(column.dataType) for column in RESULT_POINTS
        ]
        tables = (
            self.spark.read.format(self.format)
            .options(**self._options(view))
            .load()
            .select(F.lit(view).alias("view"), *typed_columns)
            for view in views
        )
        return reduce(DataFrame.unionByName, tables)

    def _options(self, view: str) -> dict[str, str]:
        return {**self.options, self.table_option: self.prefix + view}


def open_sql_tables(
    spark: SparkSession,
    url: str,
    user: str | None = None,
    password: str | None = None,
    schema: StructType = RESULT_POINTS,
) -> SqlTables:
    """Open the view tables at a JDBC ``url``. The JDBC driver JAR must be on the classpath."""
    credentials = {"user": user, "password": password}
    properties = {
        name: value for name, value in credentials.items() if value is not None
    }
    return SqlTables(spark, url, properties, schema)


def open_mongo_collections(spark: SparkSession, uri: str, database: str) -> ViewTables:
    """Open the view collections in a MongoDB database. Requires the MongoDB Spark connector."""
    options = {
        "connection.uri": uri,
        "database": database,
        "idFieldList": "location,date",
    }
    return ViewTables(spark, "mongodb", "collection", options)


def get_jdbc_setting(spark: SparkSession, name: str) -> str | None:
    """Return the JDBC ``url``, ``user`` or ``password`` from the session config, if set."""
    return spark.conf.get(f"{_JDBC_SETTINGS}.{name}", None)


def open_configured_databases(spark: SparkSession) -> list[SqlTables | ViewTables]:
    """Open the databases specified in the session config: SQL, MongoDB or both.

    Unlike arguments, config values can be loaded from a protected file to keep credentials private.
    """
    databases = []
    if url := get_jdbc_setting(spark, "url"):
        user = get_jdbc_setting(spark, "user")
        password = get_jdbc_setting(spark, "password")
        databases.append(open_sql_tables(spark, url, user, password))
    if url := spark.conf.get(_MONGO_SETTING, None):
        database_name = unquote(urlsplit(url).path.lstrip("/"))
        if not database_name:
            raise ValueError(
                f"{_MONGO_SETTING} must have the form mongodb://<host>/<database>"
            )
        databases.append(open_mongo_collections(spark, url, database_name))
    if not databases:
        raise ValueError(
            f"set {_JDBC_SETTINGS}.url or {_MONGO_SETTING} to name a database"
        )
    return databases


def embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database, visible only to the driver process."""
    if not is_local(spark):
        raise ValueError("executors cannot reach an embedded database; give a JDBC url")
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:moodatlas_{uuid.uuid4().hex};create=true"


def append_to_catalog(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append to a catalog table, creating it (at ``path``, if given) if it does not exist."""
    writer = df.write.mode("append")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
