"""Load input tables from ``<data_dir>/<name>.parquet``, either a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodatlas.filesystem import escape_glob, exists
from moodatlas.operators.execution import repartition_if_small
from moodatlas.schemas import INPUT_TABLES, validate_schema


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return True if the input table ``name`` exists in ``data_dir``."""
    return exists(spark, f"{data_dir}/{name}.parquet")


def load_table(
    spark: SparkSession, data_dir: str, name: str, *, check: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    With ``check``, validate the stored schema against the declared schema first. Jobs that publish
    results enable this, because a missing column would otherwise be read as nulls.
    """
    path = escape_glob(f"{data_dir}/{name}.parquet")
    expected_schema = INPUT_TABLES[name]
    if not check:
        return spark.read.schema(expected_schema).parquet(path)
    df = spark.read.parquet(path)
    validate_schema(df.schema, expected_schema, name)
    return df.select(*expected_schema.names)


def load_texts(
    spark: SparkSession, data_dir: str, name: str, *, check: bool = False
) -> DataFrame:
    """Call ``load_table`` and repartition small tables so text cleaning uses all cores."""
    return repartition_if_small(load_table(spark, data_dir, name, check=check))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
