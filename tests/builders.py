"""Helpers for building small test input tables. All posts are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodatlas.schemas import INPUT_TABLES

DAY = date(2022, 3, 10)
NEXT_DAY = date(2022, 3, 11)

LEXICON = [
    *({"term": term, "polarity": 1} for term in ("peace", "hope", "support")),
    *({"term": term, "polarity": -1} for term in ("war", "attack", "fear")),
]


def make_post(tweet: str | None = "hope for all", day: date = DAY, **overrides) -> dict:
    """Build a ``country_posts`` row whose default values pass the main job's filters."""
    country = overrides.get("country", "Chile")
    defaults = {
        "tweet": tweet,
        "lang": "en",
        "near": country,
        "country": country,
        "feed": "ukraine",
        "post_date": day.isoformat(),
        "post_time": "12:00:00",
        "batch_date": day,
        "arrived_at": datetime(day.year, day.month, day.day, 23),
    }
    return defaults | overrides


def make_hit(ingest_seq: int, link: str | None, **overrides) -> dict:
    """Build a ``city_posts`` row."""
    return make_post(
        **({"ingest_seq": ingest_seq, "link": link, "city": "Arica"} | overrides)
    )


def make_document(
    doc_id: int, doc_date: str | None, sentiment: float | None = 0.5, **overrides
) -> dict:
    """Build a ``store_documents`` row."""
    defaults = {"view_name": "overall", "location": "Chile", "post_count": 10}
    return (
        defaults
        | {"doc_id": doc_id, "doc_date": doc_date, "sentiment": sentiment}
        | overrides
    )


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from tuples or dicts, given a schema, DDL string or input table name."""
    if isinstance(schema, str):
        schema = INPUT_TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to ``texts`` and return a mapping from input to result."""
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(df.text)).collect())


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write input tables to ``folder`` and return its path for use as a job's ``data_dir``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write text files under ``root``, preserving line endings, and return ``root``."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def list_data_files(folder: Path) -> set[Path]:
    """List the data files under ``folder``. Spark's file names are unique, so rewrites show up."""
    files = set(folder.rglob("part-*"))
    assert files, f"no data below {folder}"
    return files
