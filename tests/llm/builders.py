"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodatlas.llm.corpus import TABLES
from tests.builders import make_df
from tests.comparison import physical_plan

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "size",
    "shard",
    "slot",
    "row",
    "rank",
    "node",
    "group",
    "component_id",
    "kept",
    "line",
    "position",
    "range",
    "term",
    "words",
    "seed",
    "score",
    "lang_pred",
    "rate",
    "copies",
    "domain",
    "quality",
    "host",
    "matches",
    "fingerprint",
    "part",
    "n_lines",
    "item_id",
    "a.b",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents from a single source, with IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, TABLES["documents"])


def make_docs_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and all ``CONFLICTING_COLUMN_NAMES``."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, typed as maps so they cannot be compared or hashed."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.create_map(F.lit("a"), F.lit(1)))
    )


def words(
    rng: Random, n_words: int, stem: str = "w", vocabulary: int = 5000
) -> list[str]:
    return [f"{stem}{rng.randrange(vocabulary)}" for _ in range(n_words)]


def random_text(
    rng: Random, n_words: int, syllables: str = "th er on an re he in ed nd ha"
) -> str:
    """Generate text of ``n_words`` synthetic words built from ``syllables``."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).fetchall()


def get_shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning scheme of each shuffle in a formatted plan."""
    return re.findall(r"\) Exchange\n.*\nArguments: (\w+)", plan)


def assert_no_python(df: DataFrame, upstream_plans: Iterable[str] = ()) -> None:
    for plan in (*upstream_plans, physical_plan(df)):
        assert not re.findall("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
