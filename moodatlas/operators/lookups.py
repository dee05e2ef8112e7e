"""Join helpers for lookup tables that are usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodatlas.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20


def lookup_side(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Prepare the small side of a join whose large side may have skewed keys.

    Measure ``rows`` and broadcast them if they fit in ``max_bytes``. Otherwise materialize them, so
    the join shuffles two plain scans and adaptive query execution can split skewed partitions.
    """
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(rows) if size_bytes <= max_bytes else materialize(rows, "lookup")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
