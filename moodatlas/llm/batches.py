"""Helpers for running Python functions over size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodatlas.session import temporary_settings
from moodatlas.workspace import materialize

Batches = Iterator[pa.RecordBatch]

_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def map_and_materialize(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str, label: str
) -> DataFrame:
    """Apply ``func`` to ``df`` once and materialize the result in the shared folder.

    Batches are limited by bytes as well as row count, so long texts cannot exhaust worker memory.
    """
    with temporary_settings(df.sparkSession, _BATCH_SETTINGS):
        return materialize(df.mapInArrow(func, schema), label)


def as_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each list in a numeric Arrow list array."""
    values = lists.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(lists.offsets.to_numpy().tolist())
    ]


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array from NumPy arrays. This is the inverse of ``as_arrays``."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays])
    )
