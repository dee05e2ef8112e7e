"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}\p{M}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or its lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant(values: object, data_type: str) -> Column:
    """Build a literal from nested lists and dictionaries in one call, regardless of size."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def search_sorted(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements that are at most ``value``, using binary search.

    ``sorted_array`` must have ``length`` elements in ascending order. Returns 0 for a null value.
    """
    strides = [1 << power for power in reversed(range(length.bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_array, index + stride - 1) <= value
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(constant(strides, "array<int>"), F.lit(0), advance)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def word_hashes(text: Column) -> Column:
    """Split text into lower-cased alphanumeric words and return their 64-bit hashes in order."""
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word))
