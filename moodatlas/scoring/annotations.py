"""Scoring from the precomputed output of an external model.

The model produces an array of annotations per post. Each has a ``metadata`` map containing the
class probabilities as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.functions.numbers import parse_finite
from moodatlas.operators.execution import with_column_once
from moodatlas.scoring import POSITIVE


def score_by_key(metadata: Column, key: str = POSITIVE) -> Column:
    """Parse the metadata value for ``key``, returning null unless it is a finite number."""
    return parse_finite(F.try_element_at(metadata, F.lit(key)))


def score_by_position(metadata: Column, position: int) -> Column:
    """Parse the metadata value at the 1-based ``position`` as a number, regardless of its key."""
    return parse_finite(F.try_element_at(F.map_values(metadata), F.lit(position)))


def _explode_distinct_annotations(annotations: DataFrame, **exprs: Column) -> DataFrame:
    """Explode to one row per ``post_id`` and ``position``, evaluating ``exprs`` on ``metadata``.

    Input rows with the same ``post_id`` are duplicates. Deduplication runs after the numeric
    values are extracted from the maps, so only narrow rows are shuffled.
    """
    exploded = annotations.select(
        "post_id", F.posexplode("annotations.metadata").alias("index", "metadata")
    )
    for name, expr in exprs.items():
        exploded = with_column_once(exploded, name, expr)
    return exploded.select(
        "post_id", (F.col("index") + 1).alias("position"), *exprs
    ).distinct()


def unpack_annotations(annotations: DataFrame) -> DataFrame:
    """Extract each annotation's ``score`` by key and its ``second_value`` by position.

    The two differ when the model stored its keys in a different order.
    """
    metadata = F.col("metadata")
    return _explode_distinct_annotations(
        annotations,
        score=score_by_key(metadata),
        second_value=score_by_position(metadata, 2),
    )


def keep_first_annotation(annotations: DataFrame) -> DataFrame:
    """Keep only the first annotation of each post."""
    return annotations.withColumn("annotations", F.slice("annotations", 1, 1))


class AnnotationScorer:
    """Scores posts from stored annotations, one row per annotation, dropping unannotated posts.

    ``sentiment`` is null when an annotation has no finite number for ``key``.

    The scores are shuffled again for the join instead of reusing the deduplication shuffle.
    This plan shape lets adaptive query execution split the skewed partition of a heavily
    duplicated post.
    """

    def __init__(self, annotations: DataFrame, key: str = POSITIVE) -> None:
        score = score_by_key(F.col("metadata"), key)
        self._scores = _explode_distinct_annotations(annotations, sentiment=score).drop(
            "position"
        )

    def __call__(self, posts: DataFrame) -> DataFrame:
        return posts.join(self._scores, "post_id")
