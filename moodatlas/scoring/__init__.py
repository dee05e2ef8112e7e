"""Pluggable sentiment scorers.

A scorer takes cleaned posts and adds a double column ``sentiment``, ranging from 0 (most
negative) to 1 (most positive). Jobs accept any callable that follows this contract.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

Scorer = Callable[[DataFrame], DataFrame]

NEUTRAL_SCORE = 0.5
POSITIVE = "positive"
NEGATIVE = "negative"
