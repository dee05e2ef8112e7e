"""Sentiment analysis of public posts by location, day and topic, built on Spark.

``functions`` provides column expressions, ``operators`` and ``scoring`` provide DataFrame
transformations, ``sources`` handles storage I/O, ``streaming`` updates results incrementally as
files arrive, and ``plans`` composes all of these into jobs.
"""

from moodatlas.study import DEFAULT_STUDY, Study

__all__ = ["DEFAULT_STUDY", "Study"]
