"""Lookups against word lists of any size, such as lexicons or stop words."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodatlas.operators.lookups import lookup_side
from moodatlas.workspace import materialize

MAX_INLINE_WORDS = 100_000
_INLINE_BYTES_PER_WORD = 40
# Tables within these limits are collected in one action, without a separate size check.
_SHORT_TABLE_ROWS, _SHORT_WORD_BYTES = 5_000, 200


class WordLists:
    """Named word lists with exact-match lookups.

    ``entries`` has a ``word`` column, and ``conditions`` maps each list name to the predicate that
    selects its entries. Null and empty words are ignored.

    The lists are inlined into the query plan as hash sets, avoiding a shuffle, if they have at most
    ``max_inline_words`` distinct words and fit in ``40 * max_inline_words`` bytes (4 MB by
    default). Larger lists fall back to a join.
    """

    def __init__(
        self,
        entries: DataFrame,
        conditions: Mapping[str, Column],
        max_inline_words: int = MAX_INLINE_WORDS,
    ) -> None:
        word = F.col("word")
        flags = {
            name: F.coalesce(cond, F.lit(False)) for name, cond in conditions.items()
        }
        is_listed = (word != "") & F.array_contains(F.array(*flags.values()), True)
        self._names = list(conditions)
        flagged = entries.filter(is_listed).withColumns(flags).select(word, *conditions)

        deduped = flagged.groupBy(word).agg(
            *(F.bool_or(name).alias(name) for name in conditions)
        )
        self._inline = _collect_if_small(flagged, deduped, max_inline_words)
        if self._inline is None:
            self._table = lookup_side(deduped)

    def with_matches(self, df: DataFrame, words_col: str) -> DataFrame:
        """Add one array column per list, containing the matching elements of ``words_col``.

        Duplicates are preserved, order is not guaranteed, and a null array yields null.
        """
        if self._inline is None:
            return self._join_matches(df, words_col)
        # Few words match any list, so prefilter on the union before checking each list.
        any_matches = F.expr(f"filter({words_col}, w -> {self._contains('w')})")
        matches = {
            name: F.expr(f"filter(_listed, w -> {self._contains('w', name)})")
            for name in self._names
        }
        return (
            df.withColumn("_listed", any_matches).withColumns(matches).drop("_listed")
        )

    def drop_listed(self, df: DataFrame, column: str) -> DataFrame:
        """Drop rows whose ``column`` value is in any of the lists."""
        if self._inline is None:
            return df.join(self._table, df[column] == self._table["word"], "left_anti")
        return df.filter(~F.expr(self._contains(column)))

    def _contains(self, column: str, name: str | None = None) -> str:
        return _build_in_predicate(
            column, (row.word for row in self._inline if name is None or row[name])
        )

    def _join_matches(self, df: DataFrame, words_col: str) -> DataFrame:
        # Compute matches per distinct array and join them back on its hash. Only the matches are
        # materialized, and only the input columns used downstream are shuffled.
        join_key = F.struct(*(F.xxhash64(F.lit(salt), words_col) for salt in range(2)))
        keyed = df.withColumn("_key", join_key)
        agg_exprs = (
            F.collect_list(F.when(F.col(name), F.col("word"))) for name in self._names
        )
        matches = (
            keyed.select(
                "_key", F.posexplode(F.array_compact(words_col)).alias("_place", "word")
            )
            .join(self._table, "word")
            .distinct()
            .groupBy("_key")
            .agg(*agg_exprs)
            .toDF("_key", *self._names)
        )
        no_matches = F.slice(words_col, 1, 0)
        filled = {name: F.coalesce(name, no_matches) for name in self._names}
        joined = keyed.join(materialize(matches, "matches"), "_key", "left")
        return joined.withColumns(filled).drop("_key")


class StopWords(WordLists):
    """A single list named ``stop_words`` that contains every word in a table."""

    def __init__(
        self, words: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ) -> None:
        super().__init__(words, {"stop_words": F.lit(True)}, max_inline_words)


def _collect_if_small(
    entries: DataFrame, deduped: DataFrame, max_words: int
) -> list[Row] | None:
    """Collect the entries if small enough to inline. ``deduped`` has one row per distinct word."""

    def can_inline(n_words: int, n_bytes: int | None) -> bool:
        return (
            n_words <= max_words
            and (n_bytes or 0) <= max_words * _INLINE_BYTES_PER_WORD
        )

    size = F.octet_length("word")
    word_if_short = F.when(size <= _SHORT_WORD_BYTES, F.col("word"))
    rows = entries.withColumn("word", word_if_short).take(_SHORT_TABLE_ROWS + 1)
    is_complete = len(rows) <= _SHORT_TABLE_ROWS and all(row.word for row in rows)
    if is_complete and can_inline(
        len(rows), sum(len(row.word.encode()) for row in rows)
    ):
        return rows
    return (
        deduped.collect()
        if can_inline(*deduped.agg(F.count("*"), F.sum(size)).first())
        else None
    )


def _build_in_predicate(column: str, words: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate on ``column`` for ``words``, which Spark runs as a hash lookup.

    ``Column.isin`` would make several JVM calls per word. Words with non-alphanumeric characters
    are hex-encoded to prevent SQL injection.
    """
    literals = [
        f"'{word}'" if word.isalnum() else f"CAST(X'{word.encode().hex()}' AS STRING)"
        for word in sorted(set(words))
    ]
    return f"{column} IN ({', '.join(literals)})" if literals else "false"
