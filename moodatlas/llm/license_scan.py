"""Licence detection by sentence matching.

A text is split into sentences, each is normalised and mapped to the identifiers of the sentence
patterns it matches, and ordered rules are applied to the sequence of identifiers (German, Manabe
and Inoue, "A Sentence-Matching Method for Automatic License Identification", 2010). This
distinguishes licences that differ by one clause, and a mere mention of a licence is not treated as
a grant. All matching uses row-level expressions, so the scan needs no shuffle.

A sequence is a string of ``<sentence index>:<identifier>=<version>;`` entries. A rule rewrites the
entries that it matches as ``[<rule index>|<version>|<first sentence>|<last sentence>]``.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.expressions import constant, let, text_or_empty
from moodatlas.llm.license_rules import (
    PREFILTER_KEYWORDS,
    KINDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)
from moodatlas.operators.execution import repartition_if_small, with_column_once

UNKNOWN = "unknown"
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\binc\.)(?<!\bltd\.)\s"
_LEGAL_WORDING = r"\b(?:licensed|license agreement|spdx license identifier)\b"
_MATCH = r"\[([^\]]*)\]"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    keywords: Sequence[str] = PREFILTER_KEYWORDS,
) -> DataFrame:
    """Detect the licences granted anywhere in each text.

    Matching ignores case, punctuation, comment markers and line breaks. Ordinary sentences may
    appear between a rule's sentences, but other licence sentences may not. Custom ``patterns`` need
    prefilter ``keywords``: lower-case substrings, one of which must occur in each matching sentence.

    Returns ``doc_id``, the sorted ``licenses``, the most restrictive ``kind``, ``matches`` with the
    zero-based first and last sentence of each, and the ``unmatched`` identifiers that no rule
    consumed. If no rule matches, the kind is ``unknown`` when identifiers other than ``copyright``
    or ``or_later`` remain, and ``none`` otherwise, including for null or empty text.

    Every input row produces a result, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces empty output.
    """
    for rule in rules:
        if (
            rule.kind not in KINDS
            or not {*re.findall(r"\w+", rule.sentences)} <= patterns.keys()
        ):
            raise ValueError(
                f"the rule for {rule.license} has an unknown kind or sentence"
            )
    texts_df = repartition_if_small(
        docs.select("doc_id", F.lower(text_or_empty()).alias("text"))
    )
    sequences_df = with_column_once(
        texts_df, "sequence", _identifier_sequence(patterns, keywords)
    )
    rewritten_df = with_column_once(
        sequences_df, "ruled", _apply_rules(F.col("sequence"), rules)
    )
    matches_df = with_column_once(
        rewritten_df, "matches", _extract_matches(F.col("ruled"), rules)
    )

    unmatched = F.regexp_extract_all("ruled", F.lit(r":(\w+)="))
    is_unknown = F.exists(
        unmatched, lambda sentence_id: ~sentence_id.isin("copyright", "or_later")
    )
    kinds = F.array_intersect(
        constant(KINDS[::-1], "array<string>"), F.col("matches.kind")
    )
    return matches_df.select(
        "doc_id",
        F.sort_array(F.array_distinct(F.col("matches.license"))).alias("licenses"),
        F.coalesce(F.get(kinds, 0), F.when(is_unknown, UNKNOWN), F.lit("none")).alias(
            "kind"
        ),
        "matches",
        F.array_distinct(unmatched).alias("unmatched"),
    )


def _normalise(sentence: Column) -> Column:
    us_spelling = F.replace(sentence, F.lit("licenc"), F.lit("licens"))
    without_periods = F.regexp_replace(us_spelling, r"(?<!\d)\.|\.(?!\d)", " ")
    return F.trim(F.regexp_replace(without_periods, r"[^\p{L}\p{N}.]+", " "))


def _identifier_sequence(
    patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    def match_sentence(sentence: Column, index: Column) -> Column:
        def format_entry(sentence_id: str, version: Column) -> Column:
            dotted_version = F.regexp_replace(version, r"^\d+$", "$0.0")
            suffix = F.regexp_replace(dotted_version, "^.", "-$0")
            return F.concat(
                index.cast("string"), F.lit(f":{sentence_id}="), suffix, F.lit(";")
            )

        def match_pattern(sentence_id: str, pattern: str) -> Column:
            # The empty group is a fallback for patterns with no version capture group.
            whole_word_pattern = rf"\b(?:{pattern})\b()"
            position = F.regexp_instr(sentence, F.lit(whole_word_pattern))
            entry = format_entry(
                sentence_id, F.regexp_extract(sentence, whole_word_pattern, 1)
            )
            return F.when(
                position > 0, F.struct(position.alias("place"), entry.alias("entry"))
            )

        matches = F.sort_array(
            F.array_compact(F.array(*map(match_pattern, patterns, patterns.values())))
        )
        unknown_entry = F.when(
            sentence.rlike(_LEGAL_WORDING), format_entry(UNKNOWN, F.lit(""))
        )
        entries = F.array_join(matches["entry"], "")
        return let(
            entries,
            lambda joined: F.when(joined != "", joined).otherwise(unknown_entry),
        )

    def prefilter_and_match(sentence: Column, index: Column) -> Column:
        has_keyword = reduce(operator.or_, map(sentence.contains, keywords))
        return F.when(
            has_keyword,
            let(
                _normalise(sentence),
                lambda normalised: match_sentence(normalised, index),
            ),
        )

    return F.array_join(
        F.transform(F.split("text", _SENTENCE_END), prefilter_and_match), ""
    )


def _entries_pattern(sentence_ids: Sequence[str]) -> str:
    """Build a regex for these identifiers' entries. Each may repeat, and ``?`` marks it optional."""
    return "".join(
        rf"(?:\d+:{sentence_id.rstrip('?')}=[^;]*;){'*+' if sentence_id.endswith('?') else '++'}"
        for sentence_id in sentence_ids
    )


def _apply_rules(sequence: Column, rules: Sequence[Rule]) -> Column:
    rewritten = sequence
    for rule_index, rule in enumerate(rules):
        first_id, *remaining_ids = rule.sentences.split()
        pattern = (
            rf"(?<![^;\]])(?:{_entries_pattern(PREAMBLE.split())})?"
            rf"(\d+:{first_id}=([^;]*);{_entries_pattern(remaining_ids)})"
        )
        tagged = F.regexp_replace(rewritten, pattern, f"[{rule_index}|$2|$1]")
        rewritten = F.regexp_replace(
            tagged, r"\|(?=(\d+):)(?:[^\]]*;)?(\d+):[^;]*;\]", "|$1|$2]"
        )
    return F.when(sequence == "", "").otherwise(rewritten)


def _extract_matches(rewritten: Column, rules: Sequence[Rule]) -> Column:
    rule_lookup = constant(
        [[rule.license, rule.kind] for rule in rules], "array<array<string>>"
    )

    def parse_match(match: Column) -> Column:
        fields = F.split(match, r"\|")
        rule = rule_lookup[fields[0].cast("int")]
        return F.struct(
            F.replace(rule[0], F.lit("{}"), fields[1]).alias("license"),
            rule[1].alias("kind"),
            fields[2].cast("int").alias("first_sentence"),
            fields[3].cast("int").alias("last_sentence"),
        )

    return F.transform(F.regexp_extract_all(rewritten, F.lit(_MATCH)), parse_match)
