"""I-Match fingerprints with lexicon randomisation.

The lexicon contains terms with mid-range inverse document frequency (IDF): common words are
uninformative, and very rare ones are often noise. A document's primary signature hashes its sorted,
distinct lexicon terms. Changing one term changes that hash, so additional signatures hash random
subsets of the lexicon, some of which are unaffected by a given edit (Kolcz, Chowdhury and
Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization", 2004). Several subset sizes are used to handle both short and long documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.corpus import deduplicate_by_id
from moodatlas.llm.expressions import constant, let, text_or_empty, word_hashes
from moodatlas.operators.execution import repartition_if_small
from moodatlas.operators.lookups import lookup_side
from moodatlas.workspace import materialize

_SEPARATOR = ":"


@dataclass(frozen=True)
class LexiconSubsets:
    """``n_draws`` random lexicon permutations, truncated at each descending fraction in ``shares``."""

    n_draws: int = 8
    shares: tuple[float, ...] = (1 / 2, 1 / 8, 1 / 32, 1 / 128, 1 / 512)
    seed: int = 0

    def __post_init__(self) -> None:
        bounds = [1, *self.shares, 0]
        if (
            self.n_draws < 1
            or not self.shares
            or sorted(set(bounds), reverse=True) != bounds
        ):
            raise ValueError(
                "there must be a draw, and shares that descend between 1 and 0"
            )

    def differing_terms(self) -> list[int]:
        """Return the estimated number of differing terms for each count of matching subsets."""

        def expected_mismatches(n_differing: int) -> float:
            return self.n_draws * sum(
                1 - (1 - fraction) ** n_differing for fraction in self.shares
            )

        n_subsets = self.n_draws * len(self.shares)
        candidates = range(1, 1 << 31)
        return [
            1
            + bisect_left(
                candidates, n_subsets - max(n_matching, 0.5), key=expected_mismatches
            )
            for n_matching in range(n_subsets + 1)
        ]


DEFAULT_SUBSETS = LexiconSubsets()


def _distinct_terms() -> Column:
    return F.array_distinct(word_hashes(text_or_empty()))


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = (0.2, 0.8)
) -> DataFrame:
    """Return the hashed ``term`` and ``n_docs`` of each word in an inclusive normalised IDF range.

    Normalised IDF is ``log(N / n_docs) / log(N)`` over all ``N`` documents: 0 for a word that
    appears in every document, and 1 for a word that appears in only one. Words are lower-cased
    sequences of letters and digits. Input rows are handled as in ``fingerprint_documents``.
    """
    texts_df = deduplicate_by_id(docs.select("doc_id", "text"))
    n_texts = texts_df.count()
    max_doc_freq, min_doc_freq = (round(n_texts ** (1 - idf), 6) for idf in idf_range)
    terms_df = repartition_if_small(texts_df).select(
        F.explode(_distinct_terms()).alias("term")
    )
    counts_df = terms_df.groupBy("term").agg(F.count("*").alias("n_docs"))
    return materialize(
        counts_df.filter(F.col("n_docs").between(min_doc_freq, max_doc_freq)), "lexicon"
    )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    subsets: LexiconSubsets = DEFAULT_SUBSETS,
    min_terms: int = 5,
) -> DataFrame:
    """Return each document's ``doc_id`` and a ``fingerprint`` that depends only on its text.

    A fingerprint is a colon-separated string of the lexicon term count, the hash of those terms,
    and one hash per subset. The field is empty if the subset contains none of the terms. A text
    with fewer than ``min_terms`` lexicon terms is hashed in full, so only exact duplicates match.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped,
    and rows are deduplicated by id, keeping the greatest text. Other columns are ignored, and empty
    input produces empty output.
    """
    texts_df = repartition_if_small(deduplicate_by_id(docs.select("doc_id", "text")))
    lookup_df = lookup_side(lexicon.select("term")).withColumn("is_known", F.lit(True))
    # Prepend the full-text hash as the first term so that every document keeps at least one row.
    hashes = F.array_prepend(
        _distinct_terms(), F.xxhash64(F.lit("whole"), text_or_empty())
    )
    is_text_hash = F.col("place") == 0
    # After the lexicon lookup, 32 bits are enough to distinguish terms.
    truncated_hash = F.shiftright("term", 32).cast("int")
    doc_terms_df = (
        texts_df.select("doc_id", F.posexplode(hashes).alias("place", "term"))
        .join(lookup_df, "term", "left")
        .filter(is_text_hash | F.col("is_known"))
        .groupBy("doc_id")
        .agg(
            F.max(F.when(is_text_hash, F.col("term"))).alias("text_hash"),
            F.sort_array(F.collect_list(F.when(~is_text_hash, truncated_hash))).alias(
                "terms"
            ),
        )
    )
    terms = F.col("terms")
    draws = F.sequence(F.lit(1), F.lit(subsets.n_draws))
    salts = F.transform(draws, lambda draw: F.hash(draw, F.lit(subsets.seed)))
    signatures = F.flatten(
        F.transform(salts, lambda salt: _nested_signatures(terms, salt, subsets.shares))
    )
    term_fingerprint = F.concat_ws(
        _SEPARATOR, F.size(terms).cast("string"), _signature(terms), signatures
    )
    text_fingerprint = F.concat_ws(_SEPARATOR, F.lit("0"), F.hex("text_hash"))
    fingerprint = F.when(
        F.size(terms) >= max(min_terms, 1), term_fingerprint
    ).otherwise(text_fingerprint)
    return doc_terms_df.select("doc_id", fingerprint.alias("fingerprint"))


def _signature(terms: Column) -> Column:
    return F.when(F.size(terms) > 0, F.hex(F.xxhash64(terms))).otherwise("")


def _nested_signatures(
    terms: Column, salt: Column, fractions: Sequence[float]
) -> Column:
    """Return the signatures for one draw, filtering each subset from the next larger one."""
    if not fractions:
        return F.array().cast("array<string>")
    cutoff = int((fractions[0] - 0.5) * (1 << 32))
    return let(
        F.filter(terms, lambda term: F.hash(term.bitwiseXOR(salt)) < cutoff),
        lambda subset: F.concat(
            F.array(_signature(subset)), _nested_signatures(subset, salt, fractions[1:])
        ),
    )


def estimate_similarity(
    left: Column, right: Column, subsets: LexiconSubsets = DEFAULT_SUBSETS
) -> Column:
    """Estimate the Jaccard similarity of two documents' lexicon terms, from 0 to 1.

    The more terms differ, the fewer subset signatures match, so the match count gives an estimate
    of the number of differing terms. Returns 1 for identical fingerprints, 0 if they share no
    signature, and null if either is null.
    """
    n_subsets = subsets.n_draws * len(subsets.shares)
    left_sigs, right_sigs = (
        F.slice(F.split(side, _SEPARATOR), 3, n_subsets) for side in (left, right)
    )
    n_left, n_right = (
        F.substring_index(side, _SEPARATOR, 1).cast("long") for side in (left, right)
    )

    def estimate_jaccard(matching_sigs: Column) -> Column:
        n_differing = constant(subsets.differing_terms(), "array<bigint>")[
            F.size(matching_sigs)
        ]
        n_differing = F.greatest(n_differing, F.abs(n_left - n_right))
        jaccard = (n_left + n_right - n_differing) / (n_left + n_right + n_differing)
        has_nonempty_match = F.exists(matching_sigs, lambda signature: signature != "")
        return F.when(has_nonempty_match, F.greatest(jaccard, F.lit(0.0))).otherwise(
            0.0
        )

    matching_sigs = F.array_compact(
        F.zip_with(left_sigs, right_sigs, lambda a, b: F.when(a == b, a))
    )
    return F.when(left == right, 1.0).when(
        left != right, let(matching_sigs, estimate_jaccard)
    )
