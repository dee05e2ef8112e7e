"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own distribution over the subword pieces of a fixed public vocabulary. A
text's likelihood is summed over all tokenisations, so each language can favour its own
segmentation. The probabilities are learned by expectation-maximisation (EM) over a table of word
counts. Pieces never cross word boundaries, so each distinct word in a batch is scored once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.batches import Batches, map_and_materialize
from moodatlas.llm.corpus import sample_rows, deduplicate_by_id
from moodatlas.llm.expressions import text_or_empty
from moodatlas.llm.piece_lattice import Lattice, Vocabulary
from moodatlas.operators.execution import repartition_if_small
from moodatlas.workspace import materialize

UNDETERMINED = "und"
_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_PSEUDO_COUNT = 0.05
_FOREIGN_WORD_SHARE = 1e-3
_MAX_WORD_CHARS = 4096
_LATTICE_CELLS = 1 << 19


def default_vocabulary() -> Vocabulary:
    """Load the multilingual byte-level vocabulary from the ``TOKENIZER_DIR`` directory."""
    return Vocabulary.from_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )


@dataclass(frozen=True)
class LanguageModels:
    """Piece log-probabilities: one row per language, then one per background model, if any."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_probs: np.ndarray


def train_language_models(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    *,
    max_docs_per_language: int = 1000,
    n_iterations: int = 4,
) -> LanguageModels:
    """Train one model per ``lang`` on the ``text`` of up to ``max_docs_per_language`` documents.

    Model size is bounded by the vocabulary and a limit of 256 languages; exceeding the limit raises
    an error. Rows with a null id, a null language or no letters are ignored, and rows are
    deduplicated by id. Empty input produces a model with no languages.
    """
    vocabulary = vocabulary or default_vocabulary()
    labelled_df = deduplicate_by_id(
        docs.select("doc_id", "text", "lang").dropna(subset="lang")
    )
    sample_df = (
        sample_rows(labelled_df, max_docs_per_language, "lang")
        .select("lang", text_or_empty().alias("text"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    partial_counts_df = map_and_materialize(
        sample_df, _count_words, "lang string, word string, n bigint", "words"
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    languages = tuple(
        sorted(row.lang for row in word_counts_df.select("lang").distinct().collect())
    )

    word_counts_df = repartition_if_small(word_counts_df)
    initial_counts = np.zeros((len(languages), len(vocabulary.pieces)))
    models = LanguageModels(vocabulary, languages, _log_probs(initial_counts))
    for _ in range(n_iterations if languages else 0):
        models = LanguageModels(
            vocabulary, languages, _log_probs(_expected_counts(word_counts_df, models))
        )
    return models


def with_background_models(models: LanguageModels) -> LanguageModels:
    """Add two background models that a language must outscore to be predicted.

    The first is uniform over all pieces, and captures gibberish and unseen scripts. The second uses
    the byte frequencies of the trained languages, and captures unseen languages in the same script.
    A language closely related to a trained one can still be misclassified as that language.
    """
    if not models.languages:
        return models
    pieces = models.vocabulary.pieces
    lang_log_probs = models.log_probs[: len(models.languages)]
    lengths = np.array([len(piece) for piece in pieces])
    piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
    byte_freqs = np.bincount(
        piece_bytes, np.repeat(np.exp(lang_log_probs).sum(axis=0), lengths)
    )
    byte_model = np.where(
        lengths == 1,
        np.log(byte_freqs[piece_bytes[lengths.cumsum() - 1]] / byte_freqs.sum()),
        -np.inf,
    )
    uniform_model = np.full(len(pieces), -np.log(len(pieces)))
    return replace(
        models,
        log_probs=np.vstack(
            [lang_log_probs, uniform_model, byte_model], dtype=np.float32
        ),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred``, and ``score`` from 0 to 1.

    Predictions use only the text: all its words, lower-cased and stripped of non-letters. A token
    of more than 4,096 characters without whitespace is split into several words. The score is the
    language's posterior, with the log-likelihood of ``n`` words scaled by ``1 / sqrt(n)`` because
    words are not independent. It is relative and does not imply that any language fits well, unless
    the models come from ``with_background_models``: a text that scores highest under a background
    model gets ``und`` and 0.

    Null texts and texts without letters get ``und`` and 0, as does every text if no language was
    trained. Ties are broken by language name. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    labels = pa.array([*models.languages, UNDETERMINED])

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            lang_indices, scores = _predict_languages(models, batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(lang_indices),
                    "score": scores,
                }
            )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    schema = "doc_id bigint, lang_pred string, score double"
    return map_and_materialize(
        repartition_if_small(texts_df), predict_batches, schema, "languages"
    )


def _words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Tokenise texts and return each word's row index and id, plus the dictionary the ids index."""
    tokens = pc.utf8_split_whitespace(texts.cast(pa.string()))
    if pc.any(pc.greater(pc.binary_length(tokens.values), _MAX_WORD_CHARS)).as_py():
        chunked_tokens = (
            re.findall(rf"\S{{1,{_MAX_WORD_CHARS}}}", text.as_py()) for text in texts
        )
        tokens = pa.array(chunked_tokens, tokens.type)
    encoded_tokens = tokens.values.dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+", ""
    )
    words = pc.if_else(
        pc.match_substring_regex(letters, r"\pL"), letters, None
    ).dictionary_encode()
    word_ids = words.indices.fill_null(-1).to_numpy()[encoded_tokens.indices.to_numpy()]
    is_word = word_ids >= 0
    return (
        tokens.value_parent_indices().to_numpy()[is_word],
        word_ids[is_word],
        words.dictionary,
    )


def _iter_lattices(
    models: LanguageModels, words: pa.StringArray
) -> Iterator[tuple[slice, Lattice]]:
    """Yield consecutive word slices and their lattices, sized for a forward pass of all models."""
    cumulative_cells = (pc.binary_length(words).to_numpy() + 2).cumsum() * len(
        models.log_probs
    )
    bounds = np.flatnonzero(
        np.diff(cumulative_cells // _LATTICE_CELLS, prepend=-1, append=-1)
    )
    for start, stop in pairwise(bounds.tolist()):
        yield slice(start, stop), Lattice(models.vocabulary, words[start:stop])


def _predict_languages(
    models: LanguageModels, texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (``len(models.languages)`` if undetermined) and score."""
    n_languages = len(models.languages)
    if not n_languages:
        return np.zeros(len(texts), int), np.zeros(len(texts))
    row_indices, word_ids, words = _words(texts)
    word_scores = np.empty((len(models.log_probs), len(words)), np.float32)
    for word_slice, lattice in _iter_lattices(models, words):
        word_scores[:, word_slice] = lattice.log_likelihoods(models.log_probs)
    if len(word_scores) > n_languages:
        # Allow for a few foreign words, so one long key or address cannot outweigh the prose.
        foreign_scores = word_scores[n_languages:].max(axis=0) + np.log(
            _FOREIGN_WORD_SHARE
        )
        word_scores[:n_languages] = np.logaddexp(
            word_scores[:n_languages], foreign_scores
        )
    text_scores = np.array(
        [
            np.bincount(row_indices, scores[word_ids], len(texts))
            for scores in word_scores
        ]
    )
    n_words = np.bincount(row_indices, minlength=len(texts))
    logits = (text_scores - text_scores.max(axis=0)) / np.sqrt(n_words.clip(1))
    lang_indices = np.where(
        n_words > 0, logits.argmax(axis=0).clip(max=n_languages), n_languages
    )
    return lang_indices, np.where(
        lang_indices < n_languages, 1 / np.exp(logits).sum(axis=0), 0.0
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        row_indices, word_ids, words = _words(batch["text"])
        occurrences = pa.table(
            {"lang": batch["lang"].take(row_indices), "word": words.take(word_ids)}
        )
        counts = occurrences.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _expected_counts(word_counts_df: DataFrame, models: LanguageModels) -> np.ndarray:
    """Run the EM expectation step. The result has at most one value per language and piece."""

    def compute_partial_counts(batches: Batches) -> Batches:
        counts = np.zeros(models.log_probs.shape)
        for batch in batches:
            for lang_index, language in enumerate(models.languages):
                lang_batch = batch.filter(pc.equal(batch["lang"], language))
                for word_slice, lattice in _iter_lattices(
                    models, lang_batch["word"].cast(pa.string())
                ):
                    word_counts = lang_batch["n"][word_slice].to_numpy()
                    counts[lang_index] += lattice.expected_counts(
                        models.log_probs[lang_index], word_counts
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.ravel()[nonzero_indices]}
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partial_counts, "cell bigint, n double"
    )
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(models.log_probs.shape)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _log_probs(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PSEUDO_COUNT
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)
