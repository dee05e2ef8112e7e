"""Cluster short texts with a mixture of unigrams, fitted by expectation maximization (EM).

Each text belongs to one cluster, which suits posts better than the mixed membership LDA assumes.
One mixture is fitted per group, with all groups sharing the same iterations. In each iteration,
tasks compute partial expected word counts, Spark sums them, and only that fixed-size table is
collected to the driver.

The input has a zero-based int column ``group`` and a column ``words`` from ``word_indices``.
A word can be any feature the caller counts, such as a hash bucket.
"""

from __future__ import annotations

import sys
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNASSIGNED = -1

_SMOOTHING = 0.1
# Longer texts are down-weighted to this effective word count. At full weight, a text's own
# counts would lock it into its initial cluster.
_MAX_EVIDENCE_WORDS = 5
_FINE_CLUSTERS_PER_CLUSTER = 4
# EM has converged once less than this fraction of the counts moves between clusters. The fine
# clusters only have to be pure enough to merge.
_FINE_TOLERANCE, _FINAL_TOLERANCE = 0.03, 0.005
_MAX_PASSES = 200

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Mixture:
    """Expected counts by group, word and cluster. An extra last word index holds text counts."""

    counts: np.ndarray

    def refit(self, texts: DataFrame) -> Mixture:
        """Run one EM iteration over ``texts``."""
        n_groups, n_rows, n_clusters = self.counts.shape
        cluster_cols = [f"cluster_{cluster}" for cluster in range(n_clusters)]

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((n_clusters, n_groups * n_rows))
            for batch in batches:
                text_idx, row_idx, posteriors = self._posteriors(
                    batch["group"], batch["words"]
                )
                for total, posterior in zip(totals, posteriors):
                    total += np.bincount(row_idx, posterior[text_idx], len(total))
            nonzero_rows = np.flatnonzero(totals.any(axis=0))
            yield pa.record_batch(
                [nonzero_rows, *totals[:, nonzero_rows]], ["row", *cluster_cols]
            )

        schema = ", ".join(["row bigint", *(f"{name} double" for name in cluster_cols)])
        partial_counts = texts.select("group", "words").mapInArrow(count_words, schema)
        summed = partial_counts.groupBy("row").sum(*cluster_cols).toArrow()
        counts = np.zeros((n_groups * n_rows, n_clusters))
        counts[summed["row"].to_numpy()] = np.column_stack(summed.columns[1:])
        return Mixture(counts.reshape(self.counts.shape))

    def settled(self, texts: DataFrame, tolerance: float) -> Mixture:
        """Run EM until an iteration moves at most a ``tolerance`` share of each group's counts."""
        mixture = self
        for _ in range(_MAX_PASSES):
            previous, mixture = mixture, mixture.refit(texts)
            delta = np.abs(mixture.counts - previous.counts).sum(axis=(1, 2)) / 2
            if (delta <= tolerance * mixture.counts.sum(axis=(1, 2))).all():
                return mixture
        warnings.warn(
            f"the clusters had not settled after {_MAX_PASSES} passes", stacklevel=2
        )
        return mixture

    def merged(self, n_clusters: int) -> Mixture:
        """Merge each group's most similar clusters down to ``n_clusters``, sorted largest first."""
        return Mixture(
            np.stack([_merge_clusters(counts, n_clusters) for counts in self.counts])
        )

    def cluster(self, group: Column, words: Column) -> Column:
        """Return the cluster with posterior probability above 0.5, or else ``UNASSIGNED``."""

        @F.arrow_udf("int")
        def assign(groups: pa.Array, texts: pa.Array) -> pa.Array:
            _, _, posteriors = self._posteriors(groups, texts)
            confident = (posteriors.max(axis=0) > 0.5) & (
                texts.value_lengths().to_numpy() > 0
            )
            return pa.array(
                np.where(confident, posteriors.argmax(axis=0), UNASSIGNED), pa.int32()
            )

        return assign(group, words)

    @cached_property
    def _log_weights(self) -> np.ndarray:
        weights = self.counts + _SMOOTHING
        weights[:, :-1] /= weights[:, :-1].sum(axis=1, keepdims=True)
        return np.log(weights).reshape(-1, self.counts.shape[2]).T

    def _posteriors(self, groups: pa.Array, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each token's text index and counts row, and the posteriors by cluster and text."""
        n_rows = self.counts.shape[1]
        text_ids = np.arange(len(groups))
        n_words = words.value_lengths().to_numpy()
        text_idx = np.append(np.repeat(text_ids, n_words), text_ids)
        word_idx = np.append(
            words.flatten().to_numpy(), np.full(len(groups), n_rows - 1)
        )
        row_idx = groups.to_numpy()[text_idx] * n_rows + word_idx
        log_probs = np.stack(
            [np.bincount(text_idx, log_w[row_idx]) for log_w in self._log_weights]
        )
        damping = _MAX_EVIDENCE_WORDS / n_words.clip(_MAX_EVIDENCE_WORDS)
        likelihoods = np.exp((log_probs - log_probs.max(axis=0)) * damping)
        return text_idx, row_idx, likelihoods / likelihoods.sum(axis=0)


def word_indices(words: Column, vocabulary: Sequence[int]) -> Column:
    """Map a non-null array of ints to the distinct indices of its elements in ``vocabulary``."""
    vocab_array = pa.array(vocabulary, pa.int32())

    @F.arrow_udf("array<int>")
    def look_up(texts: pa.Array) -> pa.Array:
        word_idx = pc.index_in(texts.flatten(), vocab_array)
        text_idx = pc.list_parent_indices(texts).filter(word_idx.is_valid()).to_numpy()
        packed_pairs = np.unique(text_idx << 32 | word_idx.drop_null().to_numpy())
        offsets = np.searchsorted(packed_pairs >> 32, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, packed_pairs.astype(np.int32))

    return look_up(words)


def fit_mixture(
    texts: DataFrame, n_groups: int, n_words: int, n_clusters: int, seed: int = 0
) -> Mixture:
    """Fit ``n_clusters`` clusters to each group of ``texts``, which is scanned once per iteration.

    Initialized with exactly that many, EM tends to merge two true clusters and split a third. It
    therefore starts with several times as many, which are merged before the final iterations.
    """
    shape = (n_groups, n_words + 1, n_clusters * _FINE_CLUSTERS_PER_CLUSTER)
    counts = np.random.default_rng(seed).lognormal(size=shape)
    counts[:, -1] = 1
    fine_mixture = Mixture(counts).settled(texts, _FINE_TOLERANCE)
    return fine_mixture.merged(n_clusters).settled(texts, _FINAL_TOLERANCE)


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    """Compute each cluster's log-likelihood from its word counts along the first axis."""
    word_counts = counts[:-1] + np.finfo(float).eps
    return (word_counts * np.log(word_counts / word_counts.sum(axis=0))).sum(axis=0)


def _merge_clusters(counts: np.ndarray, n_clusters: int) -> np.ndarray:
    """Greedily merge the column pair with the least likelihood loss until ``n_clusters`` remain."""
    while counts.shape[1] > n_clusters:
        left, right = np.triu_indices(counts.shape[1], 1)
        log_liks = _log_likelihood(counts)
        merged_counts = counts[:, left] + counts[:, right]
        best = np.argmin(
            log_liks[left] + log_liks[right] - _log_likelihood(merged_counts)
        )
        remaining = np.delete(counts, [left[best], right[best]], axis=1)
        counts = np.column_stack([remaining, merged_counts[:, best]])
    return counts[:, np.argsort(-counts[-1], kind="stable")]
