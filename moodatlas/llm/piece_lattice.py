"""Lattices of all subword segmentations of words, marginalized with the forward algorithm."""

from __future__ import annotations

import base64
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Terminates every word in a lattice. No piece contains it, so no piece crosses a word boundary.
_WORD_TERMINATOR = b"\n"


class Vocabulary:
    """A fixed trie of byte pieces. Includes all single bytes, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        candidates = {*pieces, *(bytes([byte]) for byte in range(256))}
        self.pieces = sorted(
            piece for piece in candidates if piece and _WORD_TERMINATOR not in piece
        )
        nodes = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self._steps = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_ranks(cls, path: str) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has one piece in Base64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls(
                base64.b64decode(line.split()[0]) for line in lines if line.strip()
            )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child node for each node and byte, or 0 (the root) if there is none."""
        return self._steps.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """All occurrences of vocabulary pieces in a batch of words, each prefixed with a space.

    An occurrence is an edge between two byte positions. Edges are sorted by their end offset within
    the word, so that one vectorized step advances all the words by a byte.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.StringArray) -> None:
        delimited = pc.binary_join_element_wise(
            " ", words, _WORD_TERMINATOR.decode(), ""
        )
        lengths = pc.binary_length(delimited).to_numpy()
        self._last = lengths.cumsum() - 1
        self._first = self._last - lengths + 1
        data = np.frombuffer(delimited.buffers()[2], np.uint8, lengths.sum())

        edges = []
        start = end = np.arange(len(data), dtype=np.int32)
        node = np.zeros(len(data), np.int64)
        while len(node):
            node = vocabulary.follow(node, data[end])
            is_active = node > 0
            start = start[is_active]
            end = end[is_active] + 1
            node = node[is_active]
            piece = vocabulary.piece_at[node]
            edges.append(np.stack([start, end, piece])[:, piece >= 0])
        start, end, piece = np.concatenate(edges, axis=1)

        depth = (np.arange(len(data)) - np.repeat(self._first, lengths)).astype(
            np.uint16
        )
        order = np.argsort(end, kind="stable")
        order = order[np.argsort(depth[end[order]], kind="stable")]
        self._start = start[order]
        self._end = end[order]
        self._piece = piece[order]
        bounds = np.flatnonzero(np.diff(depth[self._end], prepend=-1, append=-1))
        self._layers = [slice(*bound) for bound in pairwise(bounds)]
        self._n_positions = len(data)

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return prefix log-probabilities per model and position, over all segmentations."""
        alpha = np.zeros((len(log_probs), self._n_positions))
        for layer in self._layers:
            end = self._end[layer]
            edge_scores = alpha.take(self._start[layer], 1) + log_probs.take(
                self._piece[layer], 1
            )
            group_starts = np.flatnonzero(np.diff(end, prepend=-1))
            alpha[:, end[group_starts]] = np.logaddexp.reduceat(
                edge_scores, group_starts, axis=1
            )
        return alpha

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-probability under each row of piece log-probabilities."""
        return self._forward(log_probs)[:, self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, over all word segmentations."""
        alpha = self._forward(log_probs[np.newaxis])[0]
        edge_counts = np.exp(
            alpha[self._start] + log_probs[self._piece] - alpha[self._end]
        )
        position_counts = np.zeros(self._n_positions)
        position_counts[self._last] = word_counts
        for layer in reversed(self._layers):
            edge_counts[layer] *= position_counts[self._end[layer]]
            position_counts[self._start[layer]] += edge_counts[layer]
        return np.bincount(self._piece, edge_counts, minlength=len(log_probs))
