"""Compute the Hilbert curve index of a grid cell as a Spark expression.

A state machine traverses the curve, consuming one bit of every coordinate per step. A state is the
corner at which the curve enters the current cube and the axis along which it leaves (Hamilton,
"Compact Hilbert Indices", 2006).
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodatlas.llm.expressions import constant, let

MAX_DIMENSIONS = 6


def _gray_code(number: int) -> int:
    return number ^ (number >> 1)


def _build_transition_table(n_dims: int) -> list[int]:
    """Build a flat table mapping (state, corner) to the packed next state and corner rank."""
    n_corners = 1 << n_dims
    rank_by_gray_code = {_gray_code(rank): rank for rank in range(n_corners)}

    def rotate_left(corner: int, shift: int) -> int:
        shift %= n_dims
        return (corner << shift | corner >> (n_dims - shift)) % n_corners

    table = []
    for entry, axis, corner in product(
        range(n_corners), range(n_dims), range(n_corners)
    ):
        rank = rank_by_gray_code[rotate_left(corner ^ entry, -axis - 1)]
        subcube_entry, subcube_axis = 0, 0
        if rank:
            odd_rank = (rank - 1) | 1
            subcube_entry = _gray_code(odd_rank - 1)
            subcube_axis = (odd_rank ^ (odd_rank + 1)).bit_length() - 1
        next_entry = entry ^ rotate_left(subcube_entry, axis + 1)
        next_axis = (axis + subcube_axis + 1) % n_dims
        table.append((next_entry * n_dims + next_axis) * n_corners + rank)
    return table


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index (bigint) of a point with coordinates from 0 to ``2**bits - 1``."""
    n_dims = len(coordinates)
    if not (1 <= n_dims <= MAX_DIMENSIONS and 1 <= bits * n_dims <= 62):
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions of 62 bits in all"
        )
    n_corners = 1 << n_dims
    table = constant(_build_transition_table(n_dims), "array<int>")

    def encode_point(point: Column) -> Column:
        def apply_transition(acc: Column, level: Column) -> Column:
            corner_bits = (
                F.getbit(point[axis], level) * (1 << axis) for axis in range(n_dims)
            )
            transition = table[acc["state"] + reduce(operator.add, corner_bits)]
            rank = transition % n_corners
            index = acc["index"] * n_corners + rank
            return F.struct((transition - rank).alias("state"), index.alias("index"))

        initial = constant({"state": 0, "index": 0}, "state int, index bigint")
        return F.aggregate(
            F.sequence(F.lit(bits - 1), F.lit(0)), initial, apply_transition
        )["index"]

    return let(F.array(*coordinates), encode_point)
