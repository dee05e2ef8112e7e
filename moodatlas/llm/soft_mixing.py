"""Resample a corpus to target domain weights, given soft (probabilistic) domain assignments.

A document sampled at ``rate`` adds ``rate * n_tokens * posterior`` expected tokens to each domain.
Sampling rates are fitted to the target totals by least squares, using accelerated projected
gradient descent (Beck and Teboulle, 2009). Rates are never collected to the driver: each iteration
runs one aggregation that returns a value per domain, and sends back an update of the same size.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodatlas.llm.corpus import deduplicate_by_id
from moodatlas.llm.expressions import constant, uniform_hash
from moodatlas.operators.lookups import lookup_side
from moodatlas.workspace import materialize

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class Mix:
    """Per-document sampling rates, with the target and expected token counts per domain."""

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    n_iterations: int


def fit_mix(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
) -> Mix:
    """Fit a ``rate`` from 0 to ``max_rate`` for each row of ``(doc_id, n_tokens, posteriors)``.

    Domains in ``weights`` split their combined tokens in those proportions; other domains keep
    their current share. ``total_tokens`` is the token budget. It defaults to the largest total, up
    to the corpus size, at which the shares are feasible. If no total is feasible, it falls back to
    the largest at which no domain needs more than ``max_rate`` times its tokens.

    Optimization stops when the relative RMS error is within ``tolerance``, or plateaus because the
    targets are infeasible. In that case the closest mix is returned; see ``expected_tokens``. A
    warning is issued if ``max_iterations`` is reached first.

    Documents with equal posteriors get equal rates. A zero or null token count gives a rate of 0,
    and null posteriors are treated as zeros. Weights for unknown domains are ignored, and with no
    domains the rates are uniform. Every row gets a rate, and extra columns are ignored.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0:
        raise ValueError("max_rate must be positive, and no weight negative")
    posteriors = (
        F.coalesce(F.get("posteriors", i), F.lit(0.0)) for i in range(len(domains))
    )
    docs = memberships.select(
        "doc_id",
        F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
        F.array(*posteriors).cast("array<double>").alias("posteriors"),
    )
    corpus_tokens, *domain_sizes = _domain_tokens(
        docs.withColumn("rate", F.lit(1.0)), len(domains)
    )
    shares = _target_shares(dict(zip(domains, domain_sizes)), weights)
    auto_budget = total_tokens is None
    if auto_budget:
        limits = (
            max_rate * size / share
            for size, share in zip(domain_sizes, shares)
            if share
        )
        total_tokens = min([corpus_tokens, *limits])
    targets = [total_tokens * share for share in shares]

    base_rate = F.lit(float(min(total_tokens / max(corpus_tokens, 1), max_rate)))
    solver = _DescentState(
        docs.withColumns({"rate": base_rate, "previous": base_rate}), max_rate
    )
    n_iterations = solver.run(domain_sizes, targets, tolerance, max_iterations)
    fitted, scaled_targets = solver.current(), targets
    while (
        auto_budget
        and (scale := solver.share_in_reach(domain_sizes, scaled_targets, tolerance))
        < 1
    ):
        scaled_targets = [scale * target for target in scaled_targets]
        if sum(scaled_targets) <= tolerance * total_tokens:
            break
        n_iterations += solver.run(
            domain_sizes, scaled_targets, tolerance, max_iterations
        )
    else:
        fitted, targets = solver.current(), scaled_targets
    # Round off floating-point noise, which depends on the order in which task results are summed.
    rate = F.when(F.col("n_tokens") > 0, F.round("rate", 9)).otherwise(0.0)
    rates = materialize(fitted.withColumn("rate", rate).drop("previous"), "rates")
    expected = _domain_tokens(rates, len(domains))[1:]
    return Mix(
        rates, dict(zip(domains, targets)), dict(zip(domains, expected)), n_iterations
    )


def _domain_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    """Return the total expected token count, followed by the count for each domain."""
    tokens = F.col("rate") * F.col("n_tokens")
    domain_sums = (F.sum(tokens * F.col("posteriors")[i]) for i in range(n_domains))
    return [total or 0.0 for total in rates.agg(F.sum(tokens), *domain_sums).first()]


def _target_shares(
    domain_sizes: Mapping[str, float], weights: Mapping[str, float]
) -> list[float]:
    reweighted = [
        domain
        for domain, tokens in domain_sizes.items()
        if domain in weights and tokens
    ]
    pooled_tokens = sum(domain_sizes[domain] for domain in reweighted)
    total_weight = sum(weights[domain] for domain in reweighted) or 1
    targets = [
        (
            pooled_tokens * weights[domain] / total_weight
            if domain in reweighted
            else tokens
        )
        for domain, tokens in domain_sizes.items()
    ]
    return [tokens / (sum(targets) or 1) for tokens in targets]


def _posterior_weighted_sum(domain_values: Column) -> Column:
    """Return the dot product of a document's ``posteriors`` and ``domain_values``."""
    terms = F.zip_with(
        "posteriors", domain_values, lambda posterior, value: posterior * value
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


class _DescentState:
    """Gradient descent state: checkpointed rates plus the later steps, which each task replays."""

    def __init__(self, start: DataFrame, max_rate: float) -> None:
        self._stored = start
        self._max_rate = float(max_rate)
        self._steps: list[dict] = []
        self._excess: list[float] = []
        self._error = 0.0

    def current(self) -> DataFrame:
        def apply_step(state: Column, step: Column) -> Column:
            gradient = _posterior_weighted_sum(step["excess"])
            lookahead = state["rate"] + step["momentum"] * (
                state["rate"] - state["previous"]
            )
            projected = F.least(
                F.greatest(lookahead - gradient, F.lit(0.0)), F.lit(self._max_rate)
            )
            return F.struct(projected.alias("rate"), state["rate"].alias("previous"))

        steps = constant(
            self._steps, "array<struct<momentum: double, excess: array<double>>>"
        )
        state = F.aggregate(steps, F.struct("rate", "previous"), apply_step)
        return self._stored.select(
            "doc_id", "n_tokens", "posteriors", F.inline(F.array(state))
        )

    def run(
        self,
        domain_sizes: list[float],
        targets: list[float],
        tolerance: float,
        max_iterations: int,
    ) -> int:
        """Run gradient descent and return the number of iterations.

        Each domain's squared error and each document's step are normalized by their token counts.
        This makes the gradient's Lipschitz constant 1, so the step size needs no tuning.
        """
        scales = [1 / tokens if tokens else 0.0 for tokens in domain_sizes]
        norm = (
            math.sqrt(sum(target**2 * scale for target, scale in zip(targets, scales)))
            or 1
        )
        errors, prev_residuals, streak = [], [0.0] * len(targets), 0
        for iteration in range(max_iterations):
            expected = _domain_tokens(self.current(), len(targets))[1:]
            residuals = [
                (n - target) * scale
                for n, target, scale in zip(expected, targets, scales)
            ]
            error = (
                math.sqrt(sum(r**2 * size for r, size in zip(residuals, domain_sizes)))
                / norm
            )
            self._excess, self._error = residuals, error
            has_plateaued = (
                len(errors) >= 3 and 0 <= errors[-3] - error <= tolerance * error
            )
            if error <= tolerance or has_plateaued:
                return iteration
            streak = streak + 1 if errors and error < errors[-1] else 0
            momentum = streak / (streak + 3)
            lookahead = [
                r + momentum * (r - prev) for r, prev in zip(residuals, prev_residuals)
            ]
            self._steps.append({"momentum": momentum, "excess": lookahead})
            errors.append(error)
            prev_residuals = residuals
            if len(self._steps) == _STEPS_PER_CHECKPOINT:
                self._stored, self._steps = materialize(self.current(), "descent"), []
        warnings.warn(
            f"the mix had not settled after {max_iterations} iterations", stacklevel=3
        )
        return max_iterations

    def share_in_reach(
        self, domain_sizes: list[float], targets: list[float], tolerance: float
    ) -> float:
        """Return an upper bound on the feasible fraction of the last run's targets, or 1 if met.

        Using each domain's shortfall as its dual price, a mix's value is maximized by sampling all
        positive-value documents at ``max_rate``. Targets above that value are infeasible even with
        half the tolerance as slack, so scaling to this bound loses no solution (Dinkelbach, 1967).
        """
        if self._error <= tolerance:
            return 1.0
        prices = [-residual for residual in self._excess]
        value = F.greatest(
            _posterior_weighted_sum(constant(prices, "array<double>")), F.lit(0.0)
        )
        max_value = (
            self._max_rate
            * self._stored.agg(F.sum(F.col("n_tokens") * value)).first()[0]
        )
        value_per_error = (
            sum(price**2 * size for price, size in zip(prices, domain_sizes))
            / self._error
        )
        target_value = sum(price * target for price, target in zip(prices, targets))
        if max_value >= target_value - tolerance * value_per_error:
            return 1.0
        return max_value / (target_value - tolerance / 2 * value_per_error)


def sample_copy_counts(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by unbiased stochastic rounding of ``rate``, using a hash of ``doc_id``."""
    copies = F.floor(F.col("rate") + uniform_hash("doc_id", F.lit(seed)))
    return rates.withColumn("copies", copies.cast("int"))


def apply_mix(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each document's full row ``copies`` times, dropping those not in ``copy_counts``.

    Rows with a null id are dropped. The rest are deduplicated by id, keeping the greatest text.
    """
    unique_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    sampled = lookup_side(
        copy_counts.filter(F.col("copies") > 0).select("doc_id", "copies")
    )
    repeated = unique_docs.join(sampled, "doc_id").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return repeated.select("row.*")
