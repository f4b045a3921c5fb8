"""Estimate the probability of label 1 by weighted voting among a text's nearest labelled examples.

All texts in one language are somewhat similar, so a neighbour's vote is weighted by the square root
of its similarity margin over the first excluded neighbour (based on Dudani, "The Distance-Weighted
k-Nearest-Neighbor Rule", 1976). Near-duplicate examples share one vote.

A positive neighbour may be similar for benign reasons. A second feature therefore weights each
positive vote by the fraction of its cosine similarity that comes from indicative terms. Platt
scaling, fitted on the examples' leave-one-out votes, converts the two features into a probability.
"""

from dataclasses import dataclass, replace

import numpy as np

from reqsync.llm.arrays import offsets_to_segment_ids, segment_sums
from reqsync.llm.block_max import Neighbours, SparseVectors

# Minimum cosine similarity for two examples to count as near-duplicates.
NEAR_DUPLICATE_THRESHOLD = 0.9

# Minimum ratio of an indicative term's frequency in positive examples to that in negative ones.
MIN_LIFT = 4

# Cap on a term's count per example. Further occurrences, as in a repeated line, add no evidence.
INDICATIVE_TERM_OCCURRENCES = 4


@dataclass(frozen=True)
class VotingModel:
    """Example `labels`, weights (`shares`), indicative terms (`telling`), coefficients (`line`)."""

    labels: np.ndarray
    shares: np.ndarray
    neighbours: int
    telling: np.ndarray
    telling_parts: SparseVectors
    line: np.ndarray

    def chances(self, queries: SparseVectors, nearest: Neighbours) -> np.ndarray:
        """Predict probabilities. `nearest` has `neighbours` + 1 matches per query, if available."""
        return _logistic(self.counts(queries, nearest) @ self.line)

    def counts(self, queries: SparseVectors, nearest: Neighbours) -> np.ndarray:
        """Build per-query features: vote log odds, square root of the indicative share, and 1."""
        vector_ids, cosines, offsets = nearest
        query_ids = offsets_to_segment_ids(offsets)
        has_cutoff = (np.diff(offsets) > self.neighbours)[query_ids]
        cutoff = np.where(has_cutoff, cosines[offsets[query_ids + 1] - 1], 0)
        margins = cosines - cutoff
        max_margins = cosines[offsets[query_ids]] - cutoff
        scaled_margins = np.divide(
            margins, max_margins, np.ones(len(margins)), where=max_margins > 0
        )
        votes = np.sqrt(scaled_margins) * self.shares[vector_ids]
        indicative_dots = queries.only(self.telling).dots(
            query_ids, self.telling_parts.take(vector_ids)
        )
        positive, indicative, total = (
            segment_sums(votes * factor, offsets, float)
            for factor in (
                self.labels[vector_ids],
                self.labels[vector_ids] * indicative_dots / cosines,
                1,
            )
        )
        # Smooth with the base rate as a prior, weighted like the nearest neighbour.
        positive = positive + _base_rate(self.labels, self.shares)
        total = total + 1
        log_odds = np.log(positive / (total - positive))
        return np.column_stack(
            [log_odds, np.sqrt(indicative / total), np.ones(len(total))]
        )


def fit_voting_model(
    examples: SparseVectors,
    term_counts: np.ndarray,
    labels: np.ndarray,
    nearest: Neighbours,
    k: int,
    use_indicative_terms: bool,
) -> VotingModel:
    """Fit the model from the examples' raw `term_counts` and leave-one-out `nearest` neighbours."""
    sample_weights = 1 / (
        1 + segment_sums(nearest.cosines >= NEAR_DUPLICATE_THRESHOLD, nearest.offsets)
    )
    has_both_classes = len(np.unique(labels)) == 2
    indicative_terms = examples.terms[:0]
    if has_both_classes and use_indicative_terms:
        indicative_terms = _select_indicative_terms(
            examples._replace(weights=term_counts), labels, sample_weights
        )
    rate = _base_rate(labels, sample_weights)
    intercept_only = np.array([0, 0, np.log(rate / (1 - rate))])
    model = VotingModel(
        labels,
        sample_weights,
        k,
        indicative_terms,
        examples.only(indicative_terms),
        intercept_only,
    )
    if not has_both_classes:
        return model
    return replace(
        model,
        line=_platt_scaling(model.counts(examples, nearest), labels, sample_weights),
    )


def _base_rate(labels: np.ndarray, sample_weights: np.ndarray) -> float:
    return (sample_weights @ labels + 1) / (sample_weights.sum() + 2)


def _select_indicative_terms(
    counts: SparseVectors, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return the terms that reach `MIN_LIFT` and pass a likelihood-ratio significance test."""
    example_ids = offsets_to_segment_ids(counts.offsets)
    weighted_counts = (
        np.minimum(counts.weights, INDICATIVE_TERM_OCCURRENCES)
        * sample_weights[example_ids]
    )
    observed = np.stack(
        [
            np.bincount(counts.terms, weighted_counts * (labels[example_ids] == label))
            for label in (0, 1)
        ]
    )
    totals = observed.sum(axis=1, keepdims=True)
    if not totals.all():
        return counts.terms[:0]
    expected = observed.sum(axis=0) * totals / totals.sum()
    ratios = np.divide(observed, expected, np.ones_like(observed), where=observed > 0)
    is_significant = (observed * np.log(ratios)).sum(axis=0) >= np.log(totals[1])
    neg_freq, pos_freq = observed / totals
    return np.flatnonzero(
        is_significant & (pos_freq > 0) & (pos_freq >= MIN_LIFT * neg_freq)
    )


def _platt_scaling(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, L2-regularised towards the raw log odds."""
    scales = np.array([1, features[:, 1].std() or 1, 1])
    inputs = features / scales
    prior = np.array([1.0, 0.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + np.sum((coefs - prior) ** 2) / 2
        )

    coefs = prior
    while True:
        probs = _logistic(inputs @ coefs)
        gradient = inputs.T @ (sample_weights * (probs - labels)) + coefs - prior
        hessian = inputs.T * (sample_weights * probs * (1 - probs)) @ inputs + np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) >= loss(coefs):
            if np.abs(step := step / 2).max() < 1e-9:
                return coefs / scales
        coefs = coefs - step


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
