"""A generative label model that combines noisy labelling-function votes into label probabilities.

Each vote depends on the latent label and optionally on one other labelling function's vote, so
correlated functions are not double-counted. The dependencies form the forest that maximises mutual
information conditional on the label (Chow and Liu, 1968), and the model is fitted by expectation
maximisation (EM). The input is a table of distinct vote patterns with their counts.
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1

_SMOOTHING = 0.1
_EM_ITERATIONS = 200
_STRUCTURE_ITERATIONS = 5


@dataclass(frozen=True)
class LabelModel:
    """The positive-class prior and the fitted parameters of each labelling function.

    `rates[label, parent vote, function]` is the probability that the function votes positive. A
    function with no dependency is its own entry in `parents`. `accuracies` holds how often each
    function's vote equals the label, and `correlations` holds the pairwise correlations between
    functions, conditional on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        known_labels: np.ndarray | None = None,
        min_correlation: float = 0.2,
    ) -> "LabelModel":
        """Fit the model to boolean `votes` patterns, weighted by their `counts`.

        Labels are optional, but any `known_labels` (0 or 1, otherwise `UNKNOWN`) are held fixed
        during fitting. Pairs of functions with an absolute conditional correlation of at least
        `min_correlation` may be modelled as dependent. Structure learning and parameter estimation
        alternate until the forest converges or the iteration limit is reached.
        """
        known_labels = (
            np.full(len(votes), UNKNOWN) if known_labels is None else known_labels
        )
        posteriors = np.where(
            known_labels == UNKNOWN, 1 - 0.5 ** votes.sum(axis=1), known_labels
        )
        model = _estimate_parameters(
            votes, counts, posteriors, np.arange(votes.shape[1])
        )
        parents = None
        for _ in range(_STRUCTURE_ITERATIONS):
            is_correlated = np.abs(model.correlations) >= min_correlation
            forest = _maximum_spanning_forest(
                _mutual_information(votes, counts, posteriors) * is_correlated
            )
            if np.array_equal(forest, parents):
                break
            model, posteriors = _run_em(
                votes, counts, known_labels, parents := forest, posteriors
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of votes."""
        rates = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(len(self.parents))
        ]
        negative_loglik, positive_loglik = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            positive_loglik - negative_loglik + np.log(self.prior / (1 - self.prior))
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents != np.arange(len(parents)))).astype(np.intp)


def _run_em(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    parents: np.ndarray,
    initial_posteriors: np.ndarray,
) -> tuple[LabelModel, np.ndarray]:
    posteriors = initial_posteriors
    for _ in range(_EM_ITERATIONS):
        model = _estimate_parameters(votes, counts, posteriors, parents)
        previous_posteriors = posteriors
        posteriors = np.where(
            known_labels == UNKNOWN, model.posterior(votes), known_labels
        )
        if np.allclose(posteriors, previous_posteriors, rtol=0, atol=1e-6):
            break
    return model, posteriors


def _estimate_parameters(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray, parents: np.ndarray
) -> LabelModel:
    weights = np.array([1 - posteriors, posteriors]) * counts
    class_totals = weights.sum(axis=1) + _SMOOTHING
    parent_masks = np.array([_parent_votes(votes, parents) == vote for vote in (0, 1)])
    rates = (weights @ (parent_masks & votes) + _SMOOTHING) / (
        weights @ parent_masks + 2 * _SMOOTHING
    )

    vote_rates = weights @ votes / class_totals[:, None]
    scatter_matrix = (votes.T * counts) @ votes - (
        vote_rates.T * class_totals
    ) @ vote_rates
    scale = np.sqrt(np.diag(scatter_matrix) + _SMOOTHING)
    accuracies = (
        class_totals[0] * (1 - vote_rates[0]) + class_totals[1] * vote_rates[1]
    ) / class_totals.sum()
    correlations = scatter_matrix / np.outer(scale, scale)
    prior = class_totals[1] / class_totals.sum()
    return LabelModel(prior, parents, rates.swapaxes(0, 1), accuracies, correlations)


def _mutual_information(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    """Return the pairwise mutual information of votes given the label, scaled by the row count."""
    mutual_info = np.zeros((votes.shape[1],) * 2)
    for weights in (counts * (1 - posteriors), counts * posteriors):
        indicators = (~votes, votes)
        joint = (
            np.array([[(a.T * weights) @ b for b in indicators] for a in indicators])
            + _SMOOTHING
        )
        expected = (
            joint.sum(0, keepdims=True)
            * joint.sum(1, keepdims=True)
            / joint.sum((0, 1))
        )
        mutual_info += (joint * np.log(joint / expected)).sum((0, 1))
    return mutual_info


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest. A root is its own parent."""
    parents = np.arange(len(edge_weights))
    best_weights = np.zeros(len(edge_weights))
    unvisited = np.ones(len(edge_weights), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_weights[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (edge_weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, edge_weights[node, improved]
    return parents
