"""Exact inference in a conditional random field whose graph is a forest of DOM trees."""

import numpy as np

from wayside.llm.kernels.layout import Forest

# Node states: a wrapper around the article, article content, or boilerplate.
WRAPPER, CONTENT, BOILERPLATE = range(3)
N_STATES = 3
LOG_ZERO = -1e9

# Log-potentials indexed by (parent state, child state). Descendants of boilerplate must be boilerplate,
# and content cannot contain a wrapper, which rules out nested articles.
TRANSITION_MASK = np.array([[0, 0, 0], [LOG_ZERO, 0, 0], [LOG_ZERO, LOG_ZERO, 0]])


def edge_potentials(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Compute log-potentials of shape (node, parent state, node state).

    `weights` has shape (feature, parent state, node state). Descendants of boilerplate have a fixed state and
    are therefore not scored. Text nodes cannot be wrappers, and neutral nodes inherit their parent's state.
    """
    potentials = np.tensordot(forest.features, weights, 1)
    potentials[:, BOILERPLATE] = 0
    potentials += TRANSITION_MASK
    potentials[forest.is_text, :, WRAPPER] = LOG_ZERO
    potentials[forest.is_neutral] = LOG_ZERO * (1 - np.eye(N_STATES))
    return potentials


def edge_marginals(
    parents: np.ndarray, levels: list[np.ndarray], potentials: np.ndarray
) -> np.ndarray:
    """Compute marginals of shape (node, parent state, node state) by sum-product message passing.

    Roots have an implicit wrapper parent. `levels` lists the nodes at each depth. Messages are passed one level
    at a time, vectorised across all trees.
    """
    child_messages = np.zeros((len(parents), N_STATES))
    joint = np.empty_like(potentials)
    for depth, level in reversed(list(enumerate(levels))):
        scores = potentials[level] + child_messages[level, None, :]
        max_score = scores.max(axis=2, keepdims=True)
        exp_scores = np.exp(np.maximum(scores - max_score, -100))
        total = exp_scores.sum(axis=2, keepdims=True)
        joint[level] = exp_scores / total
        if depth:
            np.add.at(
                child_messages, parents[level], (max_score + np.log(total))[:, :, 0]
            )
    for depth, level in enumerate(levels):
        parent_marginals = (
            joint[parents[level]].sum(axis=1) if depth else np.eye(N_STATES)[[WRAPPER]]
        )
        joint[level] *= parent_marginals[:, :, None]
    return joint


def content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the marginal probability that each node is content."""
    return edge_marginals(
        forest.parents, forest.levels, edge_potentials(forest, weights)
    )[:, :, CONTENT].sum(axis=1)


def likelihood_gradient(
    forest: Forest, weights: np.ndarray, is_content: np.ndarray
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood of the text node labels, marginalising out element states."""
    potentials = edge_potentials(forest, weights)
    expected = edge_marginals(forest.parents, forest.levels, potentials)
    potentials[forest.is_text & is_content, :, BOILERPLATE] = LOG_ZERO
    potentials[forest.is_text & ~is_content, :, CONTENT] = LOG_ZERO
    observed = edge_marginals(forest.parents, forest.levels, potentials)
    return np.tensordot(forest.features.T, expected - observed, 1)
