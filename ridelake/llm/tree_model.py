"""A binary tree-structured conditional random field (CRF), vectorized across trees."""

from dataclasses import dataclass, field

import numpy as np


class Forest:
    """A batch of trees stored as node arrays in topological order (parents first).

    Each node has a row of ``features`` and one of two ``kinds``. Roots have parent -1. ``words``
    has one row of word ids per node, padded with 0.
    """

    def __init__(
        self,
        parents: np.ndarray,
        kinds: np.ndarray,
        features: np.ndarray,
        words: np.ndarray | None = None,
    ):
        self.parents = parents
        self.kinds = kinds
        self.features = features
        words = np.zeros((len(parents), 0), int) if words is None else words
        self.word_nodes = np.nonzero(words)[0]
        self.words = words[words != 0]
        depths: list[int] = []
        for parent in parents.tolist():
            depths.append(0 if parent < 0 else depths[parent] + 1)
        level_ends = np.cumsum(np.bincount(np.array(depths, int)))
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), level_ends[:-1]
        )


@dataclass(frozen=True)
class TreeModel:
    """Log potentials for each kind of node.

    For a node with label 1, ``weights[kind]`` scores its features and ``word_weights`` scores its
    words. ``couplings[kind, parent_label, label]`` scores the edge from a node to its parent.
    """

    weights: np.ndarray
    couplings: np.ndarray
    word_weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's P(label = 1) and parent-child pairwise marginals by sum-product."""
        edge_scores = self.couplings[forest.kinds]
        subtree_scores, messages, beliefs = np.zeros((3, len(edge_scores), 2))
        subtree_scores[:, 1] = np.einsum(
            "nf,nf->n", forest.features, self.weights[forest.kinds]
        )
        subtree_scores[:, 1] += np.bincount(
            forest.word_nodes, self.word_weights[forest.words], len(edge_scores)
        )
        for level in reversed(forest.levels):
            messages[level] = np.logaddexp.reduce(
                edge_scores[level] + subtree_scores[level, None], axis=2
            )
            np.add.at(subtree_scores, forest.parents[level], messages[level])
        root_scores = subtree_scores[forest.roots]
        beliefs[forest.roots] = np.exp(
            root_scores - np.logaddexp.reduce(root_scores, axis=1, keepdims=True)
        )
        pair_probs = np.zeros_like(edge_scores)
        for level in forest.levels:
            conditional_probs = np.exp(
                edge_scores[level]
                + subtree_scores[level, None]
                - messages[level, :, None]
            )
            pair_probs[level] = (
                beliefs[forest.parents[level], :, None] * conditional_probs
            )
            beliefs[level] = pair_probs[level].sum(axis=1)
        return beliefs[:, 1], pair_probs

    def fitted(
        self,
        forest: Forest,
        labels: np.ndarray,
        prior_precision: float,
        tolerance: float = 1e-3,
    ) -> "TreeModel":
        """Return the MAP estimate for the labels under a Gaussian prior centred on this model.

        ``prior_precision`` does not scale with the number of trees. The concave objective is
        maximized by gradient ascent with Barzilai-Borwein step sizes until the per-tree gradient is
        within ``tolerance``.
        """
        children = np.flatnonzero(forest.parents >= 0)
        observed_pairs = np.zeros((len(labels), 2, 2))
        observed_pairs[children, labels[forest.parents[children]], labels[children]] = 1
        kind_one_hot = np.eye(2)[forest.kinds].T
        num_trees = max(len(forest.roots), 1)
        prior_mean = np.concatenate(
            [self.weights, self.couplings, self.word_weights], axis=None
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            node_probs, pair_probs = self._with_values(params).marginals(forest)
            residuals = labels - node_probs
            node_grad = (kind_one_hot * residuals) @ forest.features
            edge_grad = kind_one_hot @ (observed_pairs - pair_probs).reshape(-1, 4)
            word_grad = np.bincount(
                forest.words, residuals[forest.word_nodes], len(self.word_weights)
            )
            likelihood_grad = np.concatenate(
                [node_grad, edge_grad, word_grad], axis=None
            )
            return (
                likelihood_grad - prior_precision * (params - prior_mean)
            ) / num_trees

        params, grad, step_size = prior_mean, compute_gradient(prior_mean), 0.01
        while np.abs(grad).max() > tolerance:
            # Backtrack until the directional derivative at the new point is non-negative, which
            # guarantees that the objective increased over the whole step.
            while (
                np.vdot(next_grad := compute_gradient(params + step_size * grad), grad)
                < 0
            ):
                step_size /= 2
            params, grad_diff = params + step_size * grad, grad - next_grad
            step_size = (
                step_size * np.vdot(grad, grad_diff) / np.vdot(grad_diff, grad_diff)
            )
            grad = next_grad
        return self._with_values(params)

    def _with_values(self, params: np.ndarray) -> "TreeModel":
        split_indices = np.cumsum([self.weights.size, self.couplings.size])
        weights, couplings, word_weights = np.split(params, split_indices)
        return TreeModel(
            weights.reshape(2, -1), couplings.reshape(2, 2, 2), word_weights
        )
