"""A generative model of noisy labelling functions (LFs), fitted with few or no labels.

Each LF fires or abstains. Given the latent class, an LF may depend on one other; the dependencies
form the tree that maximises conditional mutual information (Chow and Liu, 1968), so correlated
LFs are not double-counted. Expectation-maximisation estimates the tree and the firing rates
from the counts of vote patterns (Ratner et al., "Data Programming", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ITERATIONS = 30
PSEUDO_COUNT = 0.1
# Cap the total weight of unlabelled rows at this multiple of the labelled weight, so the labels anchor the classes.
UNLABELLED_WEIGHT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured label model.

    ``joint[y, i, a, j, b]`` is the joint probability of class y, LF i in state a and LF j in state b.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model to binary vote patterns weighted by ``counts``. Unknown ``labels`` are NaN."""
        is_labelled = ~np.isnan(labels)
        if is_labelled.any() and not is_labelled.all():
            scale = min(
                1.0,
                UNLABELLED_WEIGHT
                * counts[is_labelled].sum()
                / counts[~is_labelled].sum(),
            )
            counts = np.where(is_labelled, counts, scale * counts)
        # Initialise by assuming that every LF is better than chance.
        probs = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(ITERATIONS):
            model = cls._estimate(votes, counts, np.where(is_labelled, labels, probs))
            probs = model.posterior(votes)
        return model

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, counts: np.ndarray, probs: np.ndarray
    ) -> LabelModel:
        num_lfs = votes.shape[1]
        states = (
            np.stack([1 - votes, votes], axis=2)
            .reshape(len(votes), 2 * num_lfs)
            .astype(np.float32)
        )
        joint = np.stack(
            [
                (states.T * (counts * class_probs)) @ states
                for class_probs in (1 - probs, probs)
            ]
        )
        joint = (joint.reshape(2, num_lfs, 2, num_lfs, 2) + PSEUDO_COUNT) / (
            counts.sum() + 8 * PSEUDO_COUNT
        )
        independent = (
            joint.sum(4, keepdims=True)
            * joint.sum(2, keepdims=True)
            / joint.sum((2, 4), keepdims=True)
        )
        return cls(
            joint,
            _build_max_spanning_tree(
                (joint * np.log(joint / independent)).sum((0, 2, 4))
            ),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        log_joint = np.log(self.joint[:, 0, :, 0].sum(axis=2))[:, votes[:, 0]]
        for child, parent in enumerate(self.parents[1:], start=1):
            pairwise = self.joint[:, child, :, parent]
            log_joint += np.log(pairwise / pairwise.sum(axis=1, keepdims=True))[
                :, votes[:, child], votes[:, parent]
            ]
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the probability of class 1 given that it fires."""
        firing_probs = self.joint[:, :, 1, 0].sum(axis=2)
        return firing_probs[1] / firing_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditional on the class."""
        firing_probs = self.joint[:, :, 1].sum(axis=3)
        independent = (
            firing_probs * firing_probs.transpose(0, 2, 1) / self.joint.sum((2, 4))
        )
        covariance = (self.joint[:, :, 1, :, 1] - independent).sum(axis=0)
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal()) + 1e-18
        )


def _build_max_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree rooted at LF 0, using Prim's algorithm."""
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
