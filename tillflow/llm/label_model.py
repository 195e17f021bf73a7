"""A generative label model that estimates the probability of a latent binary label from noisy votes.

Conditioned on the label, each voter depends on at most one other. The dependency tree maximises conditional mutual
information (Chow and Liu, 1968), so correlated voters are not counted as independent evidence.
Expectation-maximisation learns the tree and its conditional probability tables from vote pattern counts.
"""

from dataclasses import dataclass

import numpy as np

AGAINST, ABSTAIN, FOR = range(3)
VOTE_VALUES = 3
UNLABELLED = -1
ITERATIONS = 50
# Pseudocounts per table row, by label. The prior assumes that a voter is right more often than wrong.
PRIOR_VOTES = np.array([[0.8, 0.15, 0.05], [0.3, 0.3, 0.4]])


@dataclass(frozen=True)
class LabelModel:
    """``joint[label, voter_i, voter_j, vote_i, vote_j]`` holds expected counts. The tree's root is its own parent."""

    joint: np.ndarray
    parents: np.ndarray

    @property
    def _votes(self) -> np.ndarray:
        return np.einsum("yjjaa->yja", self.joint)

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each voter, excluding abstentions."""
        votes = self._votes + PRIOR_VOTES[:, None]
        correct = votes[1, :, FOR] + votes[0, :, AGAINST]
        incorrect = votes[0, :, FOR] + votes[1, :, AGAINST]
        return correct / (correct + incorrect)

    @property
    def correlations(self) -> np.ndarray:
        """Mutual information of each voter pair given the label, in nats; 0 if conditionally independent."""
        return _conditional_mutual_information(self.joint)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        class_counts = self._votes[:, 0].sum(axis=1) + 1
        marginals = (self._votes + PRIOR_VOTES[:, None]) / class_counts[:, None, None]
        scores = np.tile(np.log(class_counts)[:, None], len(votes))
        for voter, parent in enumerate(self.parents):
            if parent == voter:
                scores += np.log(marginals[:, voter, votes[:, voter]])
            else:
                table = self.joint[:, voter, parent] + marginals[:, voter, :, None]
                scores += np.log(table / table.sum(axis=1, keepdims=True))[
                    :, votes[:, voter], votes[:, parent]
                ]
        return np.exp(scores[1] - np.logaddexp(*scores))


def _conditional_mutual_information(joint: np.ndarray) -> np.ndarray:
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    scaled = joint * joint.sum(axis=(3, 4), keepdims=True)
    ratio = np.divide(
        scaled,
        marginal_product,
        out=np.ones_like(joint),
        where=(scaled > 0) & (marginal_product > 0),
    )
    return (joint * np.log(ratio)).sum(axis=(0, 3, 4)) / max(joint[:, 0, 0].sum(), 1)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to patterns of ``votes`` that occur ``counts`` times, each labelled 0, 1 or ``UNLABELLED``.

    Labels are optional. If any are given, the total weight of unlabelled rows is capped at that of labelled rows,
    so that their volume cannot bias the latent label towards an unrelated split of the corpus, such as language.
    """
    is_labelled = labels != UNLABELLED
    scale = (
        min(counts[is_labelled].sum() / max(counts[~is_labelled].sum(), 1), 1.0)
        if is_labelled.any()
        else 1.0
    )
    weights = np.where(is_labelled, counts, scale * counts)
    num_voters = votes.shape[1]
    one_hot = np.eye(VOTE_VALUES)[votes].reshape(len(votes), num_voters * VOTE_VALUES)
    # Initialise from above-average positive vote counts: a majority if such votes are common, any if they are rare.
    positive_votes = (votes == FOR).sum(axis=1)
    posterior = np.where(
        positive_votes * counts.sum() > positive_votes @ counts, 0.99, 0.001
    )
    for _ in range(ITERATIONS):
        soft_labels = np.where(is_labelled, labels, posterior)
        joint = np.stack(
            [
                (one_hot.T * (weights * prob)) @ one_hot
                for prob in (1 - soft_labels, soft_labels)
            ]
        )
        joint = joint.reshape(
            2, num_voters, VOTE_VALUES, num_voters, VOTE_VALUES
        ).transpose(0, 1, 3, 2, 4)
        model = LabelModel(
            joint, _maximum_spanning_tree(_conditional_mutual_information(joint))
        )
        posterior = model.posterior(votes)
    return model
