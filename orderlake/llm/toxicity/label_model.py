"""A generative model of labelling function (LF) votes, conditioned on a mostly unobserved label.

The label is sampled first. Each LF then fires with a probability that depends on the label and on at most one other
LF. These dependencies form the forest that maximises conditional mutual information (Chow and Liu, 1968; Friedman,
Geiger and Goldszmidt, 1997), so correlated LFs are not counted as independent evidence.
"""

from dataclasses import dataclass

import numpy as np

_NO_PARENT = -1
_PSEUDO_COUNT = 0.5
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class LabelModel:
    """``firing[label, parent_vote, lf]`` is the probability that an LF fires, and ``prior`` is P(label = 1).

    ``accuracies`` holds each LF's precision: the probability of label 1 given that it fires. ``correlations`` holds
    the pairwise correlations between LF votes, conditioned on the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, n_lfs: int
    ) -> "LabelModel":
        """Fit by expectation-maximisation on the counts of each combination of votes and label (NaN if unknown).

        Posteriors are initialised so that more votes make label 1 more likely. Dependencies are added one at a time,
        because a strong unmodelled dependency makes other LFs appear dependent too.
        """
        fired = _unpack_votes(votes, n_lfs)
        is_unlabelled = np.isnan(labels)
        posterior = np.where(is_unlabelled, 1 - 0.5 ** fired.sum(axis=1), labels)
        for max_dependencies in range(n_lfs + 1):
            for _ in range(_MAX_ITERATIONS):
                model = cls._most_likely(
                    fired,
                    np.array([1 - posterior, posterior]) * counts,
                    max_dependencies,
                )
                prev_posterior = posterior
                posterior = np.where(is_unlabelled, model.posterior(votes), labels)
                if np.allclose(prev_posterior, posterior, atol=1e-3):
                    break
            if np.count_nonzero(model.parents != _NO_PARENT) < max_dependencies:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text, given its votes."""
        fired = _unpack_votes(votes, len(self.parents))
        firing_probs = self.firing[
            :, _parent_votes(fired, self.parents), np.arange(len(self.parents))
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(fired, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return np.exp(
            -np.logaddexp(
                0, clean_loglik - toxic_loglik + np.log((1 - self.prior) / self.prior)
            )
        )

    @classmethod
    def _most_likely(
        cls, fired: np.ndarray, counts: np.ndarray, max_dependencies: int
    ) -> "LabelModel":
        """Run the M-step, where ``counts[label]`` holds the expected count of each vote combination for that label."""
        states = np.array([1 - fired, fired], float)
        joint = np.array(
            [
                [[(a.T * weights) @ b for b in states] for a in states]
                for weights in counts
            ]
        )
        parents = _learn_dependency_forest(joint, counts.sum(), max_dependencies)

        parent_fired = _parent_votes(fired, parents)
        masks = np.array([1 - parent_fired, parent_fired])
        trials = np.einsum("ln,pnv->lpv", counts, masks)
        vote_counts = np.einsum("ln,pnv->lpv", counts, masks * fired)
        pooled_rates = _smoothed_ratio(vote_counts.sum(axis=0), trials.sum(axis=0))
        firing_probs = (vote_counts + pooled_rates) / (trials + 1)

        rates = vote_counts.sum(axis=1) / np.maximum(
            counts.sum(axis=1, keepdims=True), 1e-9
        )
        covariance = joint[:, 1, 1].sum(axis=0) - rates.T @ vote_counts.sum(axis=1)
        std = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        accuracies = _smoothed_ratio(
            vote_counts[1].sum(axis=0), vote_counts.sum(axis=(0, 1))
        )
        prior = _smoothed_ratio(counts[1].sum(), counts.sum())
        return cls(
            prior, parents, firing_probs, accuracies, covariance / np.outer(std, std)
        )


def _learn_dependency_forest(
    joint: np.ndarray, n_samples: float, max_edges: int
) -> np.ndarray:
    """Return each LF's parent, learnt from the joint counts ``joint[label, vote_a, vote_b, a, b]``.

    An edge is added only if its log-likelihood gain exceeds the BIC penalty for its two parameters.
    """
    joint = joint + 1e-9
    marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    gains = (
        joint * np.log(joint * joint.sum(axis=(1, 2), keepdims=True) / marginal_product)
    ).sum(axis=(0, 1, 2))
    gains -= np.log(max(n_samples, 2))
    parents = np.full(len(gains), _NO_PARENT)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    parents[np.argsort(-best_gains, kind="stable")[max_edges:]] = _NO_PARENT
    return parents


def _unpack_votes(votes: np.ndarray, n_lfs: int) -> np.ndarray:
    return votes[:, None] >> np.arange(n_lfs) & 1


def _parent_votes(fired: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return fired[:, parents] * (parents != _NO_PARENT)


def _smoothed_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return (count + _PSEUDO_COUNT) / (total + 2 * _PSEUDO_COUNT)
