"""Estimate mixture weights of known components with batched expectation-maximisation (EM)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from armsize.llm.arrays import lengths_to_offsets, concat_ranges

# A sample has converged once an iteration improves its log likelihood by no more than this.
_TOLERANCE = 1e-3


class MixtureFit(NamedTuple):
    """Fitted mixture weights, ``shares[component, sample]``, and each sample's log likelihood."""

    shares: np.ndarray
    log_likelihood: np.ndarray


class MixtureSamples(NamedTuple):
    """A batch of non-empty samples. Sample ``i`` has observations ``offsets[i]:offsets[i + 1]``.

    Each observation occurs ``counts`` times, with positive ``likelihoods[component, observation]``.
    """

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each sample's observations."""
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)

    def subset(self, sample_indices: np.ndarray) -> MixtureSamples:
        lengths = np.diff(self.offsets)[sample_indices]
        rows = concat_ranges(self.offsets[sample_indices], lengths)
        return MixtureSamples(
            self.likelihoods.take(rows, 1),
            self.counts[rows],
            lengths_to_offsets(lengths),
        )

    def fit(self, component_mask: np.ndarray) -> MixtureFit:
        """Fit maximum-likelihood weights, restricted to ``component_mask[component, sample]``.

        Convergence is checked per sample, so a result does not depend on the rest of the batch.
        """
        result = MixtureFit(
            component_mask / component_mask.sum(axis=0),
            np.full(component_mask.shape[1], -np.inf),
        )
        active = np.arange(component_mask.shape[1])
        batch = self
        while len(active):
            joint = np.repeat(result.shares[:, active], np.diff(batch.offsets), axis=1)
            joint *= batch.likelihoods
            marginal = joint.sum(axis=0)
            joint *= batch.counts / marginal
            expected_counts = batch.totals(joint)
            log_likelihood = batch.totals(batch.counts * np.log(marginal))
            unconverged = np.flatnonzero(
                log_likelihood - result.log_likelihood[active] > _TOLERANCE
            )
            result.shares[:, active] = expected_counts / expected_counts.sum(axis=0)
            result.log_likelihood[active] = log_likelihood
            if len(unconverged) < len(active):
                active = active[unconverged]
                batch = batch.subset(unconverged)
        return result

    def select(self, full_fit: MixtureFit, penalties: np.ndarray) -> MixtureFit:
        """Fit only the components whose log likelihood gain exceeds the sample's penalty.

        Forward selection starts from the best single component and tries the others in descending
        order of weight in ``full_fit``. That fit is an upper bound for any subset, so a sample
        stops early once it is within its penalty of that bound.
        """
        component_scores = self.totals(self.counts * np.log(self.likelihoods))
        best = MixtureFit(
            np.eye(len(component_scores))[:, component_scores.argmax(axis=0)],
            component_scores.max(axis=0),
        )
        for candidates in np.argsort(-full_fit.shares, axis=0, kind="stable"):
            active = np.flatnonzero(
                full_fit.log_likelihood - best.log_likelihood > penalties
            )
            active = active[best.shares[candidates[active], active] == 0]
            component_mask = best.shares[:, active] > 0
            component_mask[candidates[active], np.arange(len(active))] = True
            trial = self.subset(active).fit(component_mask)
            improved = (
                trial.log_likelihood - best.log_likelihood[active] > penalties[active]
            )
            best.shares[:, active[improved]] = trial.shares[:, improved]
            best.log_likelihood[active[improved]] = trial.log_likelihood[improved]
        return best
