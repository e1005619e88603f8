"""Linear-chain conditional random field (CRF). Each time step is vectorised across all sequences in a batch."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from viewmill.llm.words import offsets


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of concatenated sequences. The features of position `i` are row `pattern[i]` of the `patterns` matrix.

    `link[i]` selects the transition matrix for the step into position `i`.
    """

    patterns: np.ndarray
    pattern: np.ndarray
    link: np.ndarray
    lengths: np.ndarray

    def steps(self) -> Iterator[np.ndarray]:
        """For each time step after the first, yield its positions in all sequences that are long enough."""
        order = np.argsort(self.lengths)
        starts = offsets(self.lengths)[order]
        lengths = self.lengths[order]
        for step in range(1, lengths.max(initial=0)):
            yield starts[np.searchsorted(lengths, step, "right") :] + step


@dataclass(frozen=True)
class LinearChainCRF:
    """Emission weights indexed by (feature, state) and transition weights by (link, previous state, next state)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return the most likely state sequences using Viterbi decoding. Ties are broken by the lowest state index."""
        best_scores = (batch.patterns @ self.emissions)[batch.pattern]
        backpointers = np.zeros(best_scores.shape, np.intp)
        steps = list(batch.steps())
        for positions in steps:
            candidate_scores = (
                best_scores[positions - 1, :, None]
                + self.transitions[batch.link[positions]]
            )
            backpointers[positions] = candidate_scores.argmax(axis=1)
            best_scores[positions] += candidate_scores.max(axis=1)
        states = best_scores.argmax(axis=1)
        for positions in reversed(steps):
            states[positions - 1] = backpointers[positions, states[positions]]
        return states

    def loss(
        self, batch: SequenceBatch, states: np.ndarray
    ) -> tuple[float, LinearChainCRF]:
        """Compute the negative log-likelihood of `states` and its gradient with the forward-backward algorithm."""
        scores = (batch.patterns @ self.emissions)[batch.pattern]
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        emission_probs = np.exp(scores)
        transition_potentials = np.exp(self.transitions)
        steps = list(batch.steps())

        forward = emission_probs.copy()
        backward = np.ones_like(emission_probs)
        scale = np.ones((len(emission_probs), 1))
        for positions in steps:
            unscaled = (
                np.einsum(
                    "ni,nij->nj",
                    forward[positions - 1],
                    transition_potentials[batch.link[positions]],
                )
                * emission_probs[positions]
            )
            scale[positions] = unscaled.sum(axis=1, keepdims=True)
            forward[positions] = unscaled / scale[positions]
        scaled_probs = emission_probs / scale
        for positions in reversed(steps):
            backward[positions - 1] = np.einsum(
                "nij,nj->ni",
                transition_potentials[batch.link[positions]],
                scaled_probs[positions] * backward[positions],
            )

        step_positions = np.concatenate([np.empty(0, np.intp), *steps])
        observed_transitions = (
            batch.link[step_positions],
            states[step_positions - 1],
            states[step_positions],
        )
        transition_grad = np.zeros_like(transition_potentials)
        for link, potential in enumerate(transition_potentials):
            positions = step_positions[batch.link[step_positions] == link]
            transition_grad[link] = (
                forward[positions - 1].T
                @ (scaled_probs[positions] * backward[positions])
                * potential
            )
        np.subtract.at(transition_grad, observed_transitions, 1)
        score_grad = forward * backward - np.eye(emission_probs.shape[1])[states]
        pattern_grad = np.array(
            [
                np.bincount(batch.pattern, column, len(batch.patterns))
                for column in score_grad.T
            ]
        ).T
        path_score = (
            np.take_along_axis(scores, states[:, None], axis=1).sum()
            + self.transitions[observed_transitions].sum()
        )
        return np.log(scale).sum() - path_score, LinearChainCRF(
            batch.patterns.T @ pattern_grad, transition_grad
        )


def fit_crf(
    batch: SequenceBatch,
    states: np.ndarray,
    n_states: int,
    n_links: int,
    penalty: float,
) -> LinearChainCRF:
    """Fit a CRF by minimising the negative log-likelihood plus `penalty` times half the squared L2 norm of the weights."""
    n_emissions = batch.patterns.shape[1] * n_states

    def unpack(weights: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            weights[:n_emissions].reshape(-1, n_states),
            weights[n_emissions:].reshape(n_links, n_states, n_states),
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = unpack(weights).loss(batch, states)
        return (
            loss + penalty * weights @ weights / 2,
            np.append(grad.emissions, grad.transitions) + penalty * weights,
        )

    return unpack(
        _minimise_lbfgs(objective, np.zeros(n_emissions + n_links * n_states**2))
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search, until improvement is negligible."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    value, grad = objective(params)
    while np.linalg.norm(grad) > 1e-8:
        direction, alphas = -grad, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (grad, grad * np.linalg.norm(grad))
        )
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_delta @ direction / (step @ grad_delta)
            )

        while (
            not (trial := objective(params + direction))[0]
            <= value + 1e-4 * grad @ direction
        ):
            direction = direction / 2
        improvement = value - trial[0]
        history.append((direction, trial[1] - grad))
        params, (value, grad) = params + direction, trial
        if improvement <= 1e-5 * abs(value):
            break
    return params
