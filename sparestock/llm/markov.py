"""A discrete hidden Markov model, with each time step vectorized across a batch of sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from sparestock.llm import ragged

# Favor self-transitions at initialization so that each state first learns spans of similar text.
INITIAL_SELF_TRANSITION_PROB = 0.9

# Pseudocounts, so that events unseen in training have nonzero probability.
PRIOR_TRANSITIONS, PRIOR_EMISSIONS = 0.1, 1.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """``transitions[i, j]`` is P(next state j | state i); ``emissions[s, i]`` is P(symbol s | i).

    Sequences are passed as a flat array with offsets and must be non-empty. The emission matrix
    grows with the vocabulary, so it is stored as float32 and upcast on use.
    """

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(cls, weights: np.ndarray, num_states: int) -> "HiddenMarkovModel":
        """Initialize a model by randomly perturbing the global symbol weights for each state."""
        noise = np.random.default_rng(0).lognormal(size=(len(weights), num_states))
        emissions = weights[:, None] * noise
        transitions = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            _normalize_columns(emissions),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, weights: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the Baum-Welch M-step, distributing each symbol's weight across the states."""
        num_states = counts.shape[1]
        transitions = counts[: num_states + 1].astype(float) + PRIOR_TRANSITIONS
        emissions = (
            counts[num_states + 1 :]
            + PRIOR_EMISSIONS * transitions.sum(axis=0) / transitions.sum()
        )
        emissions *= (weights / emissions.sum(axis=1))[:, None]
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(transitions[0], transitions[1:], _normalize_columns(emissions))

    def no_counts(self) -> np.ndarray:
        """Return a zeroed count matrix: one initial-state row, then transitions, then emissions."""
        num_symbols, num_states = self.emissions.shape
        return np.zeros((1 + num_states + num_symbols, num_states))

    def add_counts(
        self, counts: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run the Baum-Welch E-step on complete sequences, adding expected counts in place."""
        symbols, steps, _ = _pack_time_major(symbols, offsets)
        num_states = len(self.start)
        beliefs = np.empty((len(symbols), num_states), np.float32)
        scales = np.empty(len(symbols))
        for step, belief, scale in self._forward(symbols, steps):
            beliefs[step], scales[step] = belief, scale

        transition_sums = np.zeros((num_states, num_states))
        weighted_beta = np.empty((0, num_states))
        for step in reversed(steps):
            belief = beliefs[step]
            num_continuing = len(weighted_beta)
            transition_sums += belief[:num_continuing].T @ weighted_beta
            beta = weighted_beta @ self.transitions.T
            belief[:num_continuing] *= beta
            weighted_beta = (
                self.emissions.take(symbols[step], axis=0) / scales[step, None]
            )
            weighted_beta[:num_continuing] *= beta

        counts[0] += beliefs[steps[0]].sum(axis=0)
        counts[1 : num_states + 1] += transition_sums * self.transitions
        for state in range(num_states):
            emission_counts = np.bincount(
                symbols, beliefs[:, state], len(self.emissions)
            )
            counts[num_states + 1 :, state] += emission_counts

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalized over all state paths."""
        symbols, steps, sort_order = _pack_time_major(symbols, offsets)
        log_likelihoods = np.zeros(len(sort_order))
        for _, _, scale in self._forward(symbols, steps):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(sort_order)]

    def _forward(
        self, symbols: np.ndarray, steps: list[slice]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Run the forward pass, normalizing state probabilities at each step to avoid underflow."""
        predicted = self.start[None]
        ones = np.ones(len(self.start))
        for step in steps:
            belief = self.emissions.take(symbols[step], axis=0).astype(float)
            belief *= predicted[: len(belief)]
            scale = belief @ ones
            belief /= scale[:, None]
            yield step, belief, scale
            predicted = belief @ self.transitions


def _normalize_columns(values: np.ndarray) -> np.ndarray:
    return np.divide(values, values.sum(axis=0), out=np.empty(values.shape, np.float32))


def _pack_time_major(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Pack symbols in time-major order, with sequences sorted by descending length."""
    lengths = np.diff(offsets)
    sort_order = np.argsort(-lengths)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_idx, sequence_idx = ragged.element_indices(batch_sizes)
    steps = [
        slice(*bounds)
        for bounds in pairwise(ragged.lengths_to_offsets(batch_sizes).tolist())
    ]
    return (
        symbols[offsets[sort_order][sequence_idx] + step_idx].astype(np.intp),
        steps,
        sort_order,
    )
