"""Scaled forward-backward algorithm for hidden Markov models, vectorized over a batch of sequences.

Sequences are packed in time-major order, longest first, so each time step is one matrix product over the sequences
that are still active.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelmill.llm.blocks import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


class Hmm(NamedTuple):
    """HMM probabilities or expected counts: `start[state]`, `transitions[from, to]` and `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


def log10_likelihoods(hmm: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each sequence's log10 likelihood, marginalized over all state paths. Sequences must be non-empty."""
    positions, steps = _index_by_time_step(offsets)
    _, scales = _forward(hmm, symbols[positions], steps)
    return np.bincount(offsets_to_segment_ids(offsets)[positions], np.log10(scales))


def expected_counts(hmm: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> Hmm:
    """Compute the expected start, transition and emission counts (the E-step of Baum-Welch)."""
    positions, steps = _index_by_time_step(offsets)
    symbols = symbols[positions]
    posterior, scales = _forward(hmm, symbols, steps)
    scaled_emissions = hmm.emissions.take(symbols, axis=0)
    scaled_emissions /= scales[:, None]

    transition_sums = np.zeros(hmm.transitions.shape)
    backward = np.ones_like(posterior[steps[0]])
    for step, prev_step in pairwise(reversed(steps)):
        n_active = step.stop - step.start
        posterior[step] *= backward[:n_active]
        weighted_backward = scaled_emissions[step] * backward[:n_active]
        transition_sums += posterior[prev_step][:n_active].T @ weighted_backward
        np.matmul(weighted_backward, hmm.transitions.T, out=backward[:n_active])
    posterior[steps[0]] *= backward

    emission_counts = np.column_stack(
        [
            np.bincount(symbols, state_probs, len(hmm.emissions))
            for state_probs in posterior.T
        ]
    )
    return Hmm(
        posterior[steps[0]].sum(axis=0, dtype=float),
        transition_sums * hmm.transitions,
        emission_counts,
    )


def _index_by_time_step(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the symbol positions in time-major order, and the slice of those positions for each time step."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(n_active)
    positions = starts[
        concat_ranges(np.zeros_like(n_active), n_active)
    ] + offsets_to_segment_ids(step_offsets)
    return positions, [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]


def _forward(
    hmm: Hmm, symbols: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass, returning P(state | symbols so far) and P(symbol | preceding symbols) per position."""
    forward = hmm.emissions.take(symbols, axis=0)
    scales = np.empty(len(symbols), forward.dtype)
    ones = np.ones_like(hmm.start)
    predicted = hmm.start[None]
    for step in steps:
        state_probs = forward[step]
        state_probs *= predicted[: len(state_probs)]
        state_probs /= np.matmul(state_probs, ones, out=scales[step])[:, None]
        predicted = state_probs @ hmm.transitions
    return forward, scales
