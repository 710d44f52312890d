"""Deficit round-robin over token queues (Shreedhar and Varghese 1996), resumable at any offset.

In each round, every queue in turn adds its quantum to its deficit, emits as many whole tokens as
the deficit allows and carries the remainder forward. Because documents can be split anywhere, a
queue has emitted ``rounds * quantum // UNIT`` tokens with a deficit of ``rounds * quantum % UNIT``
until it is exhausted. Any task can therefore resume the schedule at any window, with exactly the
same deficits as a sequential pass over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Quanta and deficits are fixed-point values in 1/UNIT tokens, which fits 2e15 tokens in an int64.
UNIT = 4_096


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A schedule defined by per-queue token ``totals`` and per-round ``quanta``."""

    totals: np.ndarray
    quanta: np.ndarray

    @classmethod
    def mixing(
        cls, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> DeficitRoundRobin:
        """Create a schedule in which each round fills one ``window`` in proportion to ``weights``."""
        shares = np.array(weights, float) / sum(weights)
        quanta = np.maximum(np.rint(shares * window * UNIT), 1)
        return cls(np.array(totals, np.int64), quanta.astype(np.int64))

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by each queue after each given number of complete ``rounds``."""
        credit = np.minimum(rounds[:, None], self._lifetimes) * self.quanta
        return np.minimum(credit // UNIT, self.totals)

    def position(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return the position in the merged stream of each (queue, token index) pair."""
        rounds = ((token_indices + 1) * UNIT - 1) // self.quanta[queues]
        is_earlier_queue = np.arange(len(self.totals)) < queues[:, None]
        token_counts = np.where(
            is_earlier_queue, self.sent(rounds + 1), self.sent(rounds)
        )
        token_counts[np.arange(len(queues)), queues] = token_indices
        return token_counts.sum(axis=1)

    def served(self, positions: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by each queue before each of the given stream ``positions``."""
        rounds = self._complete_rounds(positions)
        prior_counts = self.sent(rounds)
        turn_sizes = self.sent(rounds + 1) - prior_counts
        turn_offsets = (positions - prior_counts.sum(axis=1))[:, None] - (
            np.cumsum(turn_sizes, axis=1) - turn_sizes
        )
        return prior_counts + np.clip(turn_offsets, 0, turn_sizes)

    @cached_property
    def _lifetimes(self) -> np.ndarray:
        """The number of rounds until each queue is exhausted."""
        return -(-self.totals * UNIT // self.quanta)

    def _complete_rounds(self, positions: np.ndarray) -> np.ndarray:
        """Count the complete rounds before each position, by binary search from a close estimate.

        The estimate is interpolated: except in a queue's final round, the stream grows linearly
        apart from the deficits, which are less than one token per queue.
        """
        breakpoints = np.unique(
            [0, *self._lifetimes, *np.maximum(self._lifetimes - 1, 0)]
        )
        stream_lengths = self.sent(breakpoints).sum(axis=1)
        tolerance = len(self.totals) + 1
        low = np.interp(positions - tolerance, stream_lengths, breakpoints).astype(
            np.int64
        )
        high = (
            np.interp(positions + tolerance, stream_lengths, breakpoints).astype(
                np.int64
            )
            + 1
        )
        while len(unresolved := np.flatnonzero(high - low > 1)):
            mid = (low[unresolved] + high[unresolved]) // 2
            fits = self.sent(mid).sum(axis=1) <= positions[unresolved]
            low[unresolved[fits]], high[unresolved[~fits]] = mid[fits], mid[~fits]
        return low
