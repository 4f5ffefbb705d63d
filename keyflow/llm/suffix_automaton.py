"""A generalized suffix automaton (Blumer et al., 1985 and 1987) that accepts all substrings of a set of sequences.

Scanning a text gives, at each token, the longest substring that ends there and occurs in an indexed sequence. The
running time is linear in the text length, regardless of the number of sequences.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np

from keyflow.llm.arrays import lengths_to_offsets, parent_indices


@dataclass(frozen=True)
class SuffixAutomaton:
    """State ``s`` represents the suffixes of one substring with ``length[link[s]] + 1`` to ``length[s]`` tokens.

    Its transitions are ``edges[s]:edges[s + 1]`` of ``token`` and ``target``, sorted by token. State 0 is the root.
    """

    length: np.ndarray
    link: np.ndarray
    edges: np.ndarray
    token: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, offsets: np.ndarray) -> SuffixAutomaton:
        """Build the automaton for sequences ``tokens[offsets[i]:offsets[i + 1]]``, at most two states per token."""
        builder = _AutomatonBuilder()
        for start, end in pairwise(offsets.tolist()):
            state = 0
            for token in tokens[start:end].tolist():
                state = builder.append(state, token)
        edges = lengths_to_offsets(np.fromiter(map(len, builder.moves), np.int64))
        token = np.fromiter(chain.from_iterable(builder.moves), np.int32)
        target = np.fromiter(
            chain.from_iterable(map(dict.values, builder.moves)), np.int32
        )
        order = np.lexsort((token, parent_indices(edges)))
        tables = (
            builder.length,
            np.maximum(builder.link, 0),
            edges,
            token[order],
            target[order],
        )
        return cls(*[np.asarray(table, np.int32) for table in tables])

    def read(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token. Each sequence starts at the root."""
        length, link, edges, labels, target = map(memoryview, vars(self).values())
        states, lengths = np.empty((2, len(tokens)), np.int64)
        states_view = memoryview(states)
        lengths_view = memoryview(lengths)
        tokens_view = memoryview(tokens)
        for start, end in pairwise(offsets.tolist()):
            state = match_length = 0
            for position, token in enumerate(tokens_view[start:end], start):
                while True:
                    edges_end = edges[state + 1]
                    edge = bisect_left(labels, token, edges[state], edges_end)
                    if edge < edges_end and labels[edge] == token:
                        state = target[edge]
                        match_length = match_length + 1
                        break
                    if not state:
                        break
                    state = link[state]
                    match_length = length[state]
                states_view[position], lengths_view[position] = state, match_length
        return states, lengths

    def shortened(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the states of the matches in ``states`` truncated to their last ``lengths`` tokens (at least one)."""
        ancestors = np.where(
            self.length[self.link] >= lengths.max(initial=1),
            self.link,
            np.arange(len(self.link)),
        )
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        states = ancestors[states]
        while (too_long := self.length[self.link[states]] >= lengths).any():
            states = np.where(too_long, self.link[states], states)
        return states

    def nearest_marked(self, marks: np.ndarray) -> np.ndarray:
        """For each state, return the first non-negative value of ``marks`` among its suffix-link ancestors, if any."""
        ancestors = np.where(marks >= 0, np.arange(len(marks)), self.link)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return marks[ancestors[self.link]]


class _AutomatonBuilder:
    """Builds a suffix automaton incrementally, one token at a time."""

    def __init__(self) -> None:
        self.length, self.link = [0], [-1]
        self.moves: list[dict[int, int]] = [{}]

    def append(self, state: int, token: int) -> int:
        """Extend the sequence represented by ``state`` with ``token`` and return the resulting state."""
        if token in self.moves[state]:
            return self._own_target(state, token)
        new_state = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._own_target(state, token)
        return new_state

    def _own_target(self, state: int, token: int) -> int:
        """Return the target of a transition, cloning it first if it also represents longer substrings."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self.link[target] = self._add(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1
