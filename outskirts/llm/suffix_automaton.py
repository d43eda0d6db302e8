"""Vectorized greedy parsing of texts into their longest matches in a reference text."""

import numpy as np

from outskirts.llm import batches

BLOCK_BYTES = 512

# Number of bytes parsed before a block to predict its start state.
_WARMUP_BYTES = 64

# Pads the last block of each text without changing the parser state. This byte never occurs in UTF-8.
_PADDING = 0xFF


class Blocks:
    """Texts split into fixed-size blocks; ``steps[i]`` holds the i-th byte of every block."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        n_blocks = -(-lengths // BLOCK_BYTES)
        self.n_texts = len(lengths)
        self.owner = batches.parent_indices(n_blocks)
        block_pos = (
            np.arange(len(self.owner))
            - batches.lengths_to_offsets(n_blocks)[self.owner]
        )
        self.continues = block_pos > 0
        padded = np.full((len(block_pos), BLOCK_BYTES), _PADDING, np.uint8)
        padded[
            np.arange(BLOCK_BYTES)
            < (lengths[self.owner] - BLOCK_BYTES * block_pos)[:, None]
        ] = data
        self.steps = np.ascontiguousarray(padded.T)


class CrossParser:
    """A greedy parser built from the suffix automaton (Blumer et al., 1985) of a reference text.

    A missing transition ends the longest match, so the transition table starts a new phrase with that byte. A byte
    that is absent from the reference forms its own phrase. Each table entry is twice the offset of the next
    state's row, plus 1 if the transition starts a phrase.
    """

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        unknown = len(alphabet)
        padding = len(alphabet) + 1
        width = len(alphabet) + 2
        self._column = np.full(256, unknown, np.uint8)
        self._column[alphabet], self._column[_PADDING] = range(len(alphabet)), padding

        # No automaton transition leads back to the root, so its row serves as the "no open phrase" state.
        root, *states = suffix_automaton(
            self._column[np.frombuffer(reference, np.uint8)].tolist()
        )
        restart_row = [2 * width * root.get(column, 0) + 1 for column in range(width)]
        table = np.tile(np.array(restart_row, np.int32), (1 + len(states), 1))
        table[:, padding] = 2 * width * np.arange(len(table))
        edges = [
            (state, *edge)
            for state, transitions in enumerate(states, 1)
            for edge in transitions.items()
        ]
        source, column, target = np.array(edges, np.int64).reshape(-1, 3).T
        table[source, column] = 2 * width * target
        self._table = table.ravel()

    def count_phrases(self, blocks: Blocks) -> np.ndarray:
        """Return the number of phrases in the greedy parse of each text.

        All blocks are parsed speculatively from predicted start states. Greedy parses converge quickly, so nearly
        every prediction is correct. Mispredicted blocks are reparsed sequentially, which makes the count exact.
        """
        columns = self._column[blocks.steps]
        predicted_states, _ = self._parse_together(
            columns[-_WARMUP_BYTES:], np.zeros(len(blocks.owner), np.int32)
        )
        start_states = np.roll(predicted_states, 1) * blocks.continues
        end_states, n_phrases = self._parse_together(columns, start_states)
        for i in np.flatnonzero(
            blocks.continues & (start_states != np.roll(end_states, 1))
        ):
            while (
                i < len(start_states)
                and blocks.continues[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                end_states[i], n_phrases[i] = self._parse_one(
                    columns[:, i].tolist(), int(start_states[i])
                )
                i += 1
        return np.bincount(blocks.owner, n_phrases, blocks.n_texts)

    def _parse_together(
        self, columns: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_phrases = np.zeros(len(states), np.int32)
        for step in columns:
            entries = self._table.take(states + step)
            states = entries >> 1
            n_phrases += entries & 1
        return states, n_phrases

    def _parse_one(self, columns: list[int], state: int) -> tuple[int, int]:
        table, n_phrases = memoryview(self._table), 0
        for column in columns:
            state, starts_phrase = divmod(table[state + column], 2)
            n_phrases += starts_phrase
        return state, n_phrases


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the transitions of each state. The paths from state 0 match exactly the substrings of ``symbols``."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if depth[target] > depth[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions
