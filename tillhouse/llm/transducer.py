"""A minimal acyclic finite-state transducer (FST) from byte strings to ID sequences.

The FST is stored in flat arrays. Outputs are emitted as soon as the input prefix determines them,
and equivalent states are merged, so words share both prefixes and suffixes (Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays

Output = tuple[int, ...]
_NOT_FINAL = -1


class Transducer(NamedTuple):
    """An FST with arcs sorted by ``state << 8 | byte``. The last state is the start state.

    ``arc_outputs`` and ``final_outputs`` are row indices into the ragged array ``output_ids``.
    """

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    output_bounds: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Output]) -> Transducer:
        """Build a transducer that accepts exactly the given words and maps each to its output."""
        outputs: dict[Output, int] = {(): 0}
        states: dict[tuple, int] = {}

        def intern_output(output: Output) -> int:
            return outputs.setdefault(output, len(outputs))

        def build_state(words: list[bytes], depth: int) -> tuple[int, Output]:
            """Return the state and output prefix for sorted words sharing ``depth`` first bytes."""
            prefix = (
                _longest_common_prefix([entries[word] for word in words])
                if depth
                else ()
            )
            final = _NOT_FINAL
            if words and len(words[0]) == depth:
                final, words = (
                    intern_output(entries[words[0]][len(prefix) :]),
                    words[1:],
                )
            arcs = []
            for byte, branch in groupby(words, key=lambda word: word[depth]):
                target, emitted = build_state(list(branch), depth + 1)
                arcs.append((byte, target, intern_output(emitted[len(prefix) :])))
            return states.setdefault((final, *arcs), len(states)), prefix

        build_state(sorted(entries), 0)
        arcs = [
            (state << 8 | byte, target, output)
            for state, (_, *outgoing_arcs) in enumerate(states)
            for byte, target, output in outgoing_arcs
        ]
        return cls(
            *np.array(arcs, np.int64).reshape(-1, 3).T.copy(),
            final_outputs=np.array([final for final, *_ in states]),
            output_bounds=arrays.sizes_to_offsets(
                np.array([len(output) for output in outputs])
            ),
            output_ids=np.fromiter(chain.from_iterable(outputs), np.int32),
        )

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of accepted words and each word's output IDs (empty if rejected).

        Traversal is vectorized: each iteration advances all remaining words by one arc.
        """
        data, offsets = arrays.arrow_to_bytes(words)
        accepted = np.zeros(len(words), bool)
        word_idx, pos = np.arange(len(words)), offsets[:-1]
        state = np.full(len(words), len(self.final_outputs) - 1)
        emitted = []
        while len(word_idx):
            has_input = pos < offsets[word_idx + 1]
            finished_idx = word_idx[~has_input]
            final = self.final_outputs[state[~has_input]]
            accepted[finished_idx] = final != _NOT_FINAL
            emitted.append((finished_idx, final))
            word_idx, pos, state = word_idx[has_input], pos[has_input], state[has_input]
            has_arc, arc = arrays.find(self.arc_keys, state << 8 | data[pos])
            word_idx, pos, state = (
                word_idx[has_arc],
                pos[has_arc] + 1,
                self.arc_targets[arc],
            )
            emitted.append((word_idx, self.arc_outputs[arc]))
        parts = (
            self._spell(word_idx, output_idx, accepted)
            for word_idx, output_idx in emitted
        )
        return accepted, arrays.build_list_array(parts, len(words))

    def _spell(
        self, word_idx: np.ndarray, output_idx: np.ndarray, accepted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        mask = accepted[word_idx] & (output_idx > 0)
        starts = self.output_bounds[output_idx[mask]]
        sizes = self.output_bounds[output_idx[mask] + 1] - starts
        return (
            np.repeat(word_idx[mask], sizes),
            self.output_ids[arrays.concat_ranges(starts, sizes)],
        )


def _longest_common_prefix(outputs: list[Output]) -> Output:
    prefix, max_output = min(outputs), max(outputs)
    while prefix != max_output[: len(prefix)]:
        prefix = prefix[:-1]
    return prefix
