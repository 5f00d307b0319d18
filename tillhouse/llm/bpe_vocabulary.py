"""Byte-level BPE vocabulary and exact merge algorithms for encoding words as token ids."""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays

# Vectorized merging takes one pass per merge, so words longer than this use a heap instead.
_LONG_WORD_BYTES = 64
_NO_MERGE = (1 << 31) - 1
_MERGED_AWAY = -1
# Bytes that a byte-level vocabulary maps to their own code points. The rest map to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules.

    ``tokens[i]`` holds the bytes of token id ``i``. ``merged_ids[rank]`` is the token id produced
    by the merge with that rank.
    """

    tokens: pa.Array
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(unprintable)
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
        }
        tokens |= {token_id: token for token, token_id in special_tokens.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        return cls(
            tokens=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            specials=special_tokens,
            byte_ids=np.array(
                [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
            ),
            sorted_pairs=np.sort(pairs),
            pair_ranks=np.argsort(pairs),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int64
            ),
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word's bytes as ids by merging the lowest-ranked pair until none remains."""
        sizes = pc.binary_length(words).to_numpy()
        is_special = pc.is_in(words, pa.array(self.specials, pa.binary()))
        needs_fallback = (sizes > _LONG_WORD_BYTES) | is_special.to_numpy(
            zero_copy_only=False
        )
        batch_indices = np.flatnonzero(~needs_fallback)
        symbols = self.byte_ids[arrays.arrow_to_bytes(words.take(batch_indices))[0]]
        chunks = self._merge_together(
            np.repeat(batch_indices, sizes[batch_indices]), symbols
        )
        for word_index in np.flatnonzero(needs_fallback):
            ids = self._merge_alone(words[word_index].as_py())
            chunks.append((np.full(len(ids), word_index), np.array(ids)))
        return arrays.build_list_array(chunks, len(words))

    def _merge_together(
        self, word_indices: np.ndarray, symbols: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per word in each vectorized pass, collecting words as they finish."""

        def get_pair_ranks(left: np.ndarray) -> np.ndarray:
            right = np.minimum(left + 1, len(symbols) - 1)
            pairs = symbols[left] << 32 | symbols[right]
            ranks = arrays.lookup_sorted(
                self.sorted_pairs, self.pair_ranks, pairs, _NO_MERGE
            )
            return np.where(
                (left < right) & (word_indices[left] == word_indices[right]),
                ranks,
                _NO_MERGE,
            )

        finished = []
        ranks = get_pair_ranks(np.arange(len(symbols)))
        while len(symbols):
            starts = arrays.run_starts(word_indices)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(symbols)), starts
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(starts, append=len(symbols)))
            finished.append((word_indices[~is_active], symbols[~is_active]))
            left = best_merges[can_merge] & 0xFFFFFFFF
            symbols[left] = self.merged_ids[ranks[left]]
            is_active[left + 1] = False
            merged_indices = np.cumsum(is_active)[left] - 1
            word_indices, symbols, ranks = (
                word_indices[is_active],
                symbols[is_active],
                ranks[is_active],
            )
            changed_indices = np.concatenate(
                [np.maximum(merged_indices - 1, 0), merged_indices]
            )
            ranks[changed_indices] = get_pair_ranks(changed_indices)
        return finished

    def _merge_alone(self, word: bytes) -> list[int]:
        """Encode one word of any length using a linked list of symbols and a min-heap of pairs."""
        if word in self.specials:
            return [self.specials[word]]
        symbols = [*self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), _MERGED_AWAY]
        next_index = [*range(1, len(symbols)), 0]
        prev_index = list(range(-1, len(word)))

        def get_pair_rank(left: int) -> int:
            return self._rank_of.get(
                symbols[left] << 32 | symbols[next_index[left]], _NO_MERGE
            )

        heap = sorted((get_pair_rank(left), left) for left in range(len(word)))
        while heap[0][0] != _NO_MERGE:
            rank, left = heapq.heappop(heap)
            if rank == get_pair_rank(left):
                right = next_index[left]
                symbols[left], symbols[right] = int(self.merged_ids[rank]), _MERGED_AWAY
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                heapq.heappush(heap, (get_pair_rank(left), left))
                heapq.heappush(
                    heap, (get_pair_rank(prev_index[left]), prev_index[left])
                )
        return [symbol for symbol in symbols if symbol != _MERGED_AWAY]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(
            zip(self.sorted_pairs.tolist(), self.pair_ranks.tolist(), strict=True)
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options)) for token in config["added_tokens"]
        )
    )
