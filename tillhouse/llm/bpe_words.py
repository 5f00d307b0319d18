r"""Pre-tokenization for byte-level BPE: split text into the words that merges are applied to.

Word boundaries match the byte-level regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed from character classes, vectorized over a whole batch.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm import arrays

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LOOKAHEAD = 3


def _classify_char(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "0"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


_CHAR_CLASSES = arrays.CharacterTable(_classify_char)
_ASCII_CHAR_CLASSES = bytes(_classify_char(chr(byte)) for byte in range(128)).ljust(
    256, b"\0"
)


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into words, returning a flat word array and per-text offsets.

    Each special token becomes a single word, and the text on either side is split independently.
    """
    data, byte_offsets = arrays.arrow_to_bytes(texts)
    size = len(data)
    special_spans = list(
        _find_special_token_spans(data.tobytes(), byte_offsets, special_tokens)
    )
    segment_mask = np.zeros(size + _LOOKAHEAD, bool)
    segment_mask[byte_offsets] = True
    segment_mask[np.array(special_spans, np.intp)] = True

    char_classes = _classify_bytes(data)
    split_mask = segment_mask.copy()
    split_mask[1:size] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word. An ASCII space attaches to the word.
    after_space = (
        np.flatnonzero(
            split_mask[1:size] & ~segment_mask[1:size] & (char_classes[:-1] == _SPACE)
        )
        + 1
    )
    last_space = after_space - 1
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    split_mask[last_space] = True
    split_mask[after_space[data[last_space] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:size])
    for suffix in _CONTRACTIONS:
        matched = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matched = matched[~segment_mask[matched + offset]]
            matched = matched[data[matched + offset] == byte]
        split_mask[matched + 1] = False
        split_mask[matched + 1 + len(suffix)] = True

    for start, stop in special_spans:
        split_mask[start + 1 : stop] = False
    word_offsets = np.flatnonzero(split_mask)
    return arrays.bytes_to_arrow(data, word_offsets), np.searchsorted(
        word_offsets, byte_offsets
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    encoded = data[non_ascii]
    char_classes[non_ascii] = _CHAR_CLASSES.of_utf8(encoded)[
        np.cumsum(encoded >= 0xC0) - 1
    ]
    return char_classes


def _find_special_token_spans(
    data: bytes, byte_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> Iterator[tuple[int, int]]:
    found_tokens = sorted(
        (token for token in special_tokens if token in data), key=len, reverse=True
    )
    if found_tokens:
        pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
        for start, stop in pairwise(byte_offsets.tolist()):
            yield from (match.span() for match in pattern.finditer(data, start, stop))
