r"""Pre-tokenize UTF-8 text into the words within which byte-level BPE applies merges.

Boundaries are computed for all texts at once from adjacent bytes, and match the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.arrays import to_binary_array, change_mask, concat_ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the sorted byte offsets of word boundaries. Each special token is a single word."""
    special_starts, special_stops = _find_special_token_spans(
        data, offsets, special_tokens
    )
    is_segment_boundary = np.zeros(len(data) + 1, bool)
    is_segment_boundary[np.concatenate((offsets, special_starts, special_stops))] = True

    char_classes = _classify_bytes(data)
    is_word_boundary = np.append(change_mask(char_classes), True)
    _split_last_spaces(
        is_word_boundary, data, char_classes == _SPACE, is_segment_boundary
    )
    is_word_boundary |= is_segment_boundary
    _join_contractions(is_word_boundary, data, is_segment_boundary)
    is_word_boundary[
        concat_ranges(special_starts + 1, special_stops - special_starts - 1)
    ] = False
    return np.flatnonzero(is_word_boundary)


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    raw, spans = data.tobytes(), []
    if any(token in raw for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, stop in pairwise(offsets):
            spans += [match.span() for match in pattern.finditer(raw, start, stop)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    lookup_table = _classify_characters(pa.array([chr(code) for code in range(256)]))
    # Arrow treats the four ASCII separators as whitespace, but Unicode does not.
    lookup_table[0x1C:0x20] = _OTHER
    char_classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    char_offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = to_binary_array(data[non_ascii], char_offsets).cast(pa.large_string())
    char_classes[non_ascii] = np.repeat(
        _classify_characters(characters), np.diff(char_offsets)
    )
    return char_classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    return np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(np.uint8)


def _split_last_spaces(
    is_word_boundary: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_segment_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; attach an ASCII space to the word."""
    is_last = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_segment_boundary[1:-1]
    is_prefix_space = is_last & (data[:-1] == ord(" "))
    is_word_boundary[1:-1] &= ~is_prefix_space
    is_word_boundary[:-2] |= is_prefix_space
    split_offsets = np.flatnonzero(is_last & ~is_prefix_space)
    while (is_continuation := data[split_offsets] & 0xC0 == 0x80).any():
        split_offsets -= is_continuation
    is_word_boundary[split_offsets] = True


def _join_contractions(
    is_word_boundary: np.ndarray, data: np.ndarray, is_segment_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_segment_boundary[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        is_word_boundary[starts + 1] = False
        is_word_boundary[starts + 1 + len(suffix)] = True
