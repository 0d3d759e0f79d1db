"""Byte-level BPE encoding and decoding, vectorized with NumPy.

The distinct words in a few megabytes of text are stored in one flat symbol array. Each round merges
the lowest-ranked pair in every word; ranks are looked up by binary search over sorted pair keys.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillworks.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    slice_texts,
)
from tillworks.llm.pretokenizer import find_word_boundaries

BATCH_BYTES = 1 << 22

_DECODE_BATCH_SIZE = 1 << 20
_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """A byte-level BPE tokenizer. Its arrays (a few megabytes) are serialized with each task."""

    def __init__(
        self,
        vocab: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[bytes, int],
    ):
        self._special = dict(special_tokens)
        id_to_token = {
            idx: token for token, idx in (*vocab.items(), *special_tokens.items())
        }
        self._size = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(idx, b"") for idx in range(self._size + 1)]
        )
        self._byte_ids = np.array(
            [vocab[bytes([byte])] for byte in range(256)], np.int32
        )

        ids = [
            [vocab[token] for token in (left, right, left + right)]
            for left, right in merges
        ]
        left, right, self._merged_ids = np.array(ids, np.int32).reshape(-1, 3).T
        keys = self._pair_key(left, right)
        sort_order = np.argsort(keys)
        self._pair_keys = np.append(keys[sort_order], self._size**2)
        self._pair_ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)

        first, second = np.divmod(np.arange(256 * 256), 256)
        self._byte_pair_ranks = self._ranks(
            self._byte_ids[first], self._byte_ids[second]
        )
        self._never_joined = np.ones(256 * 256, bool)
        self._never_joined[[256 * left[-1] + right[0] for left, right in merges]] = (
            False
        )

    @staticmethod
    def from_file(
        name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> BytePairCodec:
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, name
        )
        config = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        alphabet = _byte_alphabet()

        def token_to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        model = config["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return BytePairCodec(
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and their row offsets."""
        data, offsets = flatten_bytes(texts)
        boundaries = find_word_boundaries(data, offsets, self._special)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        word_offsets = np.searchsorted(boundaries, offsets)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids to texts, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        lookup_ids = np.where((ids >= 0) & (ids < self._size), ids, self._size)
        data, token_offsets = flatten_bytes(self._tokens.take(lookup_ids))
        texts = to_binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        byte_pairs = 256 * data.astype(np.intp) + np.roll(data, -1)
        # Also split between bytes that can never merge, to limit merge rounds on very long words.
        is_last = self._never_joined[byte_pairs]
        is_last[offsets[1:] - 1] = True
        ranks = np.where(is_last, _NO_MERGE, self._byte_pair_ranks[byte_pairs])
        ids = self._merge_all(self._byte_ids[data], ranks, np.flatnonzero(is_last) + 1)
        for token, token_id in self._special.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                ids[offsets[word_idx] : offsets[word_idx + 1]] = [token_id] + [-1] * (
                    len(token) - 1
                )
        starts = np.flatnonzero(ids >= 0)
        return to_list_array(ids[starts], np.searchsorted(starts, offsets))

    def _merge_all(
        self, symbols: np.ndarray, ranks: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Apply all merges, storing each token's id at its first byte and -1 at its other bytes.

        ``ranks`` holds the merge rank of each symbol paired with the next one in the same word.
        """
        positions = np.arange(len(symbols))
        sizes = np.diff(stops, prepend=0)
        while len(sizes):
            word_starts = sizes_to_offsets(sizes)[:-1]
            min_ranks = np.minimum.reduceat(ranks, word_starts)
            can_merge = min_ranks != _NO_MERGE
            target_ranks = np.repeat(np.where(can_merge, min_ranks, -1), sizes)
            left = _drop_overlapping_pairs(np.flatnonzero(ranks == target_ranks))
            word_idx = np.searchsorted(word_starts, left, "right") - 1
            symbols[positions[left]] = self._merged_ids[ranks[left]]
            symbols[positions[left + 1]] = -1

            # Point both positions at the merged token until the second one is dropped.
            positions[left + 1] = positions[left]
            ranks[left] = _NO_MERGE
            prev = left[left > word_starts[word_idx]] - 1
            ranks[prev] = self._ranks(
                symbols[positions[prev]], symbols[positions[prev + 1]]
            )
            inner = left[left + 2 < word_starts[word_idx] + sizes[word_idx]]
            ranks[inner] = self._ranks(
                symbols[positions[inner]], symbols[positions[inner + 2]]
            )

            target_ranks[left + 1] = -1
            active_idx = np.flatnonzero(target_ranks >= 0)
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            sizes = (sizes - np.bincount(word_idx, minlength=len(sizes)))[can_merge]
        return symbols

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = pa.array(self._pair_key(left, right)).dictionary_encode()
        distinct_keys = keys.dictionary.to_numpy()
        idx = np.searchsorted(self._pair_keys, distinct_keys)
        ranks = np.where(
            self._pair_keys[idx] == distinct_keys, self._pair_ranks[idx], _NO_MERGE
        )
        return ranks[keys.indices.to_numpy()]

    def _pair_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right


def encode_text(text: Column, codec: BytePairCodec) -> Column:
    """Encode text as token ids without truncation; null or empty text gives an empty array.

    Special token strings map to their ids. Each row is encoded independently of all other rows,
    and pairs of equal rank are merged left to right.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        chunks = (codec.encode(texts[rows]) for rows in slice_texts(texts, BATCH_BYTES))
        return pa.concat_arrays([to_list_array(*chunk) for chunk in chunks])

    return encode(sanitize_text(text))


def decode_tokens(ids: Column, codec: BytePairCodec) -> Column:
    """Decode token ids to text, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = (
            (
                id_lists[rows].flatten().fill_null(-1).to_numpy(),
                sizes_to_offsets(sizes[rows]),
            )
            for rows in slice_by_size(sizes, _DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays([codec.decode(*chunk) for chunk in chunks])

    return decode(ids)


def round_trip(text: Column, codec: BytePairCodec) -> Column:
    """Encode and decode text in one Python worker, returning an ``(ids, decoded)`` struct."""

    def process_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        fields = [to_list_array(ids, offsets), codec.decode(ids, offsets)]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    @arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(texts[rows]) for rows in slice_texts(texts, BATCH_BYTES)]
        )

    return encode_and_decode(sanitize_text(text))


def sanitize_text(text: Column) -> Column:
    """Coerce text to non-null, valid UTF-8, as ``BytePairCodec.encode`` requires."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on from each run of overlapping pairs, as in ``aaaa``."""
    overlaps_prev = np.diff(starts, prepend=-2) == 1
    run_starts = np.maximum.accumulate(np.where(overlaps_prev, 0, starts))
    return starts[(starts - run_starts) & 1 == 0]


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from 256 up to the unprintable Latin-1 bytes they represent."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 256))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
